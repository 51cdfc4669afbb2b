"""The model's declarative input contract, turned into column expressions.

The contract is a small fixed table (one row per input code), so it is read once
on the driver and compiled into expressions that run inside whole-stage codegen
on every request row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureSpec:
    position: int
    code: str
    label: str
    kind: str
    unit: str | None
    required: bool
    tier: str | None
    group: str | None
    min_value: float | None
    max_value: float | None
    derived: bool
    options: tuple = field(default_factory=tuple)
    is_model_input: bool = True


@dataclass(frozen=True)
class Contract:
    features: tuple[FeatureSpec, ...]

    @property
    def model_inputs(self) -> list[FeatureSpec]:
        return [f for f in self.features if f.is_model_input]

    @property
    def codes(self) -> list[str]:
        return [f.code for f in self.model_inputs]

    def spec(self, code: str) -> FeatureSpec:
        return next(f for f in self.features if f.code == code)


def load_contract(contract_df: DataFrame) -> Contract:
    """Read the (small, fixed) contract table into a Contract, in position order."""
    rows = contract_df.orderBy("position").collect()
    feats = []
    for r in rows:
        opts = tuple((o["value"], o["label"]) for o in (r["options"] or []))
        feats.append(FeatureSpec(r["position"], r["code"], r["label"], r["kind"], r["unit"],
                                 bool(r["required"]), r["tier"], r["feature_group"], r["min_value"],
                                 r["max_value"], bool(r["derived"]), opts, bool(r["is_model_input"])))
    return Contract(tuple(feats))


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_num(v) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else f"CAST({float(v)!r} AS DOUBLE)"


def contract_specs_sql(contract: Contract) -> str:
    """The model inputs as one literal array of structs, in position order."""
    items = []
    for f in contract.model_inputs:
        opts = ", ".join(_sql_num(o[0]) for o in f.options)
        opts_sql = f"array({opts})" if opts else "CAST(array() AS ARRAY<DOUBLE>)"
        items.append(f"named_struct('code', {_sql_str(f.code)}, 'required', {str(f.required).lower()}, "
                     f"'kind', {_sql_str(f.kind)}, 'lo', {_sql_num(f.min_value)}, 'hi', {_sql_num(f.max_value)}, "
                     f"'opts', {opts_sql})")
    return "array(" + ", ".join(items) + ")"


def contract_errors_sql(features: str, contract: Contract) -> str:
    """SQL text of all contract errors of a feature map, in order.

    First one 'unknown:' entry listing the code-point-sorted keys outside the
    contract (a key is unknown even with a null value), then per contract row in
    position order 'required:CODE', 'range:CODE' or 'category:CODE'.  A null value
    counts as absent.  The contract is one literal array walked by a lambda, so
    the expression stays small for any contract size; the map is bound once to a
    lambda variable, so an optimizer that inlines it (e.g. into a filter) still
    evaluates it once per row.
    """
    codes = "array(" + ", ".join(_sql_str(c) for c in contract.codes) + ")"
    unknown = f"array_sort(array_except(map_keys(fm), {codes}))"
    head = (f"CASE WHEN size({unknown}) > 0 THEN array(concat('unknown:', array_join({unknown}, ','))) "
            f"ELSE CAST(array() AS ARRAY<STRING>) END")
    # Each value is looked up once, before its checks.
    values = f"transform({codes}, c -> try_element_at(fm, c))"
    check = ("CASE WHEN v IS NULL THEN CASE WHEN s.required THEN concat('required:', s.code) END "
             "WHEN s.kind = 'numeric' AND (v < s.lo OR v > s.hi) THEN concat('range:', s.code) "
             "WHEN s.kind = 'categorical' AND NOT array_contains(s.opts, v) THEN concat('category:', s.code) END")
    per_row = f"filter(zip_with({contract_specs_sql(contract)}, {values}, (s, v) -> {check}), e -> e IS NOT NULL)"
    return f"element_at(transform(array({features}), fm -> concat({head}, {per_row})), 1)"


def contract_errors(features: str, contract: Contract) -> Column:
    """All contract errors of the feature-map column named ``features``."""
    return F.expr(contract_errors_sql(f"`{features}`", contract))


def contract_table(contract_df: DataFrame) -> DataFrame:
    """Contract rows for display joins: code, position, label, unit and options."""
    return contract_df.select("code", "position", "label", "unit", "kind", "options")


def field_groups(contract_df: DataFrame) -> DataFrame:
    """Input-form layout: asked (non-derived) fields per tier and group, in position order."""
    asked = contract_df.filter(~F.col("derived"))
    return (asked.groupBy("tier", "feature_group")
            .agg(F.min("position").alias("first_position"),
                 F.array_sort(F.collect_list(F.struct("position", "code"))).alias("fields"))
            .select("tier", "feature_group", "first_position", F.col("fields.code").alias("codes")))
