"""Scoring requests: first delivery per request, payload parsing, contract validation,
derived BMI and display rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cohortlab.functions.columns import round_half_up
from cohortlab.operators.contract import Contract, contract_errors

FEATURES_TYPE = "map<string,double>"
ENTERED = pa.list_(pa.struct([("code", pa.string()), ("label", pa.string()), ("value", pa.float64()), ("value_label", pa.string()),
                              ("unit", pa.string())]))


def first_delivery(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest delivery (ties broken by payload).

    An aggregation with ``min_by``, so redeliveries collapse map-side.
    """
    pick = F.min_by(F.struct("received_at", "channel", "payload"), F.struct("received_at", "payload"))
    return requests.groupBy("request_id").agg(pick.alias("r")).select("request_id", "r.*")


def parse_payload(requests: DataFrame) -> DataFrame:
    """Add ``parsed`` (payload is JSON with a features object) and the typed fields.

    The payload is parsed once into a variant column; the fields are read from it.
    """
    parsed = requests.select("*", F.try_parse_json("payload").alias("_v"))
    v = F.col("_v")
    feats = F.try_variant_get(v, "$.features", FEATURES_TYPE)
    return parsed.select(
        *requests.columns,
        (v.isNotNull() & feats.isNotNull()).alias("parsed"),
        feats.alias("features"),
        F.try_variant_get(v, "$.edad_cronologica", "double").alias("edad_cronologica"),
        F.try_variant_get(v, "$.email", "string").alias("email"),
        F.coalesce(F.try_variant_get(v, "$.guardar", "boolean"), F.lit(False)).alias("guardar"),
    )


def validate_deliveries(deliveries: DataFrame, contract: Contract) -> DataFrame:
    """Per delivery: ``errors`` (all contract violations, in order) and ``valid``."""
    errors = F.when(F.col("parsed"), contract_errors("features", contract)) \
        .otherwise(F.array(F.lit("unparseable")))
    return parse_payload(deliveries).withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def validate(requests: DataFrame, contract: Contract) -> DataFrame:
    """As validate_deliveries, for the first delivery of each request."""
    return validate_deliveries(first_delivery(requests), contract)


def derive_bmi(parsed: DataFrame) -> DataFrame:
    """Form-style BMI (half-up, one decimal) next to the BMI sent."""
    f = F.col("features")
    w = F.try_element_at(f, F.lit("BMXWT"))
    h = F.try_element_at(f, F.lit("BMXHT"))
    given = F.try_element_at(f, F.lit("BMXBMI"))
    derived = F.when(w.isNotNull() & h.isNotNull() & (w != 0) & (h != 0),
                     round_half_up(w / ((h / 100) * (h / 100)), 1))
    out = parsed.select("request_id", w.alias("bmxwt"), h.alias("bmxht"), given.alias("bmi_given"),
                        derived.alias("bmi_derived"))
    differs = (F.col("bmi_given").isNotNull() & F.col("bmi_derived").isNotNull()
               & (F.abs(F.col("bmi_given") - F.col("bmi_derived")) > 0.05))
    return out.withColumn("bmi_differs", F.coalesce(differs, F.lit(False)))


def entered_values(features: str, contract: Contract) -> Column:
    """What a person entered, in plain words: an array with code, label, value, value_label and unit.

    Known codes come in contract order with the label of the option chosen, if any; then all others by code.
    """
    known = {f.code: i for i, f in enumerate(contract.features)}
    options = [(known[f.code], value, label) for f in contract.features for value, label in f.options]

    @F.arrow_udf(from_arrow_type(ENTERED))
    def entered(codes: pa.Array, values: pa.Array) -> pa.Array:
        row = np.repeat(np.arange(len(codes)), codes.value_lengths().fill_null(0))
        found = codes.flatten().dictionary_encode()
        names, name = found.dictionary.to_pylist(), found.indices.to_numpy()
        others = sorted(set(names) - set(known))
        places = known | {code: len(known) + i for i, code in enumerate(others)}
        place = np.array([places[code] for code in names], int)[name]
        # Of a repeated code the first value counts.
        _, first, same = np.unique(row * len(places) + place, return_index=True, return_inverse=True)
        value = values.flatten().take(pa.array(first[same]))
        kept = np.flatnonzero(value.is_valid().to_numpy(zero_copy_only=False)
                              & ((place >= len(known)) | (first[same] == np.arange(len(place)))))
        kept = kept[np.lexsort((place[kept], row[kept]))]
        row, place, value = row[kept], place[kept], value.take(pa.array(kept))
        chosen, number = np.full(len(kept), -1), value.to_numpy(zero_copy_only=False)
        for i, (at, option, _) in reversed([*enumerate(options)]):
            chosen[(place == at) & (number == option)] = i
        at = pa.array(place)
        fields = [pa.array([*known, *others], pa.string()).take(at),
                  pa.array([*(f.label for f in contract.features), *others], pa.string()).take(at), value,
                  pa.array([label for _, _, label in options], pa.string()).take(pa.array(chosen, mask=chosen < 0)),
                  pa.array([*(f.unit for f in contract.features), *[None] * len(others)], pa.string()).take(at)]
        ends = np.r_[0, np.cumsum(np.bincount(row, minlength=len(codes)))].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, fields=list(ENTERED.value_type)))

    return entered(F.map_keys(features), F.map_values(features))


def display_rows(valid: DataFrame, contract_rows: DataFrame) -> DataFrame:
    """Labelled rows of each provided feature: label, value, option label and unit.

    The contract is a fixed table of a few dozen rows, so it is broadcast.
    """
    entries = valid.select("request_id", F.explode("features").alias("code", "value")) \
        .filter(F.col("value").isNotNull())
    joined = entries.join(F.broadcast(contract_rows), "code")
    opt = F.filter("options", lambda o: o["value"] == F.col("value"))
    label = F.when(F.col("kind") == "categorical", F.try_element_at(opt, F.lit(1))["label"])
    return joined.select("request_id", F.col("position").cast("int"), "code", "label", "value",
                         label.alias("value_label"), "unit")
