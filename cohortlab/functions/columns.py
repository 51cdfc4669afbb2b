"""Reusable column expressions for cleaning, banding and safe arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab import schema as S


def _name(c: str) -> str:
    return f"`{c}`"


def sentinel_sql(name: str) -> str:
    """SQL text: true when a value is the decoder's zero sentinel (numpy ``isclose`` rule)."""
    tol = S.SENTINEL_ATOL + S.SENTINEL_RTOL * S.SENTINEL
    return f"(abs({_name(name)} - {S.SENTINEL!r}) <= {tol!r})"


def is_sentinel(c: Column | str) -> Column:
    """True when a value is the decoder's zero sentinel."""
    if isinstance(c, str):
        return F.expr(sentinel_sql(c))
    return F.abs(c - F.lit(S.SENTINEL)) <= F.lit(S.SENTINEL_ATOL + S.SENTINEL_RTOL * S.SENTINEL)


def nullify_sentinel_sql(name: str) -> str:
    return f"CASE WHEN {sentinel_sql(name)} THEN CAST(NULL AS DOUBLE) ELSE {_name(name)} END AS {_name(name)}"


def nullify_sentinel(name: str) -> Column:
    """The column with sentinel cells turned into NULL, keeping its name.

    Expressions are built as SQL text (one call into the JVM per column), which
    keeps plan construction cheap for tables with many columns.
    """
    return F.expr(nullify_sentinel_sql(name))


def _codes(codes: Sequence[float]) -> str:
    return ", ".join(repr(float(c)) for c in codes)


def recode_nonresponse_sql(name: str, codes: Sequence[float] = S.NONRESPONSE_CODES) -> str:
    return (f"CASE WHEN {_name(name)} IN ({_codes(codes)}) THEN CAST(NULL AS DOUBLE) "
            f"ELSE {_name(name)} END AS {_name(name)}")


def recode_nonresponse(name: str, codes: Sequence[float] = S.NONRESPONSE_CODES) -> Column:
    """Refused / don't-know codes become NULL; other values are kept."""
    return F.expr(recode_nonresponse_sql(name, codes))


def fuse_any_yes_sql(names: Sequence[str], codes: Sequence[float] = S.NONRESPONSE_CODES) -> str:
    parts = [f"CASE WHEN {_name(n)} IN ({_codes(codes)}) THEN CAST(NULL AS DOUBLE) "
             f"WHEN {_name(n)} = 2 THEN 0.0 ELSE {_name(n)} END" for n in names]
    if not parts:
        return "CAST(NULL AS DOUBLE)"
    if len(parts) == 1:
        return parts[0]
    return f"greatest({', '.join(parts)})"


def fuse_any_yes(names: Sequence[str], codes: Sequence[float] = S.NONRESPONSE_CODES) -> Column:
    """Fuse yes(1)/no(2) answers into one flag.

    Non-response codes are dropped and 2 maps to 0; the result is the largest
    remaining answer (1 if any is yes), NULL when no column has an answer.
    """
    return F.expr(fuse_any_yes_sql(names, codes))


def row_mean(names: Sequence[str]) -> Column:
    """Mean of the non-NULL values of several columns, NULL when all are NULL."""
    total = " + ".join(f"coalesce({_name(n)}, 0.0)" for n in names)
    count = " + ".join(f"CASE WHEN {_name(n)} IS NULL THEN 0 ELSE 1 END" for n in names)
    return F.expr(f"CASE WHEN ({count}) > 0 THEN ({total}) / ({count}) END")


def age_band(c: Column | str, bands=S.AGE_BANDS) -> Column:
    """Left-closed band label of an age; NULL outside every band."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, lo, hi in bands:
        cond = (c >= lo) & (c < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_order(label: Column | str, bands=S.AGE_BANDS) -> Column:
    """1-based position of a band label."""
    label = F.col(label) if isinstance(label, str) else label
    expr = None
    for i, (name, _, _) in enumerate(bands, start=1):
        cond = label == name
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def round_half_up(c: Column, digits: int = 0) -> Column:
    """Round with exact halves going up, as a browser form does."""
    k = 10.0 ** digits
    return F.floor(c * k + 0.5) / k


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, or ``default`` when the denominator is zero or NULL."""
    out = F.when(den != 0, num / den)
    if default is None:
        return out
    return F.coalesce(out, F.lit(float(default)))
