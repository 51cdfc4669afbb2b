"""Drift of a population against the one that models learnt from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.profile import melt

LEAST_SHARE = 0.0001
RANGES = 10


def range_cuts(values: DataFrame, ranges: int = RANGES) -> DataFrame:
    """(column, cuts): the values that cut each column (column, value, n) into ranges of equal weight.

    Cut k is the smallest value with at least k / ranges of all values at or below it; equal cuts count once.
    The windows run over distinct values, not rows.
    """
    column = Window.partitionBy("column")
    running = values.where("value IS NOT NULL").select(
        "column", "value", "n", F.sum("n").over(column.orderBy("value")).alias("upto"), F.sum("n").over(column).alias("all"))
    passed = running.where(f"least({ranges - 1}, upto * {ranges} div all) * all > (upto - n) * {ranges}")
    return passed.groupBy("column").agg(F.sort_array(F.collect_list("value")).alias("cuts"))


def population_drift(expected: DataFrame, observed: DataFrame, period: str, numeric: Sequence[str],
                     categorical: Sequence[str]) -> DataFrame:
    """Per period of the observed rows and feature: rows, missing shares on both sides, and the stability index.

    Numeric features are compared over ten ranges of equal weight among the expected rows (a value equal to a cut
    belongs to the range below), categorical ones value by value.  The index adds up (q - p) * ln(q / p), where p and q
    are the expected and observed shares of a bin, 0.0001 at least; it is null if a side has no values.
    """
    features = [*numeric, *categorical]
    known = melt(expected, features, drop_nulls=False).groupBy("column", "value").agg(F.count("*").alias("n"))
    seen = melt(observed, features, [period], drop_nulls=False).groupBy(period, "column", "value").agg(F.count("*").alias("n"))
    # One row per numeric feature.
    cuts = F.broadcast(range_cuts(known.where(F.col("column").isin(*numeric))))
    place = F.expr("if(cuts IS NULL OR value IS NULL, value, size(filter(cuts, c -> c < value)))").alias("bin")
    binned = lambda rows, *keys: rows.join(cuts, "column", "left").groupBy(*keys, "column", place).agg(F.sum("n").alias("n"))
    # Bins are few, however many rows there are; those of every period are set against all expected ones.
    observed_bins = binned(seen, period)
    expected_bins = observed_bins.select(period, "column").distinct().join(binned(known), "column")
    bins = observed_bins.select(period, "column", "bin", F.lit(0).alias("p"), F.col("n").alias("q")).union(
        expected_bins.select(period, "column", "bin", "n", F.lit(0))).groupBy(period, "column", "bin").agg(
        F.sum("p").alias("p"), F.sum("q").alias("q"))
    feature = Window.partitionBy(period, "column")
    has_value = F.col("bin").isNotNull()
    total = lambda side: F.coalesce(F.sum(F.when(has_value, F.col(side))).over(feature), F.lit(0))
    bins = bins.withColumns({"p_values": total("p"), "q_values": total("q")})
    share = lambda side: F.greatest(F.try_divide(F.col(side), F.col(f"{side}_values")), F.lit(LEAST_SHARE))
    p, q = share("p"), share("q")
    return bins.groupBy(period, F.col("column").alias("feature")).agg(
        F.sum("q").alias("rows"),
        F.try_divide(F.sum(F.when(~has_value, F.col("p")).otherwise(0)), F.sum("p")).alias("missing_expected"),
        (F.sum(F.when(~has_value, F.col("q")).otherwise(0)) / F.sum("q")).alias("missing_observed"),
        F.sum(F.when(has_value & (F.col("p_values") > 0) & (F.col("q_values") > 0), (q - p) * F.log(q / p))).alias("psi"))
