"""Profiling operators: missing values, frequencies, descriptive statistics,
correlations, group comparisons, banded means, box statistics, histograms and
density curves.

Statistics of many columns are computed in one wide aggregation (partial
aggregation on every task, one small final merge) and only the one-row-per-group
result is turned into long form.  Where a second pass needs per-column
statistics (fences, bin edges, bandwidths), the values are unpivoted and joined
on (column, group) with the aggregated statistics, whose size is bounded by the
number of columns times the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab import schema as S
from cohortlab.functions.columns import age_band, band_order


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def melt(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
         name: str = "column", value: str = "value", drop_nulls: bool = True) -> DataFrame:
    """Long form (ids..., column, value) of the given double columns.

    Built as one array of the values exploded with its position, so the plan
    holds a single compact generator however many columns there are.
    """
    vals = F.expr("array(" + ", ".join(f"CAST(`{c}` AS DOUBLE)" for c in columns) + ")")
    names = F.expr("array(" + ", ".join(f"'{c}'" for c in columns) + ")")
    out = df.select(*ids, F.posexplode(vals).alias("__pos", value)).select(
        *ids, F.element_at(names, F.col("__pos") + 1).alias(name), F.col(value))
    return out.filter(F.col(value).isNotNull()) if drop_nulls else out


def _explode_stats(agg: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Turn one struct column per input column into one row per (keep..., column)."""
    arr = "array(" + ", ".join(f"named_struct('column', '{c}', 's', `{c}`)" for c in columns) + ")"
    return agg.selectExpr(*keep, f"explode({arr}) AS __e").select(*keep, "__e.column", "__e.s.*")


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and percent per column, only columns with at least one NULL."""
    cols = df.columns
    aggs = ["count(1) AS __rows"] + [f"count_if(`{c}` IS NULL) AS `{c}`" for c in cols]
    agg = df.agg(*[F.expr(a) for a in aggs])
    arr = "array(" + ", ".join(f"named_struct('column', '{c}', 'nulls', `{c}`)" for c in cols) + ")"
    long = agg.selectExpr("__rows", f"explode({arr}) AS e")
    return (long.filter(F.col("e.nulls") > 0)
            .select(F.col("e.column").alias("column"), F.col("e.nulls").cast("bigint").alias("nulls"),
                    (100.0 * F.col("e.nulls") / F.col("__rows")).alias("pct")))


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and share of each non-NULL value of each column."""
    counts = melt(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the aggregated (column, value) pairs, never over raw rows.
    total = F.sum("n").over(Window.partitionBy("column"))
    return counts.select("column", "value", F.col("n").cast("bigint"), (100.0 * F.col("n") / total).alias("pct"))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact count, mean, sample std, min, quartiles (linear interpolation) and max."""
    aggs = [F.expr(f"named_struct('count', count(`{c}`), 'mean', avg(`{c}`), 'std', stddev_samp(`{c}`), "
                   f"'min', min(`{c}`), 'q', percentile(`{c}`, array(0.25, 0.5, 0.75)), 'max', max(`{c}`)) AS `{c}`")
            for c in columns]
    long = _explode_stats(df.agg(*aggs), columns)
    return long.select("column", F.col("count").cast("bigint"), "mean", "std", "min",
                       F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"),
                       F.col("q")[2].alias("q75"), "max")


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r over pairwise-complete rows of each unordered pair of columns.

    Each row emits one (pair index, x, y) entry per pair with both values present
    and entries are aggregated by pair: a few hundred small aggregation groups
    with map-side partial aggregation.  Pairs are addressed by index into one
    value array, which keeps the plan small for any number of columns.
    """
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    vals = F.expr("array(" + ", ".join(f"CAST(`{c}` AS DOUBLE)" for c in columns) + ")")
    first = F.expr("array(" + ", ".join(str(i + 1) for i, _ in pairs) + ")")
    second = F.expr("array(" + ", ".join(str(j + 1) for _, j in pairs) + ")")
    k = F.col("k")
    long = (df.select(vals.alias("v"))
            .select("v", F.explode(F.sequence(F.lit(1), F.lit(len(pairs)))).alias("k"))
            .select(k, F.element_at("v", F.element_at(first, k)).alias("x"),
                    F.element_at("v", F.element_at(second, k)).alias("y"))
            .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))
    stats = long.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.corr("x", "y").alias("r"))
    names = df.sparkSession.createDataFrame(
        [(idx, columns[i], columns[j]) for idx, (i, j) in enumerate(pairs, start=1)],
        "k INT, col_a STRING, col_b STRING")
    out = names.join(stats, "k", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    r = F.when((n >= 2) & ~F.isnan(F.col("r")), F.col("r"))
    return out.select("col_a", "col_b", n.alias("n"), r.alias("r"))


def group_stats(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """n, mean, median and sample std of each column per group."""
    aggs = [F.expr(f"named_struct('n', count(`{c}`), 'mean', avg(`{c}`), 'median', percentile(`{c}`, 0.5), "
                   f"'std', stddev_samp(`{c}`)) AS `{c}`") for c in columns]
    long = _explode_stats(df.groupBy(group).agg(*aggs), columns, keep=[group])
    return long.select(group, "column", F.col("n").cast("bigint"), "mean", "median", "std")


def with_age_band(df: DataFrame, age_col: str = S.AGE, bands=S.AGE_BANDS) -> DataFrame:
    return df.withColumn("age_band", age_band(age_col, bands))


def mean_by_band(df: DataFrame, columns: Sequence[str], age_col: str = S.AGE,
                 bands=S.AGE_BANDS) -> DataFrame:
    """n and mean of each column per age band, bands with values only."""
    banded = with_age_band(df, age_col, bands).filter(F.col("age_band").isNotNull())
    aggs = [F.expr(f"named_struct('n', count(`{c}`), 'mean', avg(`{c}`)) AS `{c}`") for c in columns]
    long = _explode_stats(banded.groupBy("age_band").agg(*aggs), columns, keep=["age_band"])
    return (long.filter(F.col("n") > 0)
            .select("age_band", band_order("age_band", bands).alias("band_order"), "column",
                    F.col("n").cast("bigint"), "mean"))


def band_counts(df: DataFrame, age_col: str = S.AGE, flag: str = S.TARGET,
                bands=S.AGE_BANDS) -> DataFrame:
    """Rows and flagged rows per age band, every band present, in band order."""
    band = age_band(age_col, bands)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for label, _, _ in bands:
        aggs.append(F.struct(F.count_if(band == label).alias("n"),
                             F.count_if((band == label) & (F.col(flag) == 1)).alias("longevo")).alias(label))
    agg = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(label).alias("age_band"), F.lit(i).alias("band_order"), _q(label).alias("s"))
                    for i, (label, _, _) in enumerate(bands, start=1)])
    long = agg.select("__rows", F.explode(arr).alias("e"))
    return long.select(F.col("e.age_band").alias("age_band"), F.col("e.band_order").alias("band_order"),
                       F.col("e.s.n").cast("bigint").alias("n"),
                       F.col("e.s.longevo").cast("bigint").alias("longevo"),
                       F.when(F.col("__rows") > 0, 100.0 * F.col("e.s.n") / F.col("__rows")).alias("pct"))


def two_way_counts(df: DataFrame, columns: Sequence[str], by: str = S.TARGET) -> DataFrame:
    """Rows per (column, value, by) for non-NULL values."""
    return (melt(df, columns, ids=[by]).groupBy("column", "value", by)
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .select("column", "value", by, "n"))


def box_stats(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per (group, column)."""
    long = melt(df, columns, ids=[group])
    quart = (long.groupBy(group, "column")
             .agg(F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
             .select(group, "column", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                     F.col("q")[2].alias("q3")))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    # One statistics row per (group, column): a bounded table, so it is broadcast.
    joined = long.join(F.broadcast(quart.select(group, "column", lo.alias("lo"), hi.alias("hi"))),
                       [group, "column"])
    v = F.col("value")
    whisk = (joined.groupBy(group, "column")
             .agg(F.min(F.when(v >= F.col("lo"), v)).alias("whisker_low"),
                  F.max(F.when(v <= F.col("hi"), v)).alias("whisker_high"),
                  F.count_if(v < F.col("lo")).cast("bigint").alias("outliers_low"),
                  F.count_if(v > F.col("hi")).cast("bigint").alias("outliers_high")))
    return quart.join(whisk, [group, "column"]).select(
        group, "column", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
        "outliers_low", "outliers_high")


def equal_width_bin(value: Column, lo: Column, width: Column, bins: int) -> Column:
    """Bin index b with lo + b*w <= value < lo + (b+1)*w, the last bin closed."""
    b = F.floor((value - lo) / width).cast("int")
    b = F.when(value < lo + b * width, b - 1).when(value >= lo + (b + 1) * width, b + 1).otherwise(b)
    return F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))


def histograms(long: DataFrame, bins: int, keys: Sequence[str] = ("column",)) -> DataFrame:
    """Equal-width histogram of ``value`` per key with empty bins kept.

    Range is [min, max] of the key's values (widened by 0.5 each side when they
    are equal); the last bin is closed.
    """
    keys = list(keys)
    rng = long.groupBy(*keys).agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    same = F.col("mn") == F.col("mx")
    rng = rng.select(*keys,
                     F.when(same, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
                     F.when(same, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    binned = long.join(F.broadcast(rng), keys).select(
        *keys, equal_width_bin(F.col("value"), F.col("lo"), F.col("w"), bins).alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(*keys, "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, keys + ["bin"], "left")
    return out.select(*keys, "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_min"),
                      (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_max"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def density_curves(df: DataFrame, group: str, columns: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density per (column, group) on an evenly spaced grid.

    Bandwidth h = s * n^(-1/5) (Scott's rule, s the sample std); the grid spans
    [min - 3h, max + 3h].  Repeated values are counted once with a weight, so the
    work is points x distinct values, not points x rows.
    """
    long = melt(df, columns, ids=[group])
    stats = (long.groupBy("column", group)
             .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
                  F.min("value").alias("mn"), F.max("value").alias("mx"))
             .filter((F.col("n") >= 2) & (F.col("s") > 0)))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = stats.select("column", group, "n", h.alias("h"),
                         (F.col("mn") - 3 * h).alias("g0"), (F.col("mx") + 3 * h).alias("g1"))
    weights = long.groupBy("column", group, "value").agg(F.count(F.lit(1)).alias("k"))
    # Per-(column, group) statistics are bounded by columns x groups: broadcast.
    joined = weights.join(F.broadcast(stats), ["column", group])
    grid = joined.select("column", group, "value", "k", "n", "h", "g0", "g1",
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("g0") + F.col("point") * (F.col("g1") - F.col("g0")) / (points - 1)
    u = (x - F.col("value")) / F.col("h")
    contrib = grid.select("column", group, "point", x.alias("x"), "n", "h",
                          (F.col("k") * F.exp(-0.5 * u * u)).alias("c"))
    summed = contrib.groupBy("column", group, "point").agg(
        F.first("x").alias("x"), F.first("n").alias("n"), F.first("h").alias("h"), F.sum("c").alias("c"))
    dens = F.col("c") / (F.col("n") * F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5))
    return summed.select("column", group, F.col("point").cast("int"), "x", dens.alias("density"))


def pair_bin_counts(df: DataFrame, columns: Sequence[str], group: str = S.TARGET,
                    bins: int = 20) -> DataFrame:
    """2-D binned counts of each unordered pair over complete rows, per group.

    Each column is cut into ``bins`` equal-width bins over its [min, max] on the
    complete rows (the max falls in the last bin).  The ranges are scalar
    subqueries, which Spark merges into one aggregation and inlines as values.
    """
    complete = df.select(group, *columns).na.drop(subset=list(columns))
    binned_cols = []
    for c in columns:
        mn = complete.select(F.min(_q(c))).scalar()
        mx = complete.select(F.max(_q(c))).scalar()
        w = (mx - mn) / bins
        b = F.when(w == 0, F.lit(0)).otherwise(F.least(F.floor((_q(c) - mn) / w), F.lit(bins - 1)))
        binned_cols.append(b.cast("int").alias(c))
    binned = complete.select(group, *binned_cols)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    arr = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                             _q(a).alias("bin_a"), _q(b).alias("bin_b")) for a, b in pairs])
    long = binned.select(group, F.explode(arr).alias("p")).select(group, "p.*")
    return (long.groupBy("col_a", "col_b", group, "bin_a", "bin_b")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .select("col_a", "col_b", group, "bin_a", "bin_b", "n"))
