"""Reproducible, partition-independent splits and samples.

Membership is a function of (seed, key) only: rows are ordered by a 64-bit hash of
the seed and the key columns, and exact sizes come from an exact rank in that
order.  The rank is computed without a global sort: rows are counted per hash
bucket (the top bits of the hash, a bounded table), bucket offsets come from a
cumulative sum over those counts, and rows are numbered only inside their own
bucket.  Hash buckets are uniform, so no task ever holds more than its share.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab import schema as S

BUCKET_BITS = 12


def hash_order(seed: int | str, keys: Sequence[str], salt: str = "") -> Column:
    """A deterministic 64-bit hash of (seed, salt, keys)."""
    return F.xxhash64(F.lit(f"{seed}{salt}"), *[F.col(k) for k in keys])


def hash_rank(df: DataFrame, keys: Sequence[str], seed: int | str, strata: Sequence[str] = (),
              salt: str = "", bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``_rank`` (1-based position in hash order within the stratum) and ``_n``
    (stratum size).

    Only the per-(stratum, bucket) count table, bounded by the number of strata
    times ``2**bucket_bits``, is broadcast.
    """
    strata = list(strata)
    d = df.withColumn("_h", hash_order(seed, keys, salt))
    d = d.withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
    counts = d.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*strata)
    offsets = counts.select(*strata, "_b", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
                            F.sum("_c").over(whole).alias("_n"))
    joined = d.join(F.broadcast(offsets), strata + ["_b"])
    inner = Window.partitionBy(*strata, "_b").orderBy("_h", *keys)
    return joined.withColumn("_rank", F.col("_off") + F.row_number().over(inner)).drop("_off", "_b", "_h")


def _ceil_frac(n: Column, fraction: float) -> Column:
    """ceil(fraction * n) in exact decimal arithmetic."""
    f = F.lit(Decimal(str(fraction)))
    return F.ceil(n.cast("decimal(38,0)") * f).cast("bigint")


def _floor_frac(n: Column, fraction: float) -> Column:
    f = F.lit(Decimal(str(fraction)))
    return F.floor(n.cast("decimal(38,0)") * f).cast("bigint")


def _round_frac(n: Column, fraction: float) -> Column:
    f = F.lit(Decimal(str(fraction)))
    return F.round(n.cast("decimal(38,0)") * f, 0).cast("bigint")


def hash_split(df: DataFrame, keys: Sequence[str] = S.KEY, test_fraction: float = 0.2,
               seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction * n) rows are 'test'."""
    ranked = hash_rank(df, keys, seed, salt=":split")
    test = F.col("_rank") <= _ceil_frac(F.col("_n"), test_fraction)
    return ranked.withColumn("split", F.when(test, "test").otherwise("train")).drop("_rank", "_n")


def stratified_allocation(class_counts: DataFrame, label: str, test_fraction: float) -> DataFrame:
    """Test rows per class: floor shares plus the remainder by largest fractional part.

    Totals ceil(fraction * n); every class is within one row of fraction * n_c.
    The input has one row per class.
    """
    f = Decimal(str(test_fraction))
    exact = F.col("_n").cast("decimal(38,0)") * F.lit(f)
    base = F.floor(exact).cast("bigint")
    c = class_counts.select(label, "_n", base.alias("_base"), (exact - F.floor(exact)).alias("_rem"))
    # One row per class: a global window over them is trivially small.
    all_rows = Window.partitionBy()
    total = _ceil_frac(F.sum("_n").over(all_rows), test_fraction)
    extra = total - F.sum("_base").over(all_rows)
    order = Window.orderBy(F.col("_rem").desc(), F.col(label))
    c = c.withColumn("_take", F.col("_base") + F.when(F.row_number().over(order) <= extra, 1).otherwise(0))
    return c.select(label, "_take")


def stratified_split(df: DataFrame, label: str = S.TARGET, keys: Sequence[str] = S.KEY,
                     test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` keeping each class's share equal in train and test."""
    ranked = hash_rank(df, keys, seed, strata=[label], salt=":split")
    classes = ranked.groupBy(label).agg(F.first("_n").alias("_n"))
    alloc = stratified_allocation(classes, label, test_fraction)
    # One allocation row per label class: broadcast.
    out = ranked.join(F.broadcast(alloc), label)
    test = F.col("_rank") <= F.col("_take")
    return out.withColumn("split", F.when(test, "test").otherwise("train")).drop("_rank", "_n", "_take")


def kfold_assign(df: DataFrame, label: str | None = S.TARGET, keys: Sequence[str] = S.KEY,
                 folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..folds-1; per class (or overall when ``label`` is None) the
    fold sizes differ by at most one."""
    ranked = hash_rank(df, keys, seed, strata=[label] if label else [], salt=":fold")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % folds).cast("int")).drop("_rank", "_n")


def exact_sample(df: DataFrame, fraction: float, keys: Sequence[str] = S.KEY, seed: int = 42) -> DataFrame:
    """Exactly round(fraction * n) rows chosen by hash order of (seed, keys)."""
    ranked = hash_rank(df, keys, seed, salt=":sample")
    return ranked.filter(F.col("_rank") <= _round_frac(F.col("_n"), fraction)).drop("_rank", "_n")


def regression_view(cohort: DataFrame, base_cycle: str = S.BASE_CYCLE, fraction: float = 0.4,
                    seed: int = 42) -> DataFrame:
    """Base cycle, older people of other cycles and a seeded sample of their younger adults."""
    keep = cohort.filter((F.col("cycle") == base_cycle) | (F.col(S.TARGET) == 1))
    young = cohort.filter((F.col("cycle") != base_cycle) & (F.col(S.TARGET) == 0))
    return keep.unionByName(exact_sample(young, fraction, seed=seed))


def class_ratio(df: DataFrame, label: str = S.TARGET) -> DataFrame:
    """negatives, positives and negatives / positives (1.0 without positives)."""
    agg = df.agg(F.count_if(F.col(label) == 0).cast("bigint").alias("negatives"),
                 F.count_if(F.col(label) == 1).cast("bigint").alias("positives"))
    return agg.withColumn("ratio", F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives"))
                          .otherwise(F.lit(1.0)))


def class_weights(df: DataFrame, label: str = S.TARGET) -> DataFrame:
    """Balanced weight n / (2 n_class) per class present."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    # At most one row per class.
    n = F.sum("n_class").over(Window.partitionBy())
    return per.select(F.col(label).cast("int").alias(label), F.col("n_class").cast("bigint"),
                      (n / (2.0 * F.col("n_class"))).alias("weight"))


def weight_column(df: DataFrame, label: str, weights: dict[int, float], name: str = "weight") -> DataFrame:
    """Attach a per-row weight from a small per-class weight table."""
    expr = None
    for cls, w in weights.items():
        cond = F.col(label) == cls
        expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
    return df.withColumn(name, expr.otherwise(F.lit(1.0)) if expr is not None else F.lit(1.0))


def split_summary(split_df: DataFrame, label: str = S.TARGET) -> DataFrame:
    """rows, positives and label mean per split."""
    return (split_df.groupBy("split")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_if(F.col(label) == 1).cast("bigint").alias("positives"))
            .withColumn("label_mean", F.col("positives") / F.col("rows")))
