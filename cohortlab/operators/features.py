"""Feature preparation fitted on training rows and applied as plain expressions.

Fitting is a small number of aggregation passes whose results (one value per
feature) are inlined as literals into the transform, exactly like a Spark ML
estimator/model pair; the transform is then a projection inside whole-stage
codegen.  ``preparation_stage`` packs the transform as a ``SQLTransformer`` so
preparation and model persist together as one ``PipelineModel``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


@dataclass
class PreparationStats:
    """Fitted preparation: medians/means/scales of numeric, modes/levels of categorical."""
    numeric: list[str]
    categorical: list[str]
    median: dict[str, float | None] = field(default_factory=dict)
    mean: dict[str, float | None] = field(default_factory=dict)
    scale: dict[str, float] = field(default_factory=dict)
    mode: dict[str, float | None] = field(default_factory=dict)
    levels: dict[str, list[float]] = field(default_factory=dict)

    def output_columns(self) -> list[str]:
        cols = [f"{c}__z" for c in self.numeric]
        for c in self.categorical:
            cols += [level_column(c, v) for v in self.levels.get(c, [])]
        return cols


def level_column(feature: str, level: float) -> str:
    return f"{feature}__{level:g}".replace(".", "_").replace("-", "m")


def fit_preparation(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> PreparationStats:
    """Fit on training rows only, in one aggregation pass: medians, mean and
    population std after median imputation, most frequent value (smallest on ties)
    and the distinct levels.

    The post-imputation moments follow from the pass's count, sum and sum of
    squares: every NULL contributes the median once.
    """
    st = PreparationStats(list(numeric), list(categorical))
    aggs = ["count(1) AS __n"]
    for c in numeric:
        aggs.append(f"named_struct('m', percentile(`{c}`, 0.5), 'k', count(`{c}`), 's', sum(`{c}`), "
                    f"'q', sum(`{c}` * `{c}`), 'a', avg(`{c}`), 'v', var_pop(`{c}`)) AS `n_{c}`")
    for c in categorical:
        aggs.append(f"named_struct('o', mode(`{c}`, true), 'l', array_sort(collect_set(`{c}`))) AS `c_{c}`")
    row = train.agg(*[F.expr(a) for a in aggs]).first()
    n = row["__n"]
    for c in numeric:
        r = row[f"n_{c}"]
        med, k = r["m"], r["k"]
        st.median[c] = med
        if not n or med is None:
            st.mean[c], st.scale[c] = None, 1.0
            continue
        miss = n - k
        mean = (r["s"] + miss * med) / n
        # Spread of the filled column: within-observed variance plus the shift of
        # observed mean and imputed values around the filled mean.
        var = (k * (r["v"] + (r["a"] - mean) ** 2) + miss * (med - mean) ** 2) / n
        st.mean[c] = mean
        sd = var ** 0.5 if var > 0 else 0.0
        st.scale[c] = 1.0 if sd == 0 else sd
    for c in categorical:
        r = row[f"c_{c}"]
        st.mode[c] = r["o"]
        st.levels[c] = [float(v) for v in (r["l"] or [])]
    return st


def stats_frame(spark, st: PreparationStats) -> DataFrame:
    """One row per feature: role, median, mean, scale and mode."""
    rows = [(c, "numeric", st.median[c], st.mean[c], st.scale[c], None) for c in st.numeric]
    rows += [(c, "categorical", None, None, None, st.mode[c]) for c in st.categorical]
    return spark.createDataFrame(rows, "feature STRING, role STRING, median DOUBLE, mean DOUBLE, "
                                       "scale DOUBLE, mode DOUBLE")


def _lit(v) -> str:
    return "NULL" if v is None else repr(float(v))


def transform_sql(st: PreparationStats) -> str:
    """SELECT statement applying the fitted preparation (for a SQLTransformer)."""
    parts = []
    for c in st.numeric:
        filled = f"coalesce(`{c}`, {_lit(st.median[c])})"
        parts.append(f"(({filled}) - {_lit(st.mean[c] if st.mean[c] is not None else 0.0)}) / "
                     f"{_lit(st.scale[c])} AS `{c}__z`")
    for c in st.categorical:
        filled = f"coalesce(`{c}`, {_lit(st.mode[c])})"
        for v in st.levels.get(c, []):
            parts.append(f"CASE WHEN {filled} = {_lit(v)} THEN 1.0 ELSE 0.0 END AS `{level_column(c, v)}`")
    cols = ", ".join(parts) if parts else "*"
    return f"SELECT *, {cols} FROM __THIS__" if parts else "SELECT * FROM __THIS__"


def preparation_stage(st: PreparationStats):
    """The fitted preparation as a persistable pipeline stage."""
    from pyspark.ml.feature import SQLTransformer

    return SQLTransformer(statement=transform_sql(st))


def one_hot_long(df: DataFrame, st: PreparationStats, keys: Sequence[str]) -> DataFrame:
    """One row per (keys, feature, level) with the indicator of the mode-imputed value."""
    structs = []
    for c in st.categorical:
        filled = F.coalesce(_q(c), F.lit(st.mode[c]).cast("double"))
        for v in st.levels.get(c, []):
            structs.append(F.struct(F.lit(c).alias("feature"), F.lit(v).alias("level"),
                                    F.coalesce((filled == F.lit(v)).cast("int"), F.lit(0)).alias("indicator")))
    if not structs:
        return df.sparkSession.createDataFrame([], "feature STRING, level DOUBLE, indicator INT")
    return df.select(*keys, F.explode(F.array(*structs)).alias("e")).select(*keys, "e.*")


def dummy_long(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Dummy indicators dropping each feature's first (smallest) level; NULL gives 0.

    Levels are the distinct values over ``df`` (one small aggregate), inlined
    into one projection.
    """
    row = df.agg(*[F.array_sort(F.collect_set(_q(c))).alias(c) for c in columns]).first()
    structs = []
    for c in columns:
        for v in (row[c] or [])[1:]:
            structs.append(F.struct(F.lit(c).alias("feature"), F.lit(float(v)).alias("level"),
                                    F.coalesce((_q(c) == F.lit(float(v))).cast("int"), F.lit(0)).alias("indicator")))
    if not structs:
        return df.sparkSession.createDataFrame([], "feature STRING, level DOUBLE, indicator INT")
    return df.select(*keys, F.explode(F.array(*structs)).alias("e")).select(*keys, "e.*")


def standardize(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """z-scores with mean and population std over each column's non-NULL values.

    NULL stays NULL; a zero-spread column gives 0.  The statistics are one
    aggregate row inlined as literals.
    """
    row = df.agg(*[F.struct(F.avg(_q(c)).alias("m"), F.stddev_pop(_q(c)).alias("s")).alias(c)
                   for c in columns]).first()
    out = []
    for c in columns:
        m, s = row[c]["m"], row[c]["s"]
        if m is None:
            out.append(F.lit(None).cast("double").alias(c))
        elif not s:
            out.append(F.when(_q(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((_q(c) - F.lit(m)) / F.lit(s)).alias(c))
    return df.select(*keys, *out)
