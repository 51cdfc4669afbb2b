"""Declared schemas and readers of the landed tables.

Every table is read with its declared schema (no inference), so a drifted file
fails loudly instead of silently changing types.  Double NaN is normalised to
NULL once, at ingest, so later comparisons and averages follow SQL semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlab import schema as S


def _survey_schema(columns: list[str]) -> T.StructType:
    fields = [T.StructField("SEQN", T.LongType()), T.StructField("cycle", T.StringType())]
    fields += [T.StructField(c, T.DoubleType()) for c in columns]
    return T.StructType(fields)


COMPONENT_SCHEMAS = {name: _survey_schema(cols) for name, cols in S.COMPONENTS.items()}

MORTALITY_RECORDS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("record", T.StringType()),
])

PREDICTION_HISTORY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("es_longevo", T.BooleanType()),
    T.StructField("probabilidad", T.DoubleType()),
    T.StructField("edad_biologica", T.DoubleType()),
    T.StructField("edad_cronologica", T.DoubleType()),
    T.StructField("gap", T.DoubleType()),
    T.StructField("riesgo_mortalidad_10y", T.DoubleType()),
    T.StructField("features", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("consent_save", T.BooleanType()),
])

PREDICTION_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("payload", T.StringType()),
])

FEATURE_CONTRACT_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("required", T.BooleanType()),
    T.StructField("tier", T.StringType()),
    T.StructField("feature_group", T.StringType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("derived", T.BooleanType()),
    T.StructField("options", T.ArrayType(T.StructType([
        T.StructField("value", T.DoubleType()), T.StructField("label", T.StringType())]))),
    T.StructField("is_model_input", T.BooleanType()),
])

MODEL_REPORTS_SCHEMA = T.StructType([
    T.StructField("report_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = dict(COMPONENT_SCHEMAS)
TABLE_SCHEMAS.update({
    "mortality_records": MORTALITY_RECORDS_SCHEMA,
    "prediction_history": PREDICTION_HISTORY_SCHEMA,
    "prediction_requests": PREDICTION_REQUESTS_SCHEMA,
    "feature_contract": FEATURE_CONTRACT_SCHEMA,
    "model_reports": MODEL_REPORTS_SCHEMA,
})


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _nan_to_null(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(f"nanvl(`{f.name}`, CAST(NULL AS DOUBLE)) AS `{f.name}`")
        else:
            cols.append(f"`{f.name}`")
    return df.selectExpr(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    return _nan_to_null(df, schema)


def read_components(spark: SparkSession, base_dir: str,
                    names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read the survey component tables (all seven by default)."""
    return {n: read_table(spark, base_dir, n) for n in (names or list(S.COMPONENTS))}


def component_exists(spark: SparkSession, path: str) -> bool:
    """Existence probe of a landed source on the cluster file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a header CSV export of a known table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.option("header", True).option("mode", "FAILFAST").schema(schema).csv(path)
    return _nan_to_null(df, schema)
