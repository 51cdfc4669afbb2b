"""Writers: partitioned Parquet, verified writes, CSV exports, metadata and warehouse tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_col: str = "cycle") -> None:
    """Write Parquet partitioned by ``partition_col``, replacing only the partitions present.

    With dynamic partition overwrite a rerun of one cycle replaces that cycle and
    never duplicates it, while the other cycles stay untouched.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(partition_col).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def shape_and_nulls(df: DataFrame) -> dict:
    """Row count and NULL count of every column in one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns]
    row = df.agg(*aggs).first().asDict()
    rows = row.pop("__rows")
    return {"rows": rows, "columns": len(df.columns), "nulls": row}


def verify_written(spark: SparkSession, expected: DataFrame, path: str,
                   require_no_nulls: bool = False) -> dict:
    """Re-read a written Parquet table and check its shape against the frame written."""
    back = spark.read.parquet(path)
    want = expected.count()
    got = shape_and_nulls(back)
    if got["rows"] != want or got["columns"] != len(expected.columns):
        raise ValueError(f"written table {path} has {got['rows']} rows x {got['columns']} columns, "
                         f"expected {want} x {len(expected.columns)}")
    if require_no_nulls and any(got["nulls"].values()):
        raise ValueError(f"written table {path} holds NULL cells: "
                         f"{ {k: v for k, v in got['nulls'].items() if v} }")
    return got


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV export without any index column."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_metadata(spark: SparkSession, metadata: dict, path: str) -> None:
    """Persist a metadata document as one JSON line."""
    spark.createDataFrame([(json.dumps(metadata, sort_keys=True),)], "value STRING") \
        .coalesce(1).write.mode("overwrite").text(path)


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read a metadata document back; None when it does not exist."""
    from cohortlab.sources.tables import component_exists

    if not component_exists(spark, path):
        return None
    row = spark.read.text(path).first()
    return json.loads(row["value"]) if row else None


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names for a warehouse table; reject empty input."""
    if df.isEmpty():
        raise ValueError("refusing to load an empty DataFrame")
    return df.toDF(*[c.strip().lower() for c in df.columns])


def load_table(df: DataFrame, table_path: str, table_name: str, mode: str = "replace") -> DataFrame:
    """Load a frame into a Parquet warehouse table and return a one-row load receipt.

    ``mode`` is 'replace' or 'append'; the receipt counts the rows back from the
    table after the load.
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    spark = df.sparkSession
    ready = normalise_column_names(df)
    ready.write.mode("overwrite" if mode == "replace" else "append").parquet(table_path)
    rows = spark.read.parquet(table_path).count()
    return spark.createDataFrame(
        [(table_name, rows, len(ready.columns), mode)],
        "table_name STRING, rows_loaded BIGINT, columns_loaded INT, if_exists STRING")
