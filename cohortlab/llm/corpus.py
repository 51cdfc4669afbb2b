"""Reading and handing on document tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import saved


BATCH_BYTES = 4 << 20


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents under base_dir.

    Texts differ much in length, so the session's Arrow batches are limited by bytes, not by rows alone.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/labels.parquet")


def texts(column: pa.Array, step: int = 256) -> Iterator[str]:
    """The texts of a column, a few at a time as Python strings; null counts as empty."""
    for at in range(0, len(column), step):
        for text in column.slice(at, step).to_pylist():
            yield text or ""


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def lower_ascii(text: str | Column) -> Column:
    """UTF-8 bytes of a text with only A-Z lower-cased; null counts as empty."""

    @F.arrow_udf("binary")
    def lowered(column: pa.Array) -> pa.Array:
        return pa.array((t.encode("utf-8", "replace").lower() for t in texts(column)), pa.binary())

    return lowered(text)
