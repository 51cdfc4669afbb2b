"""Daily intake quality of every channel, kept current while requests stream in.

Every delivery is judged and counted as it comes.  Requests are counted once per day and channel, however
late a delivery comes: the ids seen so far are stream state, spread over the tasks by id and kept in the
checkpoint, as are the running sums.  So neither the split of the input into files nor their order nor a
restart changes the figures.  Without a time limit for late deliveries the ids can never be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.contract import Contract, load_contract
from cohortlab.operators.requests import validate_deliveries
from cohortlab.session import scratch_path, start_stream
from cohortlab.sources.tables import component_exists, read_table
from cohortlab.streaming.dashboard_stream import ROCKSDB
from cohortlab.streaming.scoring_stream import request_stream

ERROR_KINDS = ["unparseable", "unknown", "required", "range", "category"]
COUNTS = ["deliveries", "requests", "rejected", *ERROR_KINDS]
RESULT = "day DATE, channel STRING, " + ", ".join(f"{c} BIGINT" for c in COUNTS)


def intake_quality(deliveries: DataFrame, contract: Contract) -> DataFrame:
    """Per UTC day of receipt and channel: deliveries, different requests, and deliveries with each kind of error."""
    dated = deliveries.withColumn("day", F.to_date("received_at"))
    has = lambda kind: F.exists("errors", lambda e: e.startswith(kind)).cast("long").alias(kind)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    judged = validate_deliveries(dated, contract).select(
        "day", "channel", one.alias("deliveries"), none.alias("requests"), (~F.col("valid")).cast("long").alias("rejected"),
        *(has(kind) for kind in ERROR_KINDS))
    requests = dated.select("day", "channel", "request_id").dropDuplicates().select(
        "day", "channel", *((one if c == "requests" else none).alias(c) for c in COUNTS))
    return judged.union(requests).groupBy("day", "channel").agg(*(F.sum(c).alias(c) for c in COUNTS))


def run_quality_stream(spark: SparkSession, base_dir: str, checkpoint: str, result_path: str, available_now: bool = True):
    """Start (or resume) the stream; each batch writes all figures so far to a folder of its own under result_path."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    contract = load_contract(read_table(spark, base_dir, "feature_contract"))

    def publish(figures: DataFrame, batch: int) -> None:
        figures.write.mode("overwrite").parquet(f"{result_path}/batch={batch}")

    writer = (intake_quality(request_stream(spark, base_dir), contract).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    return start_stream(spark, writer, available_now)


def latest_quality(spark: SparkSession, result_path: str) -> DataFrame:
    """The figures of the last batch that was written; no rows if there was none."""
    if not component_exists(spark, result_path):
        return spark.createDataFrame([], RESULT)
    batches = spark.read.schema(f"{RESULT}, batch BIGINT").parquet(result_path)
    last = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == last).drop("batch")


def stream_request_quality(spark: SparkSession, base_dir: str, checkpoint: str | None = None,
                           result_path: str | None = None) -> DataFrame:
    """Drain the request stream and return each day's and channel's intake quality."""
    run = scratch_path(spark, "quality-stream")
    result_path = result_path or f"{run}/figures"
    run_quality_stream(spark, base_dir, checkpoint or f"{run}/checkpoint", result_path).awaitTermination()
    return latest_quality(spark, result_path)
