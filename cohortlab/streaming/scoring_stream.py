"""Score prediction requests as a stream: validate, score, append to history,
quarantine rejects, and resume after a stop without loss or duplicates.

Progress is tracked by the stream checkpoint; each micro-batch keeps the earliest
delivery of every request and drops request ids already written to the history
or the quarantine, so a replayed batch or a redelivery is never scored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import requests as R
from cohortlab.operators import scoring as SC
from cohortlab.operators.contract import load_contract
from cohortlab.plans.serving import load_served
from cohortlab.session import scratch_path, start_stream
from cohortlab.sources.tables import PREDICTION_HISTORY_SCHEMA, PREDICTION_REQUESTS_SCHEMA, component_exists, read_table
from cohortlab.streaming.dashboard_stream import BATCH_BYTES


def request_stream(spark: SparkSession, base_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The landed request files of ``base_dir`` as a streaming source."""
    return (spark.readStream.schema(PREDICTION_REQUESTS_SCHEMA)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{base_dir}/prediction_requests*.parquet"))


def _processed_ids(spark: SparkSession, history_path: str, quarantine_path: str) -> DataFrame | None:
    parts = []
    if component_exists(spark, history_path):
        parts.append(spark.read.parquet(history_path).select(F.col("id").alias("request_id")))
    if component_exists(spark, quarantine_path):
        parts.append(spark.read.parquet(quarantine_path).select("request_id"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_scoring_stream(spark: SparkSession, base_dir: str, checkpoint: str, history_path: str,
                       quarantine_path: str, root: str | None = None, available_now: bool = True):
    """Start (or resume) the scoring stream; returns the streaming query handle.

    The history table exists from the start, also when no request turns out valid.
    """
    if not component_exists(spark, history_path):
        spark.createDataFrame([], PREDICTION_HISTORY_SCHEMA).write.parquet(history_path)
    contract = load_contract(read_table(spark, base_dir, "feature_contract"))
    models = load_served(spark, base_dir, root)

    def process(batch: DataFrame, epoch_id: int) -> None:
        first = R.first_delivery(batch)
        done = _processed_ids(spark, history_path, quarantine_path)
        if done is not None:
            first = first.join(done, "request_id", "left_anti")
        validated = R.validate(first, contract).persist()
        try:
            valid = validated.filter("valid")
            scored = SC.score(valid, models["longevity"], models["bioage"], models["mortality"], contract.codes)
            SC.append_new(SC.history_rows(scored, valid), history_path, "id")
            rejected = validated.filter(~F.col("valid")).select("request_id", "received_at", "channel", "payload",
                                                                "errors")
            SC.append_new(rejected, quarantine_path, "request_id")
        finally:
            validated.unpersist()

    writer = (request_stream(spark, base_dir).writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    return start_stream(spark, writer, available_now)


def stream_score_requests(spark: SparkSession, base_dir: str, checkpoint: str | None = None,
                          history_path: str | None = None, quarantine_path: str | None = None,
                          root: str | None = None) -> DataFrame:
    """Drain the request stream and return the scored history rows it produced."""
    run = scratch_path(spark, "scoring-stream")
    history_path = history_path or f"{run}/history"
    quarantine_path = quarantine_path or f"{run}/quarantine"
    query = run_scoring_stream(spark, base_dir, checkpoint or f"{run}/checkpoint", history_path,
                               quarantine_path, root)
    query.awaitTermination()
    return spark.read.parquet(history_path).select(
        F.col("id").alias("request_id"), "es_longevo", "probabilidad", "edad_biologica", "edad_cronologica", "gap",
        "riesgo_mortalidad_10y", "email", "consent_save")
