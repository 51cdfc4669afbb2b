"""Keep the dashboard headline figures current while predictions stream in.

Late and repeated rows are handled by streaming de-duplication on the prediction
id (its state lives in the checkpoint, so a restart resumes with the ids already
counted); the headline aggregation runs in complete mode and every micro-batch
rewrites the one-row result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.history import dashboard_kpis
from cohortlab.session import scratch_path, start_stream
from cohortlab.sources.tables import PREDICTION_HISTORY_SCHEMA

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# A batch takes all new files up to this many bytes: its fixed cost does not grow with the number of files.
BATCH_BYTES = 512 << 20


def history_stream(spark: SparkSession, base_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return (spark.readStream.schema(PREDICTION_HISTORY_SCHEMA)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{base_dir}/prediction_history*.parquet"))


def run_dashboard_stream(spark: SparkSession, base_dir: str, checkpoint: str, result_path: str,
                         available_now: bool = True):
    """Start (or resume) the running dashboard aggregation."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    kpis = dashboard_kpis(history_stream(spark, base_dir).dropDuplicates(["id"]))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(result_path)

    writer = (kpis.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return start_stream(spark, writer, available_now)


def stream_dashboard_kpis(spark: SparkSession, base_dir: str, checkpoint: str | None = None,
                          result_path: str | None = None) -> DataFrame:
    """Drain the history stream and return the current headline row."""
    run = scratch_path(spark, "dashboard-stream")
    result_path = result_path or f"{run}/kpis"
    query = run_dashboard_stream(spark, base_dir, checkpoint or f"{run}/checkpoint", result_path)
    query.awaitTermination()
    return spark.read.parquet(result_path).select(
        F.col("total_predicciones").cast("bigint"), "pct_longevos", "edad_biologica_promedio", "gap_promedio",
        "riesgo_mortalidad_promedio")
