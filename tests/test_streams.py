"""Streams resume from their checkpoints without losing or duplicating rows."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cohortlab.plans.history import dashboard_kpis
from cohortlab.plans.requests import REQUEST_QUALITY_SQL
from cohortlab.streaming import dashboard_stream, quality_stream, scoring_stream
from tests.compare import assert_same_rows, duck


def _landing(scratch, small_dir, name, parts=2):
    """Copy one landed table into a fresh folder as several files, as arrivals would land."""
    import pyarrow.parquet as pq

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(os.path.join(small_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}_{i}.parquet"))
    for other in os.listdir(small_dir):
        if other.endswith(".parquet") and other != f"{name}.parquet":
            shutil.copy(os.path.join(small_dir, other), folder)
    return folder


def test_dashboard_stream_restart_gives_the_batch_row(spark, small_dir, scratch):
    folder = _landing(scratch, small_dir, "prediction_history")
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "kpis")
    first = dashboard_stream.run_dashboard_stream(spark, folder, ckpt, out)
    first.awaitTermination()
    again = dashboard_stream.run_dashboard_stream(spark, folder, ckpt, out)
    again.awaitTermination()
    got = spark.read.parquet(out).first()
    want = dashboard_kpis(spark, small_dir).first()
    assert got["total_predicciones"] == want["total_predicciones"]
    assert abs(got["edad_biologica_promedio"] - want["edad_biologica_promedio"]) < 1e-9


def test_dashboard_stream_reads_a_folder_table_and_files_added_before_a_restart(spark, small_dir, scratch):
    whole = spark.read.parquet(os.path.join(small_dir, "prediction_history.parquet"))
    folder = os.path.join(scratch, "prediction_history.parquet")
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "kpis")
    for part in (0, 1):
        whole.filter(F.col("id") % 2 == part).repartition(2).write.mode("append").parquet(folder)
        dashboard_stream.run_dashboard_stream(spark, scratch, ckpt, out).awaitTermination()
        seen = spark.read.parquet(out).first()["total_predicciones"]
        assert seen == whole.filter(F.col("id") % 2 <= part).select("id").distinct().count()


def test_new_files_are_counted_in_one_batch(spark, small_dir, scratch):
    folder = _landing(scratch, small_dir, "prediction_history", parts=4)
    query = dashboard_stream.run_dashboard_stream(spark, folder, os.path.join(scratch, "ckpt"), os.path.join(scratch, "kpis"))
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1


def test_scoring_stream_without_valid_requests_returns_no_rows(spark, small_dir, scratch):
    # Made-up payloads that no contract accepts, landed as a folder of part files.
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for name in os.listdir(small_dir):
        if not name.startswith("prediction_requests"):
            shutil.copy(os.path.join(small_dir, name), folder)
    spark.read.parquet(os.path.join(small_dir, "prediction_requests.parquet")).limit(20).withColumn(
        "payload", F.lit("{broken")).repartition(2).write.parquet(os.path.join(folder, "prediction_requests.parquet"))
    assert scoring_stream.stream_score_requests(spark, folder).count() == 0


def test_scoring_stream_restart_has_no_duplicates(spark, small_dir, scratch):
    folder = _landing(scratch, small_dir, "prediction_requests")
    ckpt = os.path.join(scratch, "ckpt")
    hist, quar = os.path.join(scratch, "history"), os.path.join(scratch, "quarantine")
    models = os.path.join(scratch, "models")
    q = scoring_stream.run_scoring_stream(spark, folder, ckpt, hist, quar, root=models)
    q.awaitTermination()
    n1 = spark.read.parquet(hist).count()
    # A fresh checkpoint replays every request: ids already written must not repeat.
    q = scoring_stream.run_scoring_stream(spark, folder, os.path.join(scratch, "ckpt-again"), hist, quar,
                                          root=models)
    q.awaitTermination()
    h = spark.read.parquet(hist)
    assert h.count() == n1 == h.select("id").distinct().count()
    rejected = spark.read.parquet(quar)
    total = spark.read.parquet(os.path.join(small_dir, "prediction_requests.parquet")) \
        .select("request_id").distinct().count()
    assert n1 + rejected.select(F.countDistinct("request_id")).first()[0] == total
    # Rule-based columns of the scored rows.
    bad = h.filter((F.col("es_longevo") != (F.col("probabilidad") >= 0.5))
                   | (F.col("edad_cronologica").isNull() != F.col("gap").isNull())
                   | (F.col("edad_cronologica").isNull() != F.col("riesgo_mortalidad_10y").isNull())
                   | (F.abs(F.col("gap") - F.bround(F.col("edad_biologica") - F.col("edad_cronologica"), 1)) > 1e-9)
                   | (F.col("email").isNotNull() & ~F.col("consent_save")))
    assert bad.count() == 0


@pytest.mark.parametrize("base", ["small_dir", "odd_dir"])
def test_request_quality_does_not_depend_on_files_order_or_stops(spark, request, scratch, base):
    landed = request.getfixturevalue(base)
    rows = spark.read.parquet(os.path.join(landed, "prediction_requests.parquet"))
    shuffled = rows.orderBy(F.xxhash64("payload", "received_at")).repartition(6)
    folder, ckpt, out = (os.path.join(scratch, n) for n in ("landing", "ckpt", "figures"))
    os.makedirs(folder)
    shutil.copy(os.path.join(landed, "feature_contract.parquet"), folder)
    table = os.path.join(folder, "prediction_requests.parquet")
    halves = shuffled.withColumn("half", F.xxhash64("payload", "received_at") % 2 == 0).persist()
    halves.where("half").drop("half").write.parquet(table)
    quality_stream.run_quality_stream(spark, folder, ckpt, out).awaitTermination()
    halves.where("NOT half").drop("half").write.mode("append").parquet(table)
    for _ in range(2):  # the second run finds nothing new
        quality_stream.run_quality_stream(spark, folder, ckpt, out).awaitTermination()
        assert_same_rows(quality_stream.latest_quality(spark, out), duck(landed), REQUEST_QUALITY_SQL)
    halves.unpersist()


def test_request_quality_of_no_deliveries(spark, scratch):
    assert quality_stream.latest_quality(spark, os.path.join(scratch, "none")).count() == 0


def test_stream_state_has_few_partitions(spark, small_dir, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    ckpt = os.path.join(scratch, "ckpt")
    try:
        quality_stream.run_quality_stream(spark, small_dir, ckpt, os.path.join(scratch, "figures")).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "150"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in os.listdir(os.path.join(ckpt, "state", "0")) if p.isdigit()]
    assert len(parts) == min(150, 2 * spark.sparkContext.defaultParallelism)
