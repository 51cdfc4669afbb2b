"""Transport files written by the test round-trip through the Spark data source."""

import math
import os

import numpy as np
import pytest

from cohortlab.sources.xport import XportDataSource, decode_ibm, encode_ibm, read_layout, write_xport


def test_ibm_float_round_trip():
    values = [0.0, 1.0, -2.5, 80.0, 5.397605346934028e-79, 123456.789, 1e-5, float("nan")]
    raw = np.frombuffer(encode_ibm(values), dtype=np.uint8).reshape(-1, 8)
    back = decode_ibm(raw)
    for a, b in zip(values, back):
        assert (math.isnan(a) and math.isnan(b)) or abs(a - b) <= 1e-14 * max(1.0, abs(a))


def test_read_through_spark_with_splits(spark, scratch):
    path = os.path.join(scratch, "DEMO.XPT")
    n = 1000
    seqn = list(range(93703, 93703 + n))
    age = [float(i % 81) if i % 50 else None for i in range(n)]
    zero = [0.0] * n
    cycle = ["2017-2018"] * n
    write_xport(path, {"SEQN": seqn, "RIDAGEYR": age, "INDFMPIR": zero, "SDDSRVYR": cycle})
    assert [v.name for v in read_layout(path).variables] == ["SEQN", "RIDAGEYR", "INDFMPIR", "SDDSRVYR"]
    spark.dataSource.register(XportDataSource)
    df = spark.read.format("xport").option("recordsPerPartition", 128).load(path)
    rows = sorted(df.collect(), key=lambda r: r["SEQN"])
    assert len(rows) == n and df.rdd.getNumPartitions() > 1
    assert rows[0]["SEQN"] == 93703 and rows[0]["RIDAGEYR"] is None and rows[1]["RIDAGEYR"] == 1.0
    assert rows[5]["INDFMPIR"] == 0.0 and rows[5]["SDDSRVYR"] == "2017-2018"
    pruned = spark.read.format("xport").option("columns", "SEQN,RIDAGEYR").load(path)
    assert pruned.columns == ["SEQN", "RIDAGEYR"]


def test_rejects_other_content(scratch):
    path = os.path.join(scratch, "page.XPT")
    with open(path, "wb") as fh:
        fh.write(b"<!DOCTYPE html><html>not a data file</html>")
    with pytest.raises(ValueError, match="not a SAS transport file"):
        read_layout(path)


def test_component_file_lands_into_the_master_table(spark, scratch):
    from cohortlab.operators.components import master_table
    from cohortlab.sources.xport import read_component_xport

    demo_path = os.path.join(scratch, "DEMO_J.XPT")
    bp_path = os.path.join(scratch, "BPX_J.XPT")
    write_xport(demo_path, {"SEQN": [1, 2, 3], "RIDAGEYR": [45, 72, None], "RIAGENDR": [1, 2, 1],
                            "INDFMPIR": [0.0, 1.5, None], "EXTRA": [9, 9, 9]})
    write_xport(bp_path, {"SEQN": [2, 3, 4], "BPXSY1": [120, None, 0], "BPXDI1": [0, 80, 70]})
    demo = read_component_xport(spark, demo_path, "demographics", "2017-2018")
    bp = read_component_xport(spark, bp_path, "blood_pressure", "2017-2018")
    assert demo.schema["SEQN"].dataType.simpleString() == "bigint" and "EXTRA" not in demo.columns
    rows = {r["SEQN"]: r for r in master_table({"demographics": demo, "blood_pressure": bp}).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["INDFMPIR"] == 0.0 and rows[2]["BPXSY1"] == 120.0 and rows[4]["BPXDI1"] == 70.0
    assert rows[4]["RIDAGEYR"] is None and rows[1]["DMDEDUC2"] is None
