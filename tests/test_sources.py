"""Fixed-width parsing, Latin-1 text landing and sinks, with files written by the tests."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlab.sources.fixed_width import check_mortality_codes, parse_mortality_lines, read_mortality_text
from cohortlab.sources.sinks import load_table, verify_written, write_partitioned


def _line(seqn, elig, mort, fut="  ."):
    return f"{seqn:<14}{elig}{mort}{' ' * 29}{fut}"


def test_parse_fields_truncation_and_blank_lines(spark):
    rows = [("linked_mortality_2017_2018_00.dat", 1, _line(93703, "1", "0", "131")),
            ("linked_mortality_2017_2018_00.dat", 2, _line(93704, "2", ".")),
            ("linked_mortality_2017_2018_00.dat", 3, "   "),
            ("linked_mortality_2017_2018_00.dat", 4, _line(93705, "1", "1")[:16]),
            ("linked_mortality_2005_2006_00.dat", 1, _line(31000, "3", "x", " 12"))]
    df = spark.createDataFrame(rows, "file_name STRING, line_no INT, record STRING")
    out = {r["SEQN"]: r for r in parse_mortality_lines(df).collect()}
    assert set(out) == {93703, 93704, 93705, 31000}
    assert out[93703]["cycle"] == "2017-2018" and out[93703]["FUTIME"] == 131.0
    assert out[93704]["MORTSTAT"] is None and out[93704]["FUTIME"] is None
    assert out[93705]["MORTSTAT"] == 1.0 and out[93705]["FUTIME"] is None
    assert out[31000]["cycle"] == "2005-2006" and out[31000]["MORTSTAT"] is None


def test_out_of_domain_status_fails_with_sorted_values(spark):
    rows = [("f_2017_2018", i, _line(i, "1", m, "100")) for i, m in enumerate(["0", "3", "1", "2", "3"])]
    parsed = parse_mortality_lines(spark.createDataFrame(rows, "file_name STRING, line_no INT, record STRING"))
    with pytest.raises(ValueError, match=r"\[2.0, 3.0\]"):
        check_mortality_codes(parsed)


def test_latin1_text_is_decoded(spark, scratch):
    path = os.path.join(scratch, "linked_mortality_2009_2010_00.dat")
    with open(path, "wb") as fh:
        fh.write((_line(51000, "1", "0", "100") + "\n").encode("latin-1"))
        fh.write(("51001é        1" + "1" + " " * 29 + " 40\n").encode("latin-1"))
    lines = read_mortality_text(spark, path)
    recs = [r["record"] for r in lines.collect()]
    assert any("é" in r for r in recs)
    parsed = {r["SEQN"]: r for r in parse_mortality_lines(lines).collect()}
    assert parsed[51000]["cycle"] == "2009-2010"


def test_partitioned_rerun_replaces_a_cycle(spark, scratch):
    path = os.path.join(scratch, "master")
    a = spark.createDataFrame([(1, "2015-2016"), (2, "2017-2018")], "SEQN BIGINT, cycle STRING")
    write_partitioned(a, path)
    write_partitioned(spark.createDataFrame([(3, "2017-2018")], "SEQN BIGINT, cycle STRING"), path)
    got = sorted((r["SEQN"], r["cycle"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, "2015-2016"), (3, "2017-2018")]
    verify_written(spark, spark.read.parquet(path), path)


def test_load_receipt_replace_and_append(spark, scratch):
    path = os.path.join(scratch, "table")
    df = spark.createDataFrame([(1, 2.0)], "` SEQN ` BIGINT, RIDAGEYR DOUBLE")
    r1 = load_table(df, path, "cohort", "replace").first()
    r2 = load_table(df, path, "cohort", "append").first()
    assert (r1["rows_loaded"], r2["rows_loaded"], r1["columns_loaded"]) == (1, 2, 2)
    assert spark.read.parquet(path).columns == ["seqn", "ridageyr"]
    with pytest.raises(ValueError):
        load_table(df.filter(F.lit(False)), path, "cohort", "replace")


def test_csv_round_trip(spark, small_dir, scratch):
    from cohortlab.sources.sinks import write_csv
    from cohortlab.sources.tables import read_csv_table, read_table

    demo = read_table(spark, small_dir, "demographics")
    path = os.path.join(scratch, "demo_csv")
    write_csv(demo, path)
    back = read_csv_table(spark, path, "demographics")
    assert back.columns == demo.columns
    assert back.exceptAll(demo).count() == 0 and demo.exceptAll(back).count() == 0
