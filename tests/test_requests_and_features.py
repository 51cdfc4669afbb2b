"""Contract validation, derived BMI, preparation fitting and encodings."""

import json

from pyspark.sql import functions as F

from cohortlab.operators import features as FE
from cohortlab.operators import requests as R
from cohortlab.operators.contract import load_contract
from cohortlab.sources.tables import read_table

VALID = {"RIAGENDR": 1, "RIDRETH3": 3, "BMXWT": 82, "BMXHT": 175, "BMXBMI": 26.8, "BMXWAIST": 98,
         "BPXSY1": 128, "BPXDI1": 80, "BPXPLS": 72, "LBXTC": 190, "LBXGLU": 99}


def _requests(spark, payloads):
    rows = [(i, f"2025-01-0{1 + i % 9} 00:00:00", "web", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "request_id BIGINT, received_at STRING, channel STRING, payload STRING") \
        .withColumn("received_at", F.to_timestamp("received_at"))


def test_validation_cases(spark, small_dir):
    contract = load_contract(read_table(spark, small_dir, "feature_contract"))
    minimal = {k: v for k, v in VALID.items() if k not in ("RIDRETH3", "LBXTC", "LBXGLU")}
    payloads = [json.dumps({"features": VALID, "edad_cronologica": 64}),
                json.dumps({"features": minimal}),
                json.dumps({"features": {"RIAGENDR": 1}}),
                json.dumps({"features": dict(VALID, RIAGENDR=9)}),
                json.dumps({"features": dict(VALID, BMXBMI=999)}),
                json.dumps({"features": dict(VALID, NO_EXISTE=1, bmxwt=None)}),
                '{"features": {"RIAGENDR": 1, "BMXWT": 8',
                json.dumps({"edad_cronologica": 50}),
                json.dumps({"features": dict(VALID, LBXTC=None, BMXWT=None)})]
    out = {r["request_id"]: r for r in R.validate(_requests(spark, payloads), contract).collect()}
    assert out[0]["valid"] and out[1]["valid"]
    assert out[2]["errors"][:2] == ["required:BMXWT", "required:BMXHT"] and not out[2]["valid"]
    assert out[3]["errors"] == ["category:RIAGENDR"]
    assert out[4]["errors"] == ["range:BMXBMI"]
    assert out[5]["errors"] == ["unknown:NO_EXISTE,bmxwt"]
    assert out[6]["errors"] == ["unparseable"] and out[7]["errors"] == ["unparseable"]
    assert out[8]["errors"] == ["required:BMXWT"]


def test_earliest_delivery_wins(spark, small_dir):
    contract = load_contract(read_table(spark, small_dir, "feature_contract"))
    rows = [(1, "2025-01-02 00:00:05", "web", json.dumps({"features": {"RIAGENDR": 9}})),
            (1, "2025-01-02 00:00:01", "web", json.dumps({"features": VALID}))]
    df = spark.createDataFrame(rows, "request_id BIGINT, received_at STRING, channel STRING, payload STRING") \
        .withColumn("received_at", F.to_timestamp("received_at"))
    assert [r["valid"] for r in R.validate(df, contract).collect()] == [True]


def test_form_bmi_rounds_half_up(spark):
    payloads = [json.dumps({"features": {"BMXWT": 82, "BMXHT": 175, "BMXBMI": 26.8}}),
                json.dumps({"features": {"BMXWT": 0, "BMXHT": 175}}),
                json.dumps({"features": {"BMXWT": 60, "BMXHT": 150, "BMXBMI": 30.0}})]
    out = {r["request_id"]: r for r in R.derive_bmi(R.parse_payload(_requests(spark, payloads))).collect()}
    assert out[0]["bmi_derived"] == 26.8 and not out[0]["bmi_differs"]
    assert out[1]["bmi_derived"] is None and not out[1]["bmi_differs"]
    assert out[2]["bmi_derived"] == 26.7 and out[2]["bmi_differs"]


def test_preparation_statistics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0), (2.0, 2.0), (2.0, 1.0), (None, None), (5.0, 5.0)],
                               "x DOUBLE, c DOUBLE").filter(F.col("x").isNull() | (F.col("x") < 5))
    st = FE.fit_preparation(df, ["x"], ["c"])
    assert st.median["x"] == 1.5 and st.mode["c"] == 1.0 and st.levels["c"] == [1.0, 2.0]
    filled = [1.0, 1.0, 2.0, 2.0, 1.5]
    mean = sum(filled) / 5
    assert abs(st.mean["x"] - mean) < 1e-12
    assert abs(st.scale["x"] - (sum((v - mean) ** 2 for v in filled) / 5) ** 0.5) < 1e-12
    const = FE.fit_preparation(spark.createDataFrame([(3.0,), (3.0,)], "x DOUBLE"), ["x"], [])
    assert const.scale["x"] == 1.0


def test_one_hot_unseen_level_is_all_zero(spark):
    st = FE.PreparationStats(numeric=[], categorical=["c"], mode={"c": 1.0}, levels={"c": [1.0, 2.0]})
    df = spark.createDataFrame([(1, 2.0), (2, 7.0), (3, None)], "k INT, c DOUBLE")
    got = {(r["k"], r["level"]): r["indicator"] for r in FE.one_hot_long(df, st, ["k"]).collect()}
    assert got == {(1, 1.0): 0, (1, 2.0): 1, (2, 1.0): 0, (2, 2.0): 0, (3, 1.0): 1, (3, 2.0): 0}


def test_standardize_law(spark):
    df = spark.createDataFrame([(1, 1.0, 4.0), (2, 3.0, 4.0), (3, None, 4.0), (4, 8.0, 4.0)], "k INT, a DOUBLE, b DOUBLE")
    out = FE.standardize(df, ["a", "b"], ["k"])
    row = out.agg(F.avg("a").alias("m"), F.stddev_pop("a").alias("s"), F.max(F.abs("b")).alias("b")).first()
    assert abs(row["m"]) < 1e-12 and abs(row["s"] - 1) < 1e-12 and row["b"] == 0.0


def test_field_groups_skip_derived_and_keep_order(spark, small_dir):
    from cohortlab.operators.contract import field_groups

    rows = {(r["tier"], r["feature_group"]): r["codes"] for r in
            field_groups(read_table(spark, small_dir, "feature_contract")).collect()}
    assert all("BMXBMI" not in codes for codes in rows.values())
    body = [codes for (tier, group), codes in rows.items() if tier == "essential" and group == "Body"][0]
    assert body == ["BMXWT", "BMXHT", "BMXWAIST"]


def test_report_kind(spark):
    from cohortlab.operators.reports import report_kind

    df = spark.createDataFrame([("longevity_combined_v3",), ("bioage_2013_baseline",), ("mortality_10y_v1",),
                                ("baseline_2017_logistic",)], "n STRING")
    assert [r[0] for r in df.select(report_kind(F.col("n"))).collect()] == \
        ["classification", "regression", "mortality", "classification"]


def test_preparation_ignores_test_rows(spark, small_dir):
    from cohortlab import schema as S
    from cohortlab.plans.splits import classification_split

    split = classification_split(spark, small_dir).persist()
    fit = FE.fit_preparation(split.filter("split = 'train'"), S.NUMERIC, S.CATEGORICAL)
    shifted = split.select(*[(F.when(F.col("split") == "test", F.col(c) * 1000 + 7).otherwise(F.col(c))).alias(c)
                             if c in S.NUMERIC else F.col(c) for c in split.columns])
    again = FE.fit_preparation(shifted.filter("split = 'train'"), S.NUMERIC, S.CATEGORICAL)
    assert fit.median == again.median and fit.scale == again.scale and fit.mode == again.mode
    frame = {r["feature"]: r for r in FE.stats_frame(spark, fit).collect()}
    assert len(frame) == 36 and frame["RIAGENDR"]["role"] == "categorical" and frame["BMXWT"]["scale"] > 0
    split.unpersist()
