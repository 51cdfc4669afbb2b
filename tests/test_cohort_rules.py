"""Cohort rules on small rows built here (odd rows included)."""

from pyspark.sql import functions as F

from cohortlab import schema as S
from cohortlab.operators.cohort import adult_cohort, censored_target
from cohortlab.operators.components import master_table
from cohortlab.sources.tables import COMPONENT_SCHEMAS


def _master_row(seqn, cycle, **values):
    row = {"SEQN": seqn, "cycle": cycle}
    for c in S.MASTER_VARIABLES:
        row[c] = float(values[c]) if values.get(c) is not None else None
    return row


def _master(spark, rows):
    cols = ["SEQN", "cycle"] + S.MASTER_VARIABLES
    schema = "SEQN BIGINT, cycle STRING, " + ", ".join(f"{c} DOUBLE" for c in S.MASTER_VARIABLES)
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_adults_kept_and_flagged(spark):
    m = _master(spark, [_master_row(1, "2017-2018", RIDAGEYR=10, RIAGENDR=1, BMXBMI=18.0),
                        _master_row(2, "2017-2018", RIDAGEYR=45, RIAGENDR=2, BMXBMI=25.0),
                        _master_row(3, "2015-2016", RIDAGEYR=72, RIAGENDR=1, BMXBMI=28.0)])
    out = {r["SEQN"]: r["IS_LONGEVO"] for r in adult_cohort(m).collect()}
    assert out == {2: 0, 3: 1}


def test_recode_and_cardiovascular_fusion(spark):
    rows = []
    hsd = [1, 7, 9, 3]
    smq = [1, 2, 7, 1]
    e = [1, 2, 2, None]
    f = [2, 2, 9, None]
    bc = [2, 2, 2, None]
    for i in range(4):
        rows.append(_master_row(i + 1, "2017-2018", RIDAGEYR=40 + 10 * i, RIAGENDR=1, HSD010=hsd[i], SMQ020=smq[i],
                                MCQ160E=e[i], MCQ160F=f[i], MCQ160B=bc[i], MCQ160C=bc[i]))
    out = {r["SEQN"]: r for r in adult_cohort(_master(spark, rows)).collect()}
    assert [out[i]["MCQ_CVD"] for i in (1, 2, 3, 4)] == [1.0, 0.0, 0.0, None]
    assert out[2]["HSD010"] is None and out[3]["HSD010"] is None
    assert out[3]["SMQ020"] is None
    cols = adult_cohort(_master(spark, rows)).columns
    assert not any(c.startswith("MCQ160") for c in cols)
    assert cols == S.COHORT_COLUMNS


def test_null_age_dropped(spark):
    m = _master(spark, [_master_row(1, "2017-2018", RIDAGEYR=None, RIAGENDR=1),
                        _master_row(2, "2017-2018", RIDAGEYR=50, RIAGENDR=2)])
    assert [r["SEQN"] for r in adult_cohort(m).collect()] == [2]


def test_censoring_target(spark):
    df = spark.createDataFrame([(0.0, 150.0), (1.0, 60.0), (1.0, 150.0), (0.0, 60.0), (1.0, None)],
                               "MORTSTAT DOUBLE, FUTIME DOUBLE")
    got = [r[0] for r in df.select(censored_target()).collect()]
    assert got == [0, 1, 0, None, None]


def test_master_fold_sentinel_copies_and_cycles(spark):
    def comp(name, rows):
        return spark.createDataFrame(rows, COMPONENT_SCHEMAS[name])

    n = len(S.COMPONENTS["demographics"])
    demo = comp("demographics", [
        (1, "2017-2018", 50.0, 1.0) + (None,) * (n - 3) + (S.SENTINEL,),
        (1, "2017-2018", 50.0, 1.0) + (None,) * (n - 3) + (S.SENTINEL,),  # a re-landed copy
        (2, "2017-2018", 30.0, 2.0) + (None,) * (n - 2),
    ])
    lab = comp("lab_chemistry", [(9, "2017-2018", 180.0, None, None, None, None, None),
                                 (5, "2005-2006", 200.0, None, None, None, None, None)])
    out = {(r["SEQN"], r["cycle"]): r for r in master_table({"demographics": demo, "lab_chemistry": lab}).collect()}
    assert set(out) == {(1, "2017-2018"), (2, "2017-2018"), (9, "2017-2018")}
    assert out[(1, "2017-2018")]["INDFMPIR"] is None
    assert out[(9, "2017-2018")]["RIDAGEYR"] is None and out[(9, "2017-2018")]["LBXTC"] == 180.0
    assert "BMXWT" in out[(1, "2017-2018")].asDict()


def test_zero_is_not_a_sentinel(spark):
    df = spark.createDataFrame([(0.0,), (S.SENTINEL,), (1e-80,), (None,)], "x DOUBLE")
    from cohortlab.functions.columns import is_sentinel

    assert [r[0] for r in df.select(is_sentinel("x")).collect()] == [False, True, False, None]
    assert df.filter(F.col("x").isNull()).count() == 1
