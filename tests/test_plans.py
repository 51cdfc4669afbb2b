"""Physical-plan properties the jobs rely on at scale."""

from cohortlab.plans import history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_address_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(history.history_for_email(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_history_scan_prunes_the_feature_json(spark, small_dir):
    plan = _plan(history.dashboard_kpis(spark, small_dir))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "features" not in scan.split("ReadSchema")[-1]


def test_fold_reads_only_the_columns_a_job_uses(spark, small_dir):
    from cohortlab.plans import profiles

    plan = _plan(profiles.two_way_counts(spark, small_dir))
    schemas = [line.split("ReadSchema")[-1] for line in plan.split("\n") if "FileScan parquet" in line]
    assert schemas and not any("BMXWT" in s or "LBXTC" in s for s in schemas)
    assert any("HSD010" in s for s in schemas)
