"""Loaders shared by the jobs: master table, adult cohort, parsed mortality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab import schema as S
from cohortlab.operators.cohort import adult_cohort, mortality_cohort
from cohortlab.operators.components import master_table
from cohortlab.sources.fixed_width import parse_mortality_lines
from cohortlab.sources.tables import read_components, read_table


def load_master(spark: SparkSession, base_dir: str, cycles=None) -> DataFrame:
    return master_table(read_components(spark, base_dir), cycles=cycles)


def load_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return adult_cohort(load_master(spark, base_dir))


def load_mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_mortality_lines(read_table(spark, base_dir, "mortality_records"))


def load_mortality_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return mortality_cohort(load_cohort(spark, base_dir), load_mortality(spark, base_dir))


def sql_sentinel_null(c: str) -> str:
    """SQL text: a survey column with the decoder sentinel turned into NULL."""
    return (f"CASE WHEN abs({c} - {S.SENTINEL!r}) <= {S.SENTINEL_ATOL!r} + {S.SENTINEL_RTOL!r} * "
            f"{S.SENTINEL!r} THEN NULL ELSE {c} END")
