"""Survival by age on hand-worked rows; hazard model and concordance against plain numpy.  All people are invented."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import survival as SV
from cohortlab.plans.mortality import mortality_hazard_model


def test_survival_by_age_on_hand_worked_rows(spark):
    rows = [(1.0, 68.0, 12.0, 1),   # dies at 69 years: 828 months
            (1.0, 69.0, 5.0, 0),    # starts at 828 and so is not yet observed there
            (1.0, 60.0, 200.0, 0),  # observed at 828 and 840
            (1.0, 69.0, 12.0, 1),   # dies at 840, which still counts
            (1.0, 66.0, 0.0, 1),    # never observed
            (1.0, 69.0, 13.0, 1),   # dies after 70
            (2.0, 30.0, 0.0, 0), (3.0, 20.0, 6.0, 1), (None, 40.0, 24.0, 1), (None, 40.0, 24.0, 0)]
    people = spark.createDataFrame(rows, "sex DOUBLE, age DOUBLE, months DOUBLE, died INT")
    found = {(r.sex, r.age): (r.deaths, r.survival) for r in SV.survival_to_age(people, "sex", "age").collect()}
    assert len(found) == 4 * 52
    # At 828: one of the first and third person dies.  At 840: those observed are the third, fourth and sixth.
    assert found[1.0, 18] == found[1.0, 68] == (2, pytest.approx(1 / 2 * 2 / 3))
    assert found[1.0, 69] == (1, pytest.approx(2 / 3))
    assert found[2.0, 18] == (0, 1.0)
    assert found[3.0, 20] == (1, 0.0) and found[3.0, 21] == (0, 1.0)
    assert found[None, 41] == (1, 0.5) and found[None, 42] == (0, 1.0)


def _people(n, seed=5):
    pick = random.Random(seed)
    rows = []
    for _ in range(n):
        x = [pick.gauss(0, 1), float(pick.random() < 0.3), pick.gauss(0, 1)]
        time = min(int(pick.expovariate(0.03 * np.exp(0.8 * x[0] - 0.5 * x[1]))), 60)
        rows.append((float(time), int(time < 60 and pick.random() < 0.8), x, round(x[0], 1)))
    return rows


def _likelihood(rows, beta):
    value = -0.5 * beta @ beta
    for time, died, x, _ in rows:
        if died:
            value += np.dot(x, beta) - np.log(sum(np.exp(np.dot(y, beta)) for t, _, y, _ in rows if t >= time))
    return value


def test_hazard_model_is_at_the_likelihoods_maximum(spark):
    rows = _people(150)
    people = spark.createDataFrame(rows, "months DOUBLE, died INT, x ARRAY<DOUBLE>, risk DOUBLE").repartition(5)
    beta = SV.fit_hazard_model(people, 3).coefficients
    for i in range(3):
        step = np.eye(3)[i] * 1e-4
        slope = (_likelihood(rows, beta + step) - _likelihood(rows, beta - step)) / 2e-4
        assert abs(slope) < 1e-4
    assert beta[0] > 0.4 and beta[1] < 0


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_concordance_counts_all_pairs(spark, adaptive):
    rows = _people(200, 8)
    won = [1.0 if a[3] > b[3] else 0.5 if a[3] == b[3] else 0.0
           for a, b in itertools.permutations(rows, 2) if a[1] and b[0] > a[0]]
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)  # without it the risks are split over several tasks
    try:
        people = spark.createDataFrame(rows, "months DOUBLE, died INT, x ARRAY<DOUBLE>, risk DOUBLE")
        assert SV.concordance(people, "risk") == pytest.approx(sum(won) / len(won), abs=1e-12)
        assert SV.concordance(people.where("died = 0"), "risk") is None
        assert SV.concordance(people.where("1 = 0"), "risk") is None
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_hazard_ratios_of_the_landed_tables(spark, small_dir):
    found = mortality_hazard_model(spark, small_dir)
    rows = found.collect()
    assert len({(r.feature, r.level) for r in rows}) == len(rows)
    age = next(r for r in rows if r.feature == "RIDAGEYR")
    assert age.hazard_ratio > 1.5 and age.persons > age.deaths > 0
    assert 0.5 < age.age_concordance <= 1 and age.concordance > age.age_concordance - 0.02
    assert found.where(F.col("level").isNull()).count() == 6
