"""Population drift on hand-worked, invented rows."""

import math

import pytest

from cohortlab.operators.drift import population_drift, range_cuts


def test_cuts_are_the_smallest_values_that_reach_each_tenth(spark):
    rows = [("a", float(v), 1) for v in range(1, 11)] + [("b", 5.0, 95), ("b", 6.0, 5), ("c", 1.0, 2), ("c", 2.0, 1), ("c", None, 9)]
    found = {r.column: r.cuts for r in range_cuts(spark.createDataFrame(rows, "column STRING, value DOUBLE, n BIGINT")).collect()}
    assert found == {"a": [float(v) for v in range(1, 10)], "b": [5.0], "c": [1.0, 2.0]}


def test_shares_and_index(spark):
    expected = spark.createDataFrame([(5.0, 1.0), (5.0, 1.0), (5.0, 2.0), (7.0, None)], "x DOUBLE, sex DOUBLE")
    observed = spark.createDataFrame([("2025-01", 5.0, 1.0), ("2025-01", 9.0, 3.0), ("2025-02", None, None)], "m STRING, x DOUBLE, sex DOUBLE")
    found = {(r.m, r.feature): r for r in population_drift(expected, observed, "m", ["x"], ["sex"]).collect()}
    assert len(found) == 4
    x, sex, none = found["2025-01", "x"], found["2025-01", "sex"], found["2025-02", "x"]
    # Cuts of x are 5 and 7, so the ranges hold 3/4, 1/4 and none of the expected values.
    index = lambda *pairs: sum((q - p) * math.log(q / p) for p, q in pairs)
    assert x.psi == pytest.approx(index((0.75, 0.5), (0.25, 1e-4), (1e-4, 0.5)))
    assert sex.psi == pytest.approx(index((2 / 3, 0.5), (1 / 3, 1e-4), (1e-4, 0.5)))
    assert (x.rows, x.missing_expected, x.missing_observed, sex.missing_expected) == (2, 0, 0, 0.25)
    assert (none.rows, none.missing_observed, none.psi) == (1, 1, None)
