"""Survival analysis of followed people, those still alive included.

Risk sets are never listed per person.  Every sum over "all who are followed at least this long" is a
running total over distinct follow-up times, which are months and so few, however many people there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTHS = 12


def followed(linked: DataFrame) -> DataFrame:
    """Eligible people with a known state and length of follow-up; died is 1 or 0, months the length."""
    known = linked.where("ELIGSTAT = 1 AND MORTSTAT IS NOT NULL AND FUTIME IS NOT NULL")
    return known.withColumn("died", (F.col("MORTSTAT") == 1).cast("int")).withColumn("months", F.col("FUTIME").cast("double"))


def survival_to_age(people: DataFrame, group: str, age: str, to_age: int = 70, from_age: int = 18) -> DataFrame:
    """Per group and whole age below to_age: deaths up to to_age, and the chance of living that long.

    people has died and months beside the group and the age in years at which follow-up starts.  On the
    scale of age in months a person is observed from the start (not counted) to the end of follow-up.  The chance
    is the product, over all ages at which anyone of the group dies, of the share of those observed who live on.
    """
    start = F.col(age) * MONTHS
    observed = people.where("months > 0").select(group, start.alias("start"), (start + F.col("months")).alias("end"), "died")
    # At one age the people who start there are not yet observed; those who end there still are.
    steps = observed.selectExpr(f"`{group}`", "stack(2, start, 1, 0, 0, end, 0, 1, died) AS (month, starts, ends, deaths)")
    by_month = steps.groupBy(group, "month").agg(*(F.sum(c).alias(c) for c in ("starts", "ends", "deaths")))
    before = Window.partitionBy(group).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    at_risk = F.coalesce(F.sum(F.col("starts") - F.col("ends")).over(before), F.lit(0))
    dying = by_month.withColumn("at_risk", at_risk).where(f"deaths > 0 AND month <= {to_age * MONTHS}")
    # At most one entry per month of life; the oldest comes first, so that the chance never falls with age.
    hazards = dying.groupBy(group).agg(F.sort_array(F.collect_list(F.struct(
        "month", "deaths", (F.col("deaths") / F.col("at_risk")).alias("hazard"))), asc=False).alias("hazards"))
    groups = people.select(group).distinct()
    return groups.join(hazards.withColumnRenamed(group, "of"), F.col(group).eqNullSafe(F.col("of")), "left").select(
        group, F.expr("coalesce(hazards, array())").alias("hazards"),
        F.explode(F.sequence(F.lit(from_age), F.lit(to_age - 1))).alias("age")).withColumn(
        "ahead", F.expr(f"filter(hazards, h -> h.month > age * {MONTHS})")).select(
        group, "age", F.expr("aggregate(ahead, 0L, (n, h) -> n + h.deaths)").alias("deaths"),
        F.expr("aggregate(ahead, 1D, (p, h) -> p * (1 - h.hazard))").alias("survival"))


@dataclass
class HazardModel:
    """A fitted proportional-hazards model: one coefficient per column of x."""
    coefficients: np.ndarray
    steps: int


def _risk_sums(people: DataFrame, beta: np.ndarray) -> dict[str, np.ndarray]:
    """Per distinct follow-up time: deaths, their sum of x, and sums of e, e x and e x x' with e = exp(x beta).

    Each task adds up its own people, so one small matrix per task and time is shuffled, not the people.
    """
    size = len(beta)
    upper = np.triu_indices(size)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[float, np.ndarray] = {}
        for batch in batches:
            if batch.empty:
                continue
            x, died = np.vstack(batch["x"].to_numpy()), batch["died"].to_numpy(float)
            e = np.exp(x @ beta)
            row = np.column_stack([died, died[:, None] * x, e, e[:, None] * x, e[:, None] * x[:, upper[0]] * x[:, upper[1]]])
            times, place = np.unique(batch["months"].to_numpy(), return_inverse=True)
            summed = np.zeros((len(times), row.shape[1]))
            np.add.at(summed, place, row)
            for time, values in zip(times, summed):
                totals[time] = totals.get(time, 0) + values
        if totals:
            yield pd.DataFrame({"months": list(totals), "sums": list(totals.values())})

    width = 2 + 2 * size + len(upper[0])
    parts = people.select("months", "died", "x").mapInPandas(add_up, "months double, sums array<double>")
    rows = parts.groupBy("months").agg(*(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width))).toPandas()
    rows = rows.sort_values("months", ascending=False).to_numpy(float)[:, 1:]
    cuts = np.cumsum([1, size, 1, size])
    deaths, events, e, ex, exx = np.split(rows, cuts, axis=1)
    return {"deaths": deaths[:, 0], "events": events, "e": e[:, 0].cumsum(), "ex": ex.cumsum(axis=0), "exx": exx.cumsum(axis=0)}


def fit_hazard_model(people: DataFrame, size: int, penalty: float = 1.0, tolerance: float = 1e-9,
                     most_steps: int = 50) -> HazardModel:
    """Coefficients that maximise the partial likelihood (Breslow's ties) less penalty / 2 times their squares.

    people has months, died (0 or 1) and x, an array of size doubles.  Newton's steps are halved until they
    improve the likelihood, so they end at its only maximum.
    """
    upper = np.triu_indices(size)

    def at(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        s = _risk_sums(people, beta)
        die = s["deaths"] > 0
        deaths, e = s["deaths"][die], s["e"][die]
        mean = s["ex"][die] / e[:, None]
        value = s["events"].sum(axis=0) @ beta - deaths @ np.log(e) - penalty / 2 * beta @ beta
        slope = s["events"].sum(axis=0) - deaths @ mean - penalty * beta
        curve = np.zeros((size, size))
        curve[upper] = deaths @ (s["exx"][die] / e[:, None])
        curve = curve + np.triu(curve, 1).T - (mean * deaths[:, None]).T @ mean + penalty * np.eye(size)
        return value, slope, curve

    beta = np.zeros(size)
    if not size:
        return HazardModel(beta, 0)
    value, slope, curve = at(beta)
    for step in range(most_steps):
        move = np.linalg.solve(curve, slope)
        if slope @ move < tolerance ** 2:
            break
        while True:
            tried = at(beta + move)
            if tried[0] >= value - 1e-9 * abs(value) or np.abs(move).max() < tolerance:
                break
            move = move / 2
        beta, (value, slope, curve) = beta + move, tried
        if np.abs(move).max() < tolerance:
            break
    return HazardModel(beta, step + 1)


def concordance(people: DataFrame, risk: str) -> float | None:
    """Of all pairs in which one dies and the other is followed strictly longer, the share in which the one who died
    had the higher risk; equal risks count half.  None if there are no such pairs.

    people has months and died beside the risk.  Pairs are counted, not listed.  Every task counts those within its
    own range of risks; pairs across ranges follow from the number of people and deaths per range and follow-up time.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = pd.concat([pd.DataFrame({"risk": [], "months": [], "n": [], "deaths": []}), *batches])
        if cells.empty:
            return
        risks, months, n, deaths = (cells[c].to_numpy(float) for c in ("risk", "months", "n", "deaths"))
        first, last = np.searchsorted(risks, risks, "left"), np.searchsorted(risks, risks, "right")
        out = cells.groupby("months", as_index=False)[["n", "deaths"]].sum()
        out["lowest"], out["won"] = risks[0], 0.0
        for i, time in enumerate(out["months"]):
            died = np.flatnonzero((months == time) & (deaths > 0))
            longer = np.r_[0, np.cumsum(np.where(months > time, n, 0))]
            out.loc[i, "won"] = deaths[died] @ (longer[first[died]] + longer[last[died]]) / 2
        yield out

    cells = people.where(F.col(risk).isNotNull()).groupBy(F.col(risk).cast("double").alias("risk"), F.col("months").cast("double")).agg(
        F.count("*").cast("double").alias("n"), F.sum("died").cast("double").alias("deaths")).toDF("risk", "months", "n", "deaths")
    ranges = cells.repartitionByRange("risk").sortWithinPartitions("risk").mapInPandas(
        count, "months double, n double, deaths double, lowest double, won double").toPandas()
    if ranges.empty:
        return None
    # One row per range and one column per follow-up time: as many as there are tasks and months.
    n, deaths = (ranges.pivot(index="lowest", columns="months", values=c).fillna(0).to_numpy() for c in ("n", "deaths"))
    longer = n.sum(axis=1, keepdims=True) - n.cumsum(axis=1)
    pairs = deaths.sum(axis=0) @ longer.sum(axis=0)
    below = longer.cumsum(axis=0) - longer
    return float((ranges["won"].sum() + (deaths * below).sum()) / pairs) if pairs else None
