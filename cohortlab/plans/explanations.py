"""What stands behind saved predictions: contributions of features, and the personal report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import schema as S
from cohortlab.operators import history as H
from cohortlab.operators.contract import load_contract
from cohortlab.operators.requests import entered_values
from cohortlab.operators.shapley import Explainer, explained, factors, model_inputs, read_leaves
from cohortlab.plans.models import models_root
from cohortlab.plans.serving import _stage_path, load_served
from cohortlab.sources.tables import read_table

log = logging.getLogger(__name__)

# The served models by the names that reports use, in their order there.
REPORTED = {"clasificacion": "longevity", "regresion": "bioage", "mortalidad": "mortality"}


def load_explainers(spark: SparkSession, base_dir: str, root: str | None = None,
                    loaded: dict[str, PipelineModel] | None = None) -> tuple[dict[str, PipelineModel], dict[str, Explainer]]:
    """The served models, unless loaded already, and their trees; one that cannot be read is left out with a warning."""
    root = root or models_root(spark, base_dir)
    pipelines, explainers = {}, {}
    for name, served in REPORTED.items():
        path = f"{root}/serving/{served}"
        try:
            pipeline = (loaded or {}).get(served) or PipelineModel.load(path)
            # A boosted classifier's margin is half the log-odds.
            unit = 1.0 if name == "regresion" else 2.0
            explainers[name] = Explainer(read_leaves(spark, _stage_path(spark, path), unit), pipeline.stages[-2].getInputCols())
            pipelines[name] = pipeline
        except Exception as error:
            log.warning("no explanation by the %s model: %s", served, error)
    return pipelines, explainers


def explained_history(spark: SparkSession, base_dir: str, columns: list[str], root: str | None = None,
                      loaded: dict[str, PipelineModel] | None = None,
                      explain: Callable[[dict[str, Explainer], Sequence[str]], Column] = explained) -> DataFrame:
    """Every saved prediction with the given history columns, its feature map (answers) and what explain says of it.

    The stated age is an input of the mortality model alone; without it that model is left out.
    """
    codes = load_contract(read_table(spark, base_dir, "feature_contract")).codes
    history = H.distinct_predictions(read_table(spark, base_dir, "prediction_history"),
                                     ["id", "edad_cronologica", "features", *columns])
    rows = history.withColumn("features", F.from_json("features", H.FEATURE_MAP)).withColumnRenamed("features", "answers")
    kept = rows.columns
    rows = rows.select("*", *(F.try_element_at("answers", F.lit(c)).alias(c) for c in codes), F.col("edad_cronologica").alias(S.AGE))
    pipelines, explainers = load_explainers(spark, base_dir, root, loaded)
    inputs = model_inputs(rows, pipelines)
    if "mortalidad" in explainers:
        inputs = inputs.withColumn("x_mortalidad", F.when(F.col(S.AGE).isNotNull(), F.col("x_mortalidad")))
    return inputs.select(*kept, explain(explainers, [*codes, S.AGE]).alias("explained"))


def prediction_contributions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Per saved prediction and served model, the eight features that moved the output most.

    base_value, the eight contributions and the remainder add up to the output: log-odds for the classifiers,
    years for the biological age.
    """
    models = load_served(spark, base_dir, root)  # publishes models if there are none yet
    rows = explained_history(spark, base_dir, [], root, models).select("id", F.explode("explained").alias("e"))
    return rows.select("id", "e.model", "e.rank", "e.feature", "e.contribution", "e.user_provided", "e.base_value",
                       "e.remainder", "e.output")


def personal_reports(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The personal report of every saved prediction, as one nested row.

    It holds the figures and bands, what the person entered in plain words, and per model up to six of its
    eight strongest factors, those that the person provided.  A model that is missing or cannot be
    explained leaves its factors out.
    """
    models = None
    try:
        models = load_served(spark, base_dir, root)
    except Exception as error:
        log.warning("reports without newly published models: %s", error)
    figures = ["probabilidad", "gap", "edad_biologica", "riesgo_mortalidad_10y"]
    rows = explained_history(spark, base_dir, figures, root, models, factors)
    contract = load_contract(read_table(spark, base_dir, "feature_contract"))
    return rows.select(
        "id", *H.report_figures(), "edad_biologica", "edad_cronologica",
        (100 * F.col("riesgo_mortalidad_10y")).alias("riesgo_pct"),
        entered_values("answers", contract).alias("entered"), F.col("explained").alias("factors")).select(
        "id", "prob_pct", "similarity_band", "edad_biologica", "edad_cronologica", "gap_band", "gap_years", "riesgo_pct",
        "entered", "factors")
