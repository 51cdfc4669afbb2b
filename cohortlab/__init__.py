"""Spark-native analytics for multi-cycle health-survey cohorts.

The package lands survey component tables, folds them into one row per person,
derives the adult modelling cohort and its targets, profiles it, prepares features,
trains and evaluates Spark ML models, validates and scores requests, and serves the
prediction-history analytics of a scoring service.  Every operator takes and returns
Spark DataFrames so the work stays distributed.
"""

__all__ = ["schema", "session"]
