"""Training-report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators.reports import extract_metrics
from cohortlab.sources.tables import read_table

# ---------------------------------------------------------------- reference SQL

EXTRACT_REPORT_METRICS_SQL = r"""
WITH t AS (SELECT report_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM model_reports),
m AS (SELECT report_name, line_no, lower(regexp_extract(t, '^(.+?)[:=]\s*(-?\d+(?:\.\d+)?)', 1)) AS label,
  CAST(regexp_extract(t, '^(.+?)[:=]\s*(-?\d+(?:\.\d+)?)', 2) AS DOUBLE) AS value
  FROM t WHERE regexp_matches(t, '^(.+?)[:=]\s*(-?\d+(?:\.\d+)?)')),
c AS (SELECT report_name, line_no, value,
  CASE WHEN contains(label, 'accuracy') THEN 'accuracy'
       WHEN contains(label, 'roc') OR contains(label, 'auc') THEN 'roc_auc'
       WHEN contains(label, 'f1') THEN 'f1' WHEN contains(label, 'precision') THEN 'precision'
       WHEN contains(label, 'recall') THEN 'recall' WHEN contains(label, 'rmse') THEN 'rmse'
       WHEN contains(label, 'mae') THEN 'mae' WHEN contains(label, 'r²') OR contains(label, 'r2') THEN 'r2' END AS metric,
  CASE WHEN contains(label, 'test') THEN 2 WHEN contains(label, 'cv') OR contains(label, 'mejor') THEN 0 ELSE 1 END AS prio
  FROM m)
SELECT report_name, metric, value, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY report_name, metric ORDER BY prio DESC, line_no DESC) AS r
  FROM c WHERE metric IS NOT NULL) WHERE r = 1
"""

# ---------------------------------------------------------------- jobs


def extract_report_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical metric values of each training report."""
    return extract_metrics(read_table(spark, base_dir, "model_reports"))
