"""Request jobs: contract validation, derived BMI and display rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import requests as R
from cohortlab.operators.contract import contract_table, load_contract
from cohortlab.sources.tables import read_table

# ---------------------------------------------------------------- reference SQL

_FIRST = """WITH r AS (SELECT request_id, payload FROM (SELECT *, row_number() OVER
  (PARTITION BY request_id ORDER BY received_at, payload) AS rn FROM prediction_requests) WHERE rn = 1),
p AS (SELECT request_id, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.features') END AS f FROM r),
p2 AS (SELECT request_id, f IS NOT NULL AND json_type(f) = 'OBJECT' AS parsed, f FROM p)"""

VALIDATE_REQUESTS_SQL = f"""{_FIRST},
keys AS (SELECT request_id, unnest(json_keys(f)) AS k FROM p2 WHERE parsed),
unknown AS (SELECT request_id, 'unknown:' || string_agg(k, ',' ORDER BY k) AS err FROM keys
  WHERE k NOT IN (SELECT code FROM feature_contract WHERE is_model_input) GROUP BY request_id),
vals AS (SELECT p2.request_id, c.*, TRY_CAST(json_extract_string(f, '$."' || c.code || '"') AS DOUBLE) AS v
  FROM p2, feature_contract c WHERE p2.parsed AND c.is_model_input),
checks AS (SELECT request_id, position, CASE
    WHEN v IS NULL THEN CASE WHEN required THEN 'required:' || code END
    WHEN kind = 'numeric' AND (v < min_value OR v > max_value) THEN 'range:' || code
    WHEN kind = 'categorical' AND NOT list_contains(list_transform(options, lambda o: o.value), v) THEN 'category:' || code
  END AS err FROM vals),
per AS (SELECT request_id, list(err ORDER BY position) FILTER (WHERE err IS NOT NULL) AS errs FROM checks GROUP BY 1)
SELECT p2.request_id, CASE WHEN NOT p2.parsed THEN ['unparseable']
    ELSE list_concat(CASE WHEN u.err IS NULL THEN [] ELSE [u.err] END, coalesce(per.errs, [])) END AS errors
FROM p2 LEFT JOIN unknown u USING (request_id) LEFT JOIN per USING (request_id)"""
VALIDATE_REQUESTS_SQL = f"SELECT request_id, len(errors) = 0 AS valid, errors FROM ({VALIDATE_REQUESTS_SQL})"

DERIVE_REQUEST_BMI_SQL = f"""{_FIRST},
v AS (SELECT request_id, TRY_CAST(json_extract_string(f, '$.BMXWT') AS DOUBLE) AS bmxwt,
  TRY_CAST(json_extract_string(f, '$.BMXHT') AS DOUBLE) AS bmxht,
  TRY_CAST(json_extract_string(f, '$.BMXBMI') AS DOUBLE) AS bmi_given FROM p2
  WHERE request_id IN (SELECT request_id FROM r WHERE json_valid(payload))),
d AS (SELECT *, CASE WHEN bmxwt IS NOT NULL AND bmxht IS NOT NULL AND bmxwt <> 0 AND bmxht <> 0
  THEN floor(bmxwt / ((bmxht / 100) * (bmxht / 100)) * 10 + 0.5) / 10 END AS bmi_derived FROM v)
SELECT request_id, bmxwt, bmxht, bmi_given, bmi_derived,
  coalesce(bmi_given IS NOT NULL AND bmi_derived IS NOT NULL AND abs(bmi_given - bmi_derived) > 0.05, false)
  AS bmi_differs FROM d"""

REQUEST_DISPLAY_ROWS_SQL = f"""WITH valid AS (SELECT request_id FROM ({VALIDATE_REQUESTS_SQL}) WHERE valid),
{_FIRST[5:]},
keys AS (SELECT request_id, unnest(json_keys(f)) AS code, f FROM p2 WHERE parsed AND request_id IN (SELECT request_id FROM valid)),
v AS (SELECT request_id, code, TRY_CAST(json_extract_string(f, '$."' || code || '"') AS DOUBLE) AS value FROM keys)
SELECT v.request_id, c.position, v.code, c.label, v.value,
  CASE WHEN c.kind = 'categorical' THEN list_filter(c.options, lambda o: o.value = v.value)[1].label END AS value_label, c.unit
FROM v JOIN feature_contract c USING (code) WHERE v.value IS NOT NULL"""

# Kinds of error per delivery: the rules of VALIDATE_REQUESTS_SQL with every delivery as a request of its own.
REQUEST_QUALITY_SQL = f"""WITH numbered AS (SELECT *, row_number() OVER () AS delivery FROM prediction_requests),
judged AS (WITH prediction_requests AS (SELECT delivery AS request_id, received_at, payload FROM numbered)
  SELECT request_id AS delivery, valid, errors FROM ({VALIDATE_REQUESTS_SQL}))
SELECT CAST(received_at AS DATE) AS day, channel, count(*) AS deliveries, count(DISTINCT request_id) AS requests,
  count_if(NOT valid) AS rejected, """ + ", ".join(
    f"count_if(len(list_filter(errors, lambda e: starts_with(e, '{kind}'))) > 0) AS {kind}"
    for kind in ("unparseable", "unknown", "required", "range", "category")) + """
FROM numbered JOIN judged USING (delivery) GROUP BY 1, 2"""

# ---------------------------------------------------------------- jobs


def _validated(spark: SparkSession, base_dir: str) -> DataFrame:
    contract = load_contract(read_table(spark, base_dir, "feature_contract"))
    return R.validate(read_table(spark, base_dir, "prediction_requests"), contract)


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request's contract errors (all of them, in order) and whether it is valid."""
    return _validated(spark, base_dir).select("request_id", "valid", "errors")


def split_validated(validated: DataFrame, valid_path: str, rejected_path: str) -> None:
    """Write valid requests and rejected requests (with their errors) to separate tables."""
    validated.filter("valid").drop("errors").write.mode("append").parquet(valid_path)
    validated.filter(~F.col("valid")).select("request_id", "received_at", "channel", "payload", "errors") \
        .write.mode("append").parquet(rejected_path)


def derive_request_bmi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form-derived BMI of each parseable request next to the BMI sent."""
    reqs = R.parse_payload(R.first_delivery(read_table(spark, base_dir, "prediction_requests")))
    parseable = reqs.filter(F.try_parse_json("payload").isNotNull())
    return R.derive_bmi(parseable)


def request_display_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled display rows of every provided feature of each valid request."""
    valid = _validated(spark, base_dir).filter("valid")
    rows = contract_table(read_table(spark, base_dir, "feature_contract"))
    return R.display_rows(valid, rows)
