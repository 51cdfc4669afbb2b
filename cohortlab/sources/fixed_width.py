"""Linked-mortality files: fixed-width text lines parsed into typed rows.

Layout (1-based characters): SEQN 1-14, ELIGSTAT 15, MORTSTAT 16, months of
follow-up from the exam 46-48.  '.', '..', blank, truncated or non-numeric fields
read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# (name, first character, width, type) of the fields read from each line.
MORTALITY_FIELDS = [
    ("SEQN", 1, 14, "bigint"),
    ("ELIGSTAT", 15, 1, "double"),
    ("MORTSTAT", 16, 1, "double"),
    ("FUTIME", 46, 3, "double"),
]


def _field(record, start: int, width: int, dtype: str):
    text = F.trim(F.substring(record, start, width))
    return F.when(text.rlike(r"^[0-9]+$"), text).try_cast(dtype)


def cycle_from_file_name(name_col) -> F.Column:
    """'linked_mortality_2017_2018_00.dat' -> '2017-2018'."""
    return F.regexp_replace(F.regexp_extract(name_col, r"(\d{4}_\d{4})", 1), "_", "-")


def parse_mortality_lines(lines: DataFrame, record_col: str = "record",
                          file_col: str = "file_name") -> DataFrame:
    """Typed mortality rows tagged with their cycle; blank lines are skipped."""
    rec = F.col(record_col)
    kept = lines.filter(rec.isNotNull() & rec.rlike(r"[^ \t\r]"))
    fields = {name: _field(rec, start, width, dtype).alias(name)
              for name, start, width, dtype in MORTALITY_FIELDS}
    return kept.select(fields["SEQN"], cycle_from_file_name(F.col(file_col)).alias("cycle"),
                       fields["ELIGSTAT"], fields["MORTSTAT"], fields["FUTIME"])


def read_mortality_text(spark: SparkSession, path: str) -> DataFrame:
    """Read landed fixed-width files as (file_name, record) lines, decoded as Latin-1."""
    raw = (spark.read.option("encoding", "ISO-8859-1").option("sep", "\u0001")
           .option("header", "false").option("quote", "\u0000")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .schema("record STRING").csv(path))
    return raw.select(F.input_file_name().alias("file_name"), "record")


def offending_codes(parsed: DataFrame, column: str = "MORTSTAT",
                    allowed: tuple[float, ...] = (0.0, 1.0)) -> list[float]:
    """Sorted distinct non-NULL values outside the allowed set (one aggregate pass)."""
    c = F.col(column)
    bad = F.when(c.isNotNull() & ~c.isin(*allowed), c)
    row = parsed.agg(F.array_sort(F.collect_set(bad)).alias("bad")).first()
    return list(row["bad"] or [])


def check_mortality_codes(parsed: DataFrame) -> None:
    """Fail naming the sorted offending values if MORTSTAT is not 0 or 1."""
    bad = offending_codes(parsed)
    if bad:
        raise ValueError(f"MORTSTAT outside {{0, 1}}: {bad}")
