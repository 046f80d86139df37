"""The person-table examples: self-join, casts, export and preview."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changelake.operators.casts import cast_columns
from changelake.operators.join import self_join
from changelake.sinks.export import preview

NUMERIC = ["age", "height", "weight"]
ROSTER_ORDER = ["rollno", "name", "age", "height", "weight", "address"]


def inner_self_join(roster: DataFrame) -> DataFrame:
    """Every ordered pair of rows sharing a roll number (null never matches)."""
    return self_join(roster, "rollno")


INNER_SELF_JOIN_SQL = """
SELECT l.rollno, l.name, l.age, l.height, l.weight, l.address,
       r.name AS name_right, r.age AS age_right, r.height AS height_right,
       r.weight AS weight_right, r.address AS address_right
FROM roster l JOIN roster r ON l.rollno = r.rollno
"""


def cast_numbers(roster: DataFrame) -> DataFrame:
    """The three numeric columns as text, column order unchanged."""
    return cast_columns(roster, NUMERIC)


CAST_COLUMNS_SQL = """
SELECT rollno, name, CAST(age AS VARCHAR) AS age, CAST(height AS VARCHAR) AS height,
       CAST(weight AS VARCHAR) AS weight, address FROM roster
"""


def table_preview(roster: DataFrame) -> DataFrame:
    """The first twenty rows in key order, cells as text cut to twenty characters."""
    return preview(roster.select(*ROSTER_ORDER), ROSTER_ORDER)


TABLE_PREVIEW_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (ORDER BY rollno ASC NULLS LAST, name ASC NULLS LAST, age ASC NULLS LAST,
                                        height ASC NULLS LAST, weight ASC NULLS LAST, address ASC NULLS LAST)::INTEGER AS pos
  FROM roster)
SELECT pos,
  CASE WHEN length(rollno) > 20 THEN substr(rollno, 1, 17) || '...' ELSE rollno END AS rollno,
  CASE WHEN length(name) > 20 THEN substr(name, 1, 17) || '...' ELSE name END AS name,
  CAST(age AS VARCHAR) AS age, CAST(height AS VARCHAR) AS height, CAST(weight AS VARCHAR) AS weight,
  CASE WHEN length(address) > 20 THEN substr(address, 1, 17) || '...' ELSE address END AS address
FROM f WHERE pos <= 20
"""

# What a tab-separated export of the roster reads back as: trimmed text of
# every value (white space as the CSV writer trims it), nulls kept.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
TSV_EXPORT_SQL = f"""
SELECT trim(rollno, {_WS}) AS rollno, trim(name, {_WS}) AS name, CAST(age AS VARCHAR) AS age,
       CAST(height AS VARCHAR) AS height, CAST(weight AS VARCHAR) AS weight, trim(address, {_WS}) AS address
FROM roster
"""
