"""Comma-delimited text tables declared in the catalog.

The table ``(id INT, name STRING)`` has no quoting: a line splits at every
comma, further fields are dropped and missing ones are null.  ``\\N`` is
null; an empty name stays an empty string; an id must be a decimal integer
with an optional sign, no spaces, in signed 32-bit range, else null.  These
are the rules of a Hive delimited text table, which Spark's CSV tables do
not follow.  So the raw lines are the external table, and the table with the
two columns is a view that applies the rules; SQL users read it by name.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from changelake.session import sql_string

LINES_SUFFIX = "_lines"

_VIEW = r"""
CREATE VIEW IF NOT EXISTS {name} AS
SELECT CASE WHEN get(f, 0) RLIKE r'^[+-]?[0-9]+\z' THEN try_cast(get(f, 0) AS INT) END AS id,
       CASE WHEN get(f, 1) <> r'\N' THEN get(f, 1) END AS name
FROM (SELECT split(regexp_replace(value, r'\r\z', ''), ',', -1) AS f FROM {lines})
"""


def declare_text_table(spark: SparkSession, name: str, location: str) -> None:
    """Declare the external table over ``location`` if there is none of that name."""
    lines = name + LINES_SUFFIX
    spark.sql(f"CREATE TABLE IF NOT EXISTS {lines} (value STRING) USING text OPTIONS (lineSep '\\n') "
              f"LOCATION {sql_string(location)}")
    spark.sql(_VIEW.format(name=name, lines=lines))


def point_text_table_to(spark: SparkSession, name: str, location: str) -> None:
    """Let a declared text table read the files under ``location`` instead."""
    spark.sql(f"ALTER TABLE {name}{LINES_SUFFIX} SET LOCATION {sql_string(location)}")
