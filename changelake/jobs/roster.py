"""The person-table jobs: join, casts, TSV export and preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake import session as S
from changelake.plans import roster as P
from changelake.sinks.export import export_tsv, read_tsv
from changelake.tables import read_table


def roster_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "roster")


def inner_self_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person table joined with itself on roll number."""
    return P.inner_self_join(roster_of(spark, tables_dir))


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person table with age, height and weight as text."""
    return P.cast_numbers(roster_of(spark, tables_dir))


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty rows of the person table in key order, cells cut to twenty characters."""
    return P.table_preview(roster_of(spark, tables_dir))


def export_roster(spark: SparkSession, roster: DataFrame, path: str | None = None,
                  replace: bool = False) -> DataFrame:
    """Export ``roster`` as TSV with a header; return the folder read back.

    Without ``path`` the export goes to a new folder of this run, which it
    overwrites; a given ``path`` is only replaced when ``replace`` is set.
    """
    target = path or S.fresh_dir(spark, "tsv")
    export_tsv(roster, target, mode="overwrite" if replace or path is None else "errorifexists")
    return read_tsv(spark, target, roster.columns)


def tsv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the person table as TSV and read the folder back."""
    return export_roster(spark, roster_of(spark, tables_dir))


def roster_cast_export(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """Show the self-join, cast the numbers to text and export the cast table."""
    roster = roster_of(spark, tables_dir)
    if show:
        P.inner_self_join(roster).show()
    return export_roster(spark, P.cast_numbers(roster))
