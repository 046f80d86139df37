"""Session helpers: building a session and choosing where jobs write.

Jobs that write (a lake, a ranking table, an export) put their output under
the shared folder the cluster names in ``spark.checkpoint.dir``.  That folder
must be visible to every executor; a machine-local folder is only used when
the setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "changelake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or get) a session configured for the jobs of this library."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Lake hours, ranking hours and scheduler arguments are all UTC; an
    expression built while another zone is set would file events under the
    wrong hour.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    When the setting is absent, local sessions get a fresh folder of their
    own; a cluster session without it is an error, since a machine-local
    folder is invisible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="changelake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root for one run's output."""
    root = shared_root(spark)
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)


def sql_string(text: str) -> str:
    """``text`` as a quoted SQL string literal (for DDL, which takes no parameters)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fresh_database(spark: SparkSession, purpose: str) -> str:
    """Create and return a new database name, so runs never share catalog state."""
    name = f"{purpose}_{uuid.uuid4().hex[:10]}"
    location = fresh_dir(spark, f"db-{purpose}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {sql_string(location)}")
    return name


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the statements run inside, then restore them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Settings for writes that fan out into many partition folders.  The writer
# tasks are fixed by an explicit repartition; adaptive coalescing would fold
# a small result into one task that then writes every folder's file in turn.
PARTITIONED_WRITE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
