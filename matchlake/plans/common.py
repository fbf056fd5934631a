"""Inputs and scratch space shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schema
from matchlake.operators.current import current_records
from matchlake.sources.tables import read_table


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed ``match_feed`` in its declared column order."""
    return read_table(spark, root, "match_feed").select(*schema.LANDED.fieldNames())


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """The raw provider responses, spread over the tasks.

    Bodies are long and costly to parse, and a single file block may hold them all.
    """
    return read_table(spark, root, "api_responses").repartition("response_id")


def read_plan(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_plan")


def current_feed(spark: SparkSession, root: str) -> DataFrame:
    """Current record per match of the landed feed."""
    return current_records(read_feed(spark, root))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; the job refuses to run without it, so
    nothing is ever written to a machine-local temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    return d.rstrip("/")


# Folders this process created with run_dir; only paths inside them are ever overwritten.
_OWN_DIRS: set[str] = set()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    d = f"{shared_dir(spark)}/matchlake/{job}-{uuid.uuid4().hex[:12]}"
    _OWN_DIRS.add(d)
    return d


def own_dir(path: str) -> bool:
    """Whether ``path`` lies inside a folder this process made with :func:`run_dir`."""
    return any(path == d or path.startswith(d + "/") for d in _OWN_DIRS)


def guard_overwrite(path: str) -> None:
    """Refuse to replace anything outside this process's own run folders."""
    if not own_dir(path):
        raise PermissionError(f"refusing to replace {path}: it is not inside a folder made by this run")


def counts_frame(spark: SparkSession, rows: list[tuple], names: list[str], types: list[str]) -> DataFrame:
    """A small result frame of per-object counts (one row per table or report)."""
    ddl = ", ".join(f"{n} {t}" for n, t in zip(names, types))
    return spark.createDataFrame(rows, ddl)


def table_counts(tables: dict[str, DataFrame], name_col: str = "table_name",
                 count_col: str = "row_count") -> DataFrame:
    """Row count of each frame, as one union of counting aggregations."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(n).alias(name_col), count_col)
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
