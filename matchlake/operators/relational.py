"""Relational building blocks shared by the models and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order`` (NULL keys form a group).

    Planned as a partial ``WindowGroupLimit`` before the shuffle and a final one
    after it, so every task keeps only its own best row per key before
    anything is exchanged; a key holding a large share of the rows does not
    land whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_rows_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                     rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1 in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(F.col(rank_col) <= k)


def rank_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str) -> DataFrame:
    """Number rows from 1 within each ``keys`` group under ``order`` (a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long"))


def anti_join_null_safe(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is not among ``keys[on]``; NULL matches NULL."""
    k = keys.select(F.col(on).alias("_k")).distinct()
    return df.join(k, df[on].eqNullSafe(k["_k"]), "left_anti")
