"""Cutting lineage with a reliable checkpoint, computing the input once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the session's shared checkpoint folder.

    A reliable checkpoint re-runs its input when it writes; caching the input
    for the length of the write makes that one computation. The cache is
    released as soon as the checkpoint is written, and later reads, including
    task retries after a lost executor, come from the checkpoint files.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint()
    finally:
        cached.unpersist()
