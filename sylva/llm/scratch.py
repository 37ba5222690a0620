"""Intermediate tables in the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sylva.sources.storage import work_path

#: A task writes about so many rows of a few numbers each, so that small tables cost few tasks.
TASK_ROWS = 250_000


def new_folder(df: DataFrame, name: str) -> str:
    """A folder name in the session's shared folder that no other run uses."""
    return work_path(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and return it read back."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_rows(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Write a table once and return it read back, with its number of rows, which costs no second pass."""
    seen = Observation()
    rows = written(df.observe(seen, F.count("*").alias("n")), name)
    return rows, seen.get["n"]


def tasks_for(rows: int) -> int:
    """How many tasks write a table of so many short rows."""
    return rows // TASK_ROWS + 1
