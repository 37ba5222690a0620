"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sylva.llm.scratch import tasks_for, written


def _write_links(links: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """Write distinct links (a, b) and return them with their number and a hash of them all, gained while writing."""
    seen = Observation()
    rows = written(links.observe(seen, F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("all")), "links")
    found = seen.get
    return rows, (found["n"], found["all"])


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (a, b) is connected with, as (id, component).

    Every round hangs all neighbours of an id on the smallest of them, in turns for the
    larger and for the smaller neighbours, until nothing changes; the number of rounds
    grows with the logarithm of the longest chain. Each table is written, so that an id
    with very many links is split over tasks in the join and lost executors cost little.
    """
    links, state = _write_links(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        tasks = tasks_for(state[0])
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = written(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).coalesce(tasks), "least")
        # Larger neighbours of an id hang on its smallest neighbour.
        large = written(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().coalesce(tasks), "large-star")
        least = written(large.groupBy("a").agg(F.min("b").alias("m")).coalesce(tasks), "least")
        # Smaller neighbours, and the id itself, hang on the smallest.
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")).select("l.*")
        after, new_state = _write_links(small.where("a <> b").distinct().coalesce(tasks))
        if new_state == state:
            return after.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(after.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        links, state = after, new_state
