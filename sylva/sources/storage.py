"""Where jobs keep their outputs, and tables that merge by key.

Intermediate tables go to the shared folder that the session names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh private folder; a cluster session must name a shared one.

Lasting outputs (models, tables, stream sinks and their checkpoints) go to the
folder named in ``spark.sylva.output.dir``, where later applications find them.
Without that setting they lie in the shared folder too.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_SETTING = "spark.sylva.output.dir"

_VERSION_DIR = re.compile(r"^v(\d{8})$")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sylva-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_root(spark), *parts])


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for one job's outputs on one data set: models, tables, sinks and checkpoints.

    Outputs of different data sets never mix, and a rerun on the same data
    set finds its earlier tables and stream checkpoints.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    root = spark.conf.get(OUTPUT_SETTING, None)
    return "/".join([root.rstrip("/") if root else work_root(spark), "sylva", tag, *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, bool]]:
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        m = _VERSION_DIR.match(status.getPath().getName())
        if m and status.isDirectory():
            done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(m.group(1)), bool(done)))
    return sorted(found)


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete snapshot; half-written ones are ignored."""
    complete = [v for v, done in _versions(spark, table_dir) if done]
    return f"{table_dir}/v{complete[-1]:08d}" if complete else None


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = latest_snapshot(spark, table_dir)
    return spark.read.parquet(path) if path else None


def write_snapshot(spark: SparkSession, table_dir: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the next snapshot of a table and return it read back.

    A stopped write leaves a folder without ``_SUCCESS`` that readers skip;
    the next run writes a newer number, so a rerun never reads half a table.
    """
    versions = _versions(spark, table_dir)
    nxt = (versions[-1][0] + 1) if versions else 1
    path = f"{table_dir}/v{nxt:08d}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_merged(spark: SparkSession, table_dir: str, key: Sequence[str]) -> DataFrame | None:
    """A table that merges add to: per key, the row of the latest complete part."""
    parts = [f"{table_dir}/v{v:08d}" for v, done in _versions(spark, table_dir) if done]
    if not parts:
        return None
    rows = spark.read.parquet(*parts)
    if len(parts) == 1:
        return rows
    cols = [c for c in rows.columns if c not in key]
    part = F.regexp_extract(F.col("_metadata.file_path"), r"/v(\d{8})/[^/]*$", 1)
    return rows.groupBy(*key).agg(F.max_by(F.struct(*cols), part).alias("_w")).select(*key, "_w.*")


def add_part(spark: SparkSession, table_dir: str, changed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add new and changed rows, one per key, to a merged table and return the whole table.

    Rows written before are not written again, so a merge costs what it changes.
    """
    write_snapshot(spark, table_dir, changed)
    return read_merged(spark, table_dir, key)


def merge_by_key(
    spark: SparkSession,
    table_dir: str,
    incoming: DataFrame,
    key: Sequence[str],
    prefer: Column | str,
) -> DataFrame:
    """Upsert ``incoming`` into a merged table: one row per key, the row with the largest ``prefer`` wins.

    The winner depends only on the rows, so merging the same rows again, or the
    same rows in several batches in any order, gives the same table.
    """
    current = read_merged(spark, table_dir, key)
    names = incoming.columns if current is None else current.columns
    cols = [c for c in names if c not in key]
    rank = F.struct((F.col(prefer) if isinstance(prefer, str) else prefer).alias("_order"), F.struct(*cols).alias("_row"))
    best = incoming.groupBy(*key).agg(F.max(rank).alias("_new"))
    if current is not None:
        old = current.select(*(F.col(k).alias(f"_old_{k}") for k in key), rank.alias("_old"))
        same_key = [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in key]
        best = best.join(old, same_key, "left").where(F.col("_old").isNull() | (F.col("_new") > F.col("_old")))
    return add_part(spark, table_dir, best.select(*key, "_new._row.*"), key)
