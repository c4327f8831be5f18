"""Parquet tables in parts, of which a load rewrites only those that it changes.

Rows of a part lie together in one folder.  A load writes new folders for the
parts that it changes and then commits a small list that names the folder of
every part.  Readers follow the last committed list, so a load that stops
midway changes nothing they see, and its folders are never read.  Folders of
earlier commits are left in place; :func:`read_parts` can read them until the
store's own rules expire them.

:func:`merge_by_key` keeps one row per key in such a table.  Its parts are hash
buckets of the key: choose their number so that one holds some gigabytes.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.session import materialize
from ledgerlens.sources.ingest import one_row_per_key, path_exists

PART = "_part"
BUCKETS = 64
COMMIT = "part string, folder string, note string"


def last_commit(spark: SparkSession, path: str) -> int | None:
    """Number of the last finished commit, None for a table that was never written."""
    commits = os.path.join(path, "commits")
    if not path_exists(spark, commits):
        return None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(commits)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    numbers = sorted((int(f.getPath().getName()) for f in listed), reverse=True)
    return next((n for n in numbers if path_exists(spark, os.path.join(commits, str(n), "_SUCCESS"))), None)


def _committed(spark: SparkSession, path: str, commit: int | None = None) -> tuple[dict[str, str], str | None]:
    """Folder of each part, and the commit's note."""
    commit = last_commit(spark, path) if commit is None else commit
    if commit is None:
        return {}, None
    rows = spark.read.schema(COMMIT).parquet(os.path.join(path, "commits", str(commit))).collect()  # one row per part
    return {r["part"]: r["folder"] for r in rows if r["part"] is not None}, next((r["note"] for r in rows), None)


def commit_note(spark: SparkSession, path: str) -> str | None:
    """The text that the last commit carries, such as the batch that it loaded."""
    return _committed(spark, path)[1]


def read_parts(spark: SparkSession, path: str, schema: StructType, parts=None, commit: int | None = None) -> DataFrame:
    """The table's rows, or only those of some parts; ``commit`` reads an earlier state."""
    folders, _ = _committed(spark, path, commit)
    wanted = folders if parts is None else [p for p in parts if p in folders]
    places = [os.path.join(path, "data", folders[p], f"{PART}={p}") for p in wanted]
    return spark.read.schema(schema).parquet(*places) if places else spark.createDataFrame([], schema)


def part_folder(spark: SparkSession, path: str, part: str) -> str | None:
    """Where the files of a part lie now; None for a part without rows."""
    folder = _committed(spark, path)[0].get(part)
    return folder and os.path.join(path, "data", folder, f"{PART}={part}")


def replace_parts(rows: DataFrame, path: str, parts, note: str | None = None, file_format: str = "parquet") -> None:
    """Commit ``rows`` (with their part in the column ``_part``) as the new content of ``parts``; other parts stay.

    Letters, digits, ``-`` and ``.`` are safe in part names.  Of two loads that
    commit at once, the second fails and leaves the table as the first wrote it.
    """
    spark = rows.sparkSession
    before = last_commit(spark, path)
    folders, _ = _committed(spark, path, before)
    folder = uuid.uuid4().hex
    data = os.path.join(path, "data", folder)
    # Rebalancing gives each part few files and splits a large part between tasks.
    rows.hint("rebalance", PART).write.partitionBy(PART).format(file_format).save(data)
    kept = {p: f for p, f in folders.items() if p not in set(parts)}
    new = {p: folder for p in parts if path_exists(spark, os.path.join(data, f"{PART}={p}"))}
    listed = [(p, f, note) for p, f in (kept | new).items()] or [(None, None, note)]
    spark.createDataFrame(listed, COMMIT).coalesce(1).write.parquet(os.path.join(path, "commits", str((before or 0) + 1)))


def merge_by_key(batch: DataFrame, path: str, key: str, version: str | None = None, buckets: int = BUCKETS, reset: bool = False) -> int:
    """Load ``batch`` into the table at ``path``, which holds one row per ``key``; returns the number of rows that changed it.

    With a ``version`` column the row of the greatest version stays, whatever
    the order of loads.  Without, a key that is present keeps its row, and of
    equal keys in the batch the row that is smallest in column order counts.
    Rows with a null key are not loaded.  A repeated or restarted load changes
    nothing.  ``reset`` empties the table first.  ``buckets`` counts when the
    table is first written.
    """
    spark, schema = batch.sparkSession, batch.schema
    rows = batch.where(F.col(key).isNotNull())
    if version:
        others = [c for c in batch.columns if c not in (key, version)]
        rows = rows.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_row")).select(key, "_row.*").select(*batch.columns)
    else:
        rows = one_row_per_key(rows, key)
    folders, note = _committed(spark, path)
    buckets = int(note) if note else buckets
    rows = rows.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"))
    if folders and not reset:
        touched = [r[0] for r in rows.select(PART).distinct().collect()]  # at most one row per bucket
        present = read_parts(spark, path, schema, touched).select(key, (F.col(version) if version else F.lit(None)).alias("_present"), F.lit(True).alias("_known"))
        newer = F.col("_known").isNull() | (F.col(version) > F.col("_present") if version else F.lit(False))
        rows = rows.join(present, key, "left").where(newer).select(*batch.columns, PART)
    fresh = materialize(rows, "merge")
    sizes = {r[PART]: r["count"] for r in fresh.groupBy(PART).count().collect()}
    if sizes or reset or not folders:
        kept = read_parts(spark, path, schema, [] if reset else sizes).join(fresh.select(key), key, "left_anti").select(*batch.columns)
        kept = kept.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"))
        replace_parts(kept.unionByName(fresh), path, [*sizes, *folders] if reset else sizes, note=str(buckets))
    return sum(sizes.values())
