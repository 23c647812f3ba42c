"""Reading and writing lake tables on plain Parquet (or another file format).

Every read uses a declared schema. A missing table is the only failure that is tolerated: it
reads as an empty frame, so a stage whose input has not landed yet is skipped. Any other error
propagates.

Writes are idempotent: fact tables replace whole partitions, and the keyed upsert rewrites only
the partitions holding a source key or its old version.
"""

from __future__ import annotations

import shutil
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecandle.session import fresh_folder, local_path
from lakecandle.sources.schemas import INPUTS

#: Write options for tables of many small partitions. On local folders Hadoop keeps a checksum file
#: beside each file, which takes as long to create as the file itself. Parquet pages have their own
#: checksums. Other file systems aren't affected.
MANY_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
#: So many tasks at most write below the same upper folder.
_TASKS_A_FOLDER = 8


def _missing_path(err: AnalysisException) -> bool:
    cond = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return cond == "PATH_NOT_FOUND"


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               with_folder: bool = False) -> DataFrame:
    """Whole table at ``path`` with ``schema``; an empty frame when the path does not exist.

    ``with_folder`` adds ``_folder``, the directory of the file each row was read from.
    """
    cols = [F.col(f.name) for f in schema.fields]
    try:
        df = spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as err:
        if not _missing_path(err):
            raise
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("_folder", F.lit(None).cast("string")) if with_folder else empty
    if with_folder:
        folder = F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/[^/]+$", 1)
        # File paths come URL-encoded; a plus sign stands for itself in them.
        cols.append(F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))).alias("_folder"))
    return df.select(*cols)


def read_new_files(spark: SparkSession, path: str, schema: StructType, seen: DataFrame,
                   fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Rows of the files at ``path`` that ``seen(file)`` doesn't list, and the list of those files.

    What counts is which files were read before, not any time in their rows, so a file that lands
    late is read by the next run. A missing table gives two empty frames.
    """
    table = read_table(spark, path, schema, fmt)
    listed = table.inputFiles()
    files = spark.createDataFrame([(f,) for f in listed], "file string")
    new, _ = stage_to(spark, files.join(seen.select("file"), "file", "left_anti"))
    paths = [unquote(row["file"]) for row in new.collect()]
    if not paths:
        return spark.createDataFrame([], schema), new
    if len(paths) == len(listed):
        return table, new  # reading them by name would look up each file again
    reader = spark.read.format(fmt).schema(schema)
    if not any(p.rstrip("/").endswith(path.split("://")[-1].rstrip("/")) for p in paths):
        reader = reader.option("basePath", path)  # keeps partition columns
    return reader.load(paths).select(*schema.fieldNames()), new


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``. Only looks for its folder: listing all partitions takes seconds."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet", INPUTS[name])


def append(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def dealt_by(df: DataFrame, *columns: str | Column) -> DataFrame:
    """``df`` dealt over a fixed number of tasks, with equal values of ``columns`` in the same one.

    For writes into many small partitions, which take their time for each file and not for each
    byte. Adaptive execution puts small partitions together by their size, so without a number one
    task may write all files.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(tasks, *columns)


def dealt_by_folder(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` dealt for a write partitioned by these columns: each partition in one task, few tasks to an upper folder.

    Every task makes the upper folders anew that it writes below, which takes as long as writing a
    file. A few tasks still share each, so that a large symbol isn't written by a single one.
    """
    *upper, last = partition_by
    if not upper:
        return dealt_by(df, last)
    return dealt_by(df, *upper, F.pmod(F.xxhash64(last), F.lit(_TASKS_A_FOLDER)))


def _partition_dirs(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """One row per partition of a table read ``with_folder``, with the folder that holds it."""
    return df.select(*partition_by, "_folder").dropDuplicates(list(partition_by))


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    fmt: str = "parquet",
    emptied: DataFrame | None = None,
) -> None:
    """Replace the partitions ``df`` covers and leave every other partition as it is.

    ``emptied`` lists partitions (with their ``_folder`` as read) that must end up with no rows
    although ``df`` holds nothing for them, e.g. when every row of a partition moved elsewhere.
    """
    gone_folders: list[str] = []
    if emptied is not None:
        gone = emptied.join(df.select(*partition_by).dropDuplicates(), list(partition_by), "left_anti")
        # Emptied partitions are a handful of folders (metadata, not table data), listed before
        # the write because ``emptied`` may be read from the partitions being replaced.
        gone_folders = [row["_folder"] for row in gone.select("_folder").collect()]
    out = dealt_by_folder(df, partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    if table_exists(df.sparkSession, path):
        (out.write.format(fmt).options(**MANY_FILES).mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by).save(path))
    else:
        # A new table has nothing to replace: a plain write skips the staging-and-rename pass.
        out.write.format(fmt).options(**MANY_FILES).mode("append").partitionBy(*partition_by).save(path)
    empty = df.sparkSession.createDataFrame([], df.drop(*partition_by).schema)
    for folder in gone_folders:
        empty.write.format(fmt).mode("overwrite").save(folder)


def overwrite_all_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Rebuild a fact table from scratch: every partition is replaced, stale ones are emptied."""
    if not table_exists(spark, path):
        replace_partitions(df, path, partition_by, sort_by, fmt)
        return
    # The new rows are read twice, so they are computed once and written.
    staged, folder = stage_to(spark, df, fmt)
    before = read_table(spark, path, schema, fmt, with_folder=True)
    replace_partitions(staged, path, partition_by, sort_by, fmt, _partition_dirs(before, partition_by))
    drop_stage(folder)


def stage_to(spark: SparkSession, df: DataFrame, fmt: str = "parquet") -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder under the checkpoint root; return it read back, and the folder.

    Cuts the lineage before a table is overwritten with rows computed from itself, and keeps
    a frame that is read several times from being recomputed (or lost with an executor).
    """
    folder = fresh_folder(spark, "stage")
    df.write.format(fmt).mode("overwrite").save(folder)
    return spark.read.format(fmt).schema(df.schema).load(folder), folder


def _stage(spark: SparkSession, df: DataFrame, fmt: str = "parquet") -> DataFrame:
    return stage_to(spark, df, fmt)[0]


def drop_stage(folder: str) -> None:
    """Remove a staging folder this run created once nothing reads it any more.

    Only folders on the local filesystem are removed here; on shared storage the checkpoint
    root's retention policy clears them.
    """
    local = local_path(folder)
    if local is not None:
        shutil.rmtree(local, ignore_errors=True)


def upsert(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    fmt: str = "parquet",
    report_by: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``source`` into the table at ``path`` on ``keys``.

    A matched key takes all of the source row's columns, an unmatched source row is inserted and
    other target rows stay. Only partitions holding a source row or the old version of a source key
    are rewritten; the merged rows are staged first because they are read from the partitions they
    replace. Creates the table when it is missing. Assumes a single writer per table.

    Returns the distinct ``report_by`` values (default: the partition columns) of the source rows
    and of the old versions they replaced, staged before the overwrite, so callers can rebuild
    exactly the dependent rows.
    """
    keys, partition_by = list(keys), list(partition_by)
    report_by = list(report_by or partition_by)
    # The source is read several times below; staging it once keeps its upstream (dedup, joins)
    # from running again for each read.
    source, source_folder = stage_to(spark, source.select(*[F.col(f.name) for f in schema.fields]), fmt)
    if not table_exists(spark, path):
        touched = _stage(spark, source.select(*report_by).dropDuplicates(), fmt)
        replace_partitions(source, path, partition_by, sort_by, fmt)
        drop_stage(source_folder)
        return touched
    # The target is read twice: keys and partitions of the old versions, then the rows that stay in
    # the affected partitions. Only a partition that lost an old version can end up empty.
    target = read_table(spark, path, schema, fmt, with_folder=True)
    source_keys = source.select(*keys).dropDuplicates()
    needed = list(dict.fromkeys([*keys, *partition_by, *report_by]))
    old, old_folder = stage_to(spark, target.select(*needed, "_folder").join(source_keys, keys, "left_semi"), fmt)
    touched = _stage(spark, source.select(*report_by).unionByName(old.select(*report_by)).dropDuplicates(), fmt)
    affected = source.select(*partition_by).unionByName(old.select(*partition_by)).dropDuplicates()
    kept = (target.drop("_folder").join(affected, partition_by, "left_semi")
            .join(source_keys, keys, "left_anti"))
    merged, merged_folder = stage_to(spark, kept.unionByName(source), fmt)
    emptied = _partition_dirs(old, partition_by)
    replace_partitions(merged, path, partition_by, sort_by, fmt, emptied)
    drop_stage(merged_folder)
    drop_stage(old_folder)
    drop_stage(source_folder)
    return touched
