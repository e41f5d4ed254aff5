"""Stored tables: read, replace, append, register in the catalog, preview.

Tables are folders of Parquet files by default; the format is a parameter so a
deployment with a transactional format can pass it through.  Parquet has no
atomic replace, so :func:`replace_table` writes the new version beside the old
one and swaps the folders only after the write has committed: a failed read or
write leaves the earlier table readable.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barlake.schemas import MEASURES

DEFAULT_FORMAT = "parquet"

#: Options of every write of bars or records. Prices and volumes hardly repeat within a file, so Parquet would spend more time
#: on dictionaries of them than on all else, only to give most of them up. Formats other than Parquet ignore this.
PLAIN_MEASURES = {f"parquet.enable.dictionary#{name}": "false" for name in MEASURES}

#: Options of every stream over landed files. By default a stream leaves out files a week older than the newest one it has seen.
ANY_AGE = {"maxFileAge": "36500d"}


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Let each task that lists files list many paths.

    By default Spark starts a task for every path, up to 10,000, and starting one takes far longer than listing its path.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed input table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_stored(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, schema=None) -> DataFrame:
    """Current contents of a stored table; a missing path raises."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    with shared_listing(spark):
        return reader.load(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def path_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file fits the pattern."""
    fs, jpath = _hadoop_fs(spark, pattern)
    return bool(len(fs.globStatus(jpath) or []))


def matching_files(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Paths below ``root`` of the files that fit the pattern there.

    All paths come over in one text, as one call for each of many thousand files takes minutes.
    """
    jvm = spark.sparkContext._jvm
    fs, jroot = _hadoop_fs(spark, root)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(jroot, pattern))
    if not found:
        return []
    start = f"{fs.makeQualified(jroot).toString()}/"
    paths = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, len(found))
    jvm.java.lang.System.arraycopy(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found), 0, paths, 0, len(found))
    listed = jvm.java.util.Arrays.toString(paths)
    return listed[1 + len(start) : -1].split(f", {start}")


def folders_with(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Names of the folders below ``root`` that hold files which fit the pattern."""
    return sorted({path.split("/")[-2] for path in matching_files(spark, root, pattern)})


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The path as any program on the cluster's machines opens it, or None when it lies in another kind of store."""
    fs, jpath = _hadoop_fs(spark, path)
    uri = fs.makeQualified(jpath).toUri()
    return str(uri.getPath()) if uri.getScheme() == "file" else None


def move_files(spark: SparkSession, root: str, moves: list[tuple[str, str]], at_once: int = 32) -> None:
    """Rename many files, given as (from, to) below ``root``; missing folders are made.

    Renames wait for the file system, not for this process, so many run at once.
    """
    fs, jroot = _hadoop_fs(spark, root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = mounted_folder(spark, root)

    def move(names: tuple[str, str]) -> None:
        if folder is not None:
            os.makedirs(os.path.dirname(f"{folder}/{names[1]}"), exist_ok=True)
            os.rename(f"{folder}/{names[0]}", f"{folder}/{names[1]}")
            return
        source, target = path(jroot, names[0]), path(jroot, names[1])
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"could not rename {names[0]} to {names[1]} in {root}")

    with ThreadPoolExecutor(at_once) as pool:
        for _ in pool.map(move, moves):
            pass


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or folder; the parent of ``dst`` is created when missing."""
    fs, jsrc = _hadoop_fs(spark, src)
    jdst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names (not paths) of the entries of one folder; metadata only."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def replace_table(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
) -> str:
    """Replace the table at ``path`` as a whole with ``df``.

    The new version is written to a staging folder first, so the input is fully
    resolved before the old table is touched.  Then the old folder is moved to
    ``<parent>/_replaced/`` and the new one takes its place.  A ``df`` that reads
    ``path`` itself is written in full before the swap, but cannot be read after it.  Returns the folder the old version was moved to,
    or '' when there was none; purging old versions is left to the operator.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex[:12]
    parent, _, name = path.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging/{name}-{run}"
    writer_df = df
    if partition_by:
        # Group each partition value into few files; adaptive execution splits
        # a value that holds a large share of the rows over several tasks.
        writer_df = writer_df.hint("rebalance", *partition_by)
    if sort_within:
        writer_df = writer_df.sortWithinPartitions(*partition_by or [], *sort_within)
    writer = writer_df.write.format(fmt).options(**PLAIN_MEASURES).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    old = ""
    if path_exists(spark, path):
        old = f"{parent}/_replaced/{name}-{run}"
        rename_path(spark, path, old)
    rename_path(spark, staging, path)
    return old


def finish_replace(spark: SparkSession, path: str) -> None:
    """Put the newest complete version in place when a failure between the two renames of :func:`replace_table` left none."""
    if path_exists(spark, path):
        return
    parent, _, name = path.rstrip("/").rpartition("/")
    fs, pattern = _hadoop_fs(spark, f"{parent}/_staging/{name}-*/_SUCCESS")
    done = sorted(fs.globStatus(pattern) or [], key=lambda status: status.getModificationTime())
    if done:
        rename_path(spark, done[-1].getPath().getParent().toString(), path)


def append_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None) -> None:
    """Append rows to a table; earlier files are never rewritten."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.format(fmt).options(**PLAIN_MEASURES).mode("append").partitionBy(*partition_by or []).save(path)


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    schema_ddl: str | None = None,
    partitioned_by: list[str] | None = None,
) -> DataFrame:
    """Name existing files as a catalog table without copying them.

    A name that shows ``path`` already stays as it is. One that shows other files is registered anew, which
    touches no files; a managed table owns its files and is never replaced. The catalog's partitions
    are brought in line with the folders that ``path`` has now.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table")
        if table_location(spark, name) != qualified_path(spark, path):
            spark.sql(f"DROP TABLE {name}")
    cols = f"({schema_ddl})" if schema_ddl else ""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {cols} USING {fmt}{parts} LOCATION '{path}'")
    if partitioned_by:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path with its file system, as the catalog states it."""
    fs, jpath = _hadoop_fs(spark, path)
    return str(fs.makeQualified(jpath).toString())


def table_location(spark: SparkSession, name: str) -> str | None:
    """Where the files of a catalog table lie; None when there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    facts = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return facts and qualified_path(spark, facts.data_type)


def view_over_path(spark: SparkSession, name: str, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Make stored files queryable from SQL for this session under ``name``."""
    df = read_stored(spark, path, fmt)
    df.createOrReplaceTempView(name)
    return df


def materialize_table(df: DataFrame, name: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Fully refresh a named catalog table from a query (never one the query reads)."""
    df.write.format(fmt).mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a namespace if it is missing; tables that it owns are kept at ``location``."""
    at = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{at}")


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """The namespace's tables, as a DataFrame."""
    return spark.sql(f"SHOW TABLES IN {namespace}")


def preview_table(df: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` rows, to prove a stored table is readable."""
    return df.limit(n)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for intermediate tables.

    The cluster names it; it must be visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work root for one run's tables."""
    return f"{work_root(spark)}/barlake-{label}-{uuid.uuid4().hex[:12]}"
