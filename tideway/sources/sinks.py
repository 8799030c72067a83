"""Writing tables: whole ones per run, single partitions, and staged intermediate results.

A published table is a folder with one Parquet write for each run that built
it. A write never touches earlier ones, and Spark marks it with `_SUCCESS`
when it is complete; readers take the newest complete one. A job stopped
half-way therefore leaves the previous data in place, and a restarted run can
tell which tables it has built. Earlier writes are kept; their retention is
left to the storage's life-cycle rules.

File checks go through Hadoop's FileSystem API, so the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class _Fs:
    def __init__(self, spark: SparkSession, path: str):
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self.path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def delete(self, p: str) -> None:
        self.fs.delete(self.path(p), True)

    def newest(self, pattern: str) -> str | None:
        """The folder of the file changed last among those that match `pattern`."""
        found = [(s.getModificationTime(), s.getPath().getParent().toString()) for s in self.fs.globStatus(self.path(pattern)) or []]
        return max(found)[1] if found else None


def publish(df: DataFrame, table: str, run: str, partition_by: list[str] | None = None) -> int:
    """Write `df` as what `run` has built of the table in the folder `table`; readers see it once it is complete.

    Returns the number of rows, which is counted as they are written.
    """
    if partition_by:
        # gathers each partition's rows first, so that not every task writes a file to it; large ones stay split
        df = df.hint("rebalance", *partition_by)
    written = Observation()
    counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("errorifexists").partitionBy(*(partition_by or [])).parquet(f"{table}/{run}/{uuid.uuid4().hex}")
    return written.get["rows"]


def published_at(spark: SparkSession, table: str, run: str = "*") -> str | None:
    """Folder of the newest complete data of a published table, of any run or of the one given; None if there is none."""
    return _Fs(spark, table).newest(f"{table}/{run}/*/_SUCCESS")


def read_published(spark: SparkSession, table: str, run: str = "*") -> DataFrame | None:
    """The newest complete data of a published table, of any run or of the one given; None if there is none."""
    folder = published_at(spark, table, run)
    return None if folder is None else spark.read.parquet(folder)


def replace_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Write `df` into the Parquet table at `path`, replacing exactly the partitions that it has rows for.

    Spark moves the new files into place when all are written, so a table may
    be read while some of its partitions are made anew from it, and a write that
    is repeated after a stop replaces itself.
    """
    gathered = df.hint("rebalance", *by)
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def read_partitions(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame | None:
    """The table that `replace_partitions` has written at `path`, with the schema of `like` if given; None before the first write."""
    if not _Fs(spark, path).exists(path):
        return None
    reader = spark.read if like is None else spark.read.schema(like.schema)
    return reader.parquet(path)


def stage_table(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write an intermediate result as Parquet in the session's checkpoint folder and read it back.

    Used where one stage feeds several later ones: the stage is computed
    once, its lineage is cut, and a lost executor only costs re-reading
    files from shared storage. Shuffle files of the write are removed with it.
    Staged folders go when the Python process ends, or earlier by `unstage`.
    """
    from tideway.session import checkpoint_dir

    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stages/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEAN_SHUFFLES, None)
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_SHUFFLES)
        else:
            spark.conf.set(_CLEAN_SHUFFLES, before)
    if not _STAGED:
        atexit.register(_remove_staged, spark)
    _STAGED.append(path)
    out = spark.read.schema(df.schema).parquet(path)
    out._staged_at = path
    return out


def unstage(*tables: DataFrame) -> None:
    """Remove staged tables that nothing reads any more; each must come straight from `stage_table`."""
    for table in tables:
        _STAGED.remove(table._staged_at)
        _Fs(table.sparkSession, table._staged_at).delete(table._staged_at)


_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STAGED: list[str] = []  # folders that this process has made and not removed


def _remove_staged(spark: SparkSession) -> None:
    try:
        for path in _STAGED:
            _Fs(spark, path).delete(path)
    except Exception:  # the session has ended first; its checkpoint folder is then left to its owner
        return
