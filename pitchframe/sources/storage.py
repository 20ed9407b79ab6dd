"""Stored tables on shared storage, without a table format.

A stored table is a Parquet folder, usually partitioned by ``game_date``. An
update replaces whole partitions. When the new contents depend on the old, they
are first written to a staging folder; Spark marks a finished write with a
``_SUCCESS`` file. Repeating an update after a stop takes the finished staging
folder and never reads a half-replaced partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchframe.session import discard, materialize, shuffle_partitions
from pitchframe.sources.tables import STEADY_PITCH_COLUMNS

DAY = "game_date"
FINISHED = "_SUCCESS"

# Staging folders that this process has written.
_own: set[str] = set()


def _file(spark: SparkSession, path: str):
    """Hadoop's file system for ``path`` and the path itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, path: str) -> bool:
    files, path = _file(spark, path)
    return files.exists(path)


def mark(spark: SparkSession, path: str) -> None:
    """Leave an empty file at ``path`` that records a finished step."""
    files, path = _file(spark, path)
    files.create(path, True).close()


def remove_own(spark: SparkSession, staging: str) -> None:
    """Remove a staging folder, unless an earlier run has made it."""
    if staging in _own:
        files, path = _file(spark, staging)
        files.delete(path, True)
        _own.discard(staging)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The stored table at ``path``, or None when it does not exist yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def scan_stored_table(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """A stored table with its column names, and its row count (0 when the
    table does not exist)."""
    df = read_stored(spark, path)
    return df, (0 if df is None else df.count())


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty typed table at ``path`` unless one is there."""
    if read_stored(spark, path) is None:
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def by_day(df: DataFrame) -> DataFrame:
    """``df`` in ranges of days and, within a day, of games.

    A game's rows of one day meet in one partition, and a partition has few days. So
    this one shuffle serves both to combine the rows of a game and day and to write
    each day as a few files. Rows that arrive in the order of games also stay beside
    their like, and compress well.

    Columns that mostly repeat the row before come first, and text before numbers. What
    repeats is then one long stretch of each row, which compresses better than many
    short ones."""
    text = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    columns = sorted(df.columns, key=lambda c: (c not in STEADY_PITCH_COLUMNS, c not in text))
    return df.select(*columns).repartitionByRange(shuffle_partitions(df.sparkSession), DAY, "game_pk")


def overwrite_partitions(df: DataFrame, path: str, column: str = DAY) -> None:
    """Replace exactly the partitions present in ``df``; others stay."""
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def append_keyed(spark: SparkSession, df: DataFrame, path: str, key: list[str],
                 order_by: list, schema: T.StructType) -> DataFrame:
    """Append to the typed table at ``path`` only rows whose ``key`` is new.

    Among incoming rows sharing a key the first by ``order_by`` wins; rows
    with a NULL key part are dropped; stored rows always win. The new keys
    come from an anti join, so a rerun appends nothing. Safe for one writer
    at a time. Returns the table read back."""
    names = schema.fieldNames()
    create_if_absent(spark, path, schema)
    w = Window.partitionBy(*key).orderBy(*order_by)
    fresh = (df.dropna(subset=key).withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
             .select(*names))
    stored = read_stored(spark, path, schema)
    fresh.join(stored.select(*key), key, "left_anti").select(*names).write.mode("append").parquet(path)
    return read_stored(spark, path, schema).select(*names)


def days_of(df: DataFrame) -> list:
    """The distinct days of ``df``, a list bounded by the calendar. As literals
    they prune the partitions that a scan reads."""
    return sorted(r[0] for r in df.select(DAY).distinct().collect() if r[0] is not None)


def merge_days(incoming: DataFrame, target: str, staging: str, combine: Callable[[DataFrame], DataFrame],
               changed: Callable[[DataFrame, DataFrame], DataFrame]) -> list:
    """Fold ``incoming`` into the day-partitioned ``target`` and return the days
    whose contents changed.

    ``changed`` picks the incoming rows that the stored rows of their days lack;
    they are computed once. Their days are read, united with them and passed to
    ``combine`` (for example: keep the latest version of each key), which compares rows
    of the same game and day only, as :func:`by_day` brings them together. The result is
    staged and then replaces those days. The batch that creates the table writes it
    directly. ``staging`` names this batch alone. Repeating a batch after a stop at
    any point gives the same table and the same days.
    """
    spark, columns, creates = incoming.sparkSession, incoming.columns, f"{staging}/_creates"

    def write(rows: DataFrame, path: str) -> None:
        combine(by_day(rows)).select(*columns).write.mode("overwrite").partitionBy(DAY).parquet(path)

    stored = None if exists(spark, creates) else read_stored(spark, target)
    if stored is None:
        if not exists(spark, creates):
            _own.add(staging)
            mark(spark, creates)
        write(incoming, target)
        created = read_stored(spark, target)
        return [] if created is None else days_of(created)
    if not exists(spark, f"{staging}/{FINISHED}"):
        rows = materialize(changed(incoming, stored.where(F.col(DAY).isin(days_of(incoming))).select(*columns)))
        days = days_of(rows)
        if days:
            _own.add(staging)
            write(stored.where(F.col(DAY).isin(days)).select(*columns).unionByName(rows), staging)
        discard(rows)
        if not days:
            return []
    staged = read_stored(spark, staging)
    overwrite_partitions(staged.select(*columns), target)
    return days_of(staged)


def keep_days(report: DataFrame, days: list, path: str) -> None:
    """Replace ``days`` of the stored report at ``path``, which has no rows on
    other days. Each day also gets a row without values, so that a day whose rows
    have all gone is replaced too. :func:`read_report` leaves these rows out."""
    marks = report.sparkSession.createDataFrame([(day,) for day in days], f"{DAY} date")
    overwrite_partitions(report.unionByName(marks, allowMissingColumns=True), path)


def read_report(spark: SparkSession, path: str) -> DataFrame | None:
    """A report stored by :func:`keep_days`, or None when it does not exist yet."""
    stored = read_stored(spark, path)
    return None if stored is None else stored.dropna("all", subset=[c for c in stored.columns if c != DAY])
