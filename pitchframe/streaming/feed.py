"""The pitch feed as a stream of files, and tables kept current from it.

The feed delivers pitch rows as files in arrival order: repeated, late, or
superseded by a later version of the same pitch. Spark's file stream hands each
file to exactly one numbered batch and repeats an unfinished batch after a
restart; every step here may be repeated.

A report is kept current in two steps. A batch is merged into a day-partitioned
table of current versions; then the days it changed are computed anew from there
with the same operators that batch jobs use. No state is held in memory, and a
correction may arrive any time later.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchframe.operators.versions import latest_versions
from pitchframe.sources.storage import DAY, keep_days, merge_days, remove_own
from pitchframe.sources.tables import PITCH_KEY, PITCH_SCHEMA, typed_pitch_columns

# A backlog is taken in batches of about this size.
BATCH_BYTES = 64 << 30
# The stream passes over files that are older than the newest one by more than
# this. Late files may keep the time they were written, so it is a century.
MAX_FILE_AGE = "36500d"


def file_stream(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """The table ``source``, one file or a folder of part files, as an unbounded
    stream under the declared schema, oldest file first."""
    # A pattern, as the stream takes a plain path for a folder.
    pattern = f"{source[:-1]}[{source[-1]}]"
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
            .option("maxFileAge", MAX_FILE_AGE).parquet(pattern))


def pitch_stream(spark: SparkSession, source: str) -> DataFrame:
    """The pitch table as a stream, NaN as NULL."""
    return typed_pitch_columns(file_stream(spark, source, PITCH_SCHEMA))


def follow(stream: DataFrame, checkpoint: str, take: Callable[[DataFrame, int], None],
           processing_time: str | None = None):
    """Start handing the stream's batches to ``take``. Without a
    ``processing_time`` the query ends when every file present is done."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    return (writer.trigger(processingTime=processing_time) if processing_time
            else writer.trigger(availableNow=True)).start()


def finish(query) -> None:
    """Wait for a query to end; its failure is raised."""
    query.awaitTermination()


def newer_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming rows that are newer than the stored version of their pitch."""
    have = stored.select(*PITCH_KEY, F.col("updated_at").alias("_stored_at"))
    return (incoming.join(have, PITCH_KEY, "left")
            .where(F.col("_stored_at").isNull() | (F.col("updated_at") > F.col("_stored_at")))
            .select(*incoming.columns))


def version_staging(store: str, number: int) -> str:
    return f"{store}/_staging/current_pitches/{number}"


def merge_versions(batch: DataFrame, number: int, store: str) -> list:
    """Merge a batch into ``current_pitches`` below ``store`` and return the days
    that got a new version. Versions of a pitch share its day."""
    return merge_days(batch, f"{store}/current_pitches", version_staging(store, number),
                      lambda rows: latest_versions(rows, [DAY, *PITCH_KEY]), newer_versions)


def report_keeper(store: str, table: str, report: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A batch function that keeps the stored ``table`` equal to ``report`` over the
    current version of every pitch, which it keeps below ``store``. The report's rows depend on one day each; those
    of a day that no longer has any go."""
    def take(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        days = merge_versions(batch, number, store)
        if days:
            current = spark.read.parquet(f"{store}/current_pitches").where(F.col(DAY).isin(days))
            keep_days(report(current.select(*batch.columns)), days, table)
            remove_own(spark, version_staging(store, number))
    return take
