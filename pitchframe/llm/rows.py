"""Keeping the rows of a table that an operator has chosen, and numbering rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.session import materialize


def row_key(doc_id: Column, text_digest: Column) -> Column:
    """Names a row by its id, which can be null or repeated, and its text."""
    return F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("none")), text_digest.cast("string"))


def keep_rows(docs: DataFrame, text_digest: Column, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in the one-column ``kept``, all columns
    unchanged. Of rows that repeat both id and text one stays."""
    return (docs.withColumn("__key", row_key(F.col("doc_id"), text_digest))
            .join(kept.toDF("__key"), "__key", "left_semi").dropDuplicates(["__key"]).drop("__key"))


def numbered(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with ``number``, from 0 in ascending order of a column, nulls last.
    Each task numbers a range of the order; only the ranges' sizes meet."""
    last = F.col(order).asc_nulls_last()
    ranged = materialize(rows.repartitionByRange(last).sortWithinPartitions(last)
                         .withColumn("__at", F.monotonically_increasing_id()))
    # The id has the task's number above its low 33 bits.
    ranged = ranged.withColumn("__task", F.shiftright("__at", 33))
    before = ranged.groupBy("__task").count().withColumn(
        "__before", F.sum("count").over(Window.orderBy("__task")) - F.col("count")).drop("count")
    inside = F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.join(before, "__task").withColumn("number", F.col("__before") + inside).drop("__at", "__task", "__before")
