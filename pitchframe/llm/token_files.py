"""A corpus as compressed token ids, in document order.

Documents are sorted by id into ranges, tokenized and appended to blocks of
about ``BLOCK_IDS`` ids; every document ends with an end id. A row of the table
is one block: its place, its documents and their lengths, and the ids as coded
by :mod:`pitchframe.llm.token_coding`. Spark's Parquet writer commits the files,
so a lost executor leaves no partial block, and any store Spark can reach will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.llm.token_coding import decode_block, encode_block
from pitchframe.llm.word_encoding import ENCODE_BYTES, load_tokenizer, word_table
from pitchframe.llm.words import NOT_SPACE, text_slices

BLOCK_IDS = 1 << 21
END_ID = 2

_BLOCK = "part int, part_start long, n_ids long, doc_ids array<long>, counts array<long>, ids binary"


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces that begin with a space, for byte-level tokenizers, which join a
    space to the word after it. All bytes belong to a piece. A piece never begins
    next to another white-space character, where the tokenizer may split
    differently: non-ASCII ones are ruled out by an ASCII neighbour."""
    begins = np.zeros(len(data) + 1, bool)
    solid, plain = NOT_SPACE[data], data < 0x80
    begins[1:-2] = ((data[1:-1] == 0x20) & solid[:-2] & solid[2:] & (plain[:-2] | plain[2:])) if len(data) > 2 else False
    begins[offsets[1:] - 1] = False  # a text's last byte; its neighbour is another text's
    begins[offsets] = True
    begins[-1] = False
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data)) if len(starts) else starts, np.searchsorted(starts, offsets)


def write_tokens(docs: DataFrame, spec: str, path: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Tokenize all whole texts and write them to the new folder ``path`` in
    ascending ``doc_id`` order, null ids first. Null texts count as empty and
    consist of the end id. Rows that repeat an id are ordered by their text."""
    vocabulary = max(load_tokenizer(spec).get_vocab_size(with_added_tokens=True), end_id + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, start = word_table(spec, spaced_words), TaskContext.get().partitionId(), 0
        waiting: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def flush() -> pa.RecordBatch:
            nonlocal start
            ids, counts, doc_ids = zip(*waiting)
            ids, counts = np.concatenate(ids), np.concatenate(counts)
            waiting.clear()
            row = [part, start, len(ids), pa.concat_arrays(doc_ids).to_pylist(), counts.tolist(),
                   encode_block(ids, vocabulary)]
            start += len(ids)
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)],
                                              ["part", "part_start", "n_ids", "doc_ids", "counts", "ids"])

        for batch in text_slices(batches, max_bytes=ENCODE_BYTES):
            ids, offsets = table.encode(batch.column("text"))
            waiting.append((np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1, batch.column("doc_id")))
            if sum(len(w[0]) for w in waiting) >= block_ids:
                yield flush()
        if waiting:
            yield flush()

    order = ["doc_id", "__text"]
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text", F.xxhash64("text").alias("__text")).repartitionByRange(ranges, *order)
     .sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(run, _BLOCK).write.parquet(path))


def _located(spark: SparkSession, path: str) -> DataFrame:
    """The blocks, each with ``before``, the number of ids in earlier blocks. The
    totals of parts, one row for each range of the writer, are summed in one task
    and broadcast; the blocks themselves stay where they are."""
    blocks = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("parts_before"))
    return blocks.join(F.broadcast(parts), "part").withColumn("before", F.col("parts_before") + F.col("part_start"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each block: document ids, where they start in the corpus, the ids, and
    where each document begins and ends in them."""
    for batch in batches:
        for row in range(batch.num_rows):
            counts = batch.column("counts")[row].values.to_numpy()
            edges = np.concatenate([[0], np.cumsum(counts)])
            ids = decode_block(batch.column("ids")[row].as_py())
            yield batch.column("doc_ids")[row].values, batch.column("before")[row].as_py() + edges[:-1], ids, edges


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document, the end id included; ``start``
    counts the ids of all documents before it. Changed bytes raise an error."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, starts, ids, edges in _documents(batches):
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts), lists], ["doc_id", "start", "ids"])

    return _located(spark, path).select("doc_ids", "counts", "ids", "before").mapInArrow(
        run, "doc_id long, start long, ids array<int>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document as read back; the
    checksum is that of its ids as little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, starts, ids, edges in _documents(batches):
            ids, at = ids.astype("<u4"), edges.tolist()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts), pa.array(np.diff(edges)),
                                              pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _located(spark, path).select("doc_ids", "counts", "ids", "before").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
