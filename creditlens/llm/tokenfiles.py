"""Compact token files: ids packed into 64-bit words (Simple-8b), written and read by Spark.

A word holds a 4-bit selector and 60 bits of payload; the selector says how many ids of which
width the payload packs.  An id that needs more than 60 bits is an escape: its word holds the
id's place in a list kept beside the words.  Ids are packed in lanes of LANE ids that start
on a word of their own, so all lanes are packed and unpacked at once.

Files are Parquet tables with one row per block of whole documents: the words, the escapes, and the
documents' ids and lengths.  Shards follow the order of document ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.tokens import tokenizer_file, worker_encoder
from creditlens.session import materialize
from creditlens.sources.tables import read_table

#: Ids per word and bits per id, by selector.  Selector 0 marks an escape.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
LANE = 1024
BLOCK_IDS = 1 << 18
FILE_SCHEMA = ("shard int, in_shard long, n_ids long, words binary, escapes binary, doc_ids array<long>, "
               "lengths array<int>")


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned 64-bit ids; returns the words and the escaped ids."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    lanes = -(-n // LANE)
    # Bits of each id; past a lane's end a width that fits no selector.
    wide = np.full((lanes, LANE + COUNTS.max()), 255, np.uint8)
    high, low = (ids >> np.uint64(32)).astype(np.float64), (ids & np.uint64(0xFFFFFFFF)).astype(np.float64)
    bits = np.where(high > 0, np.frexp(high)[1] + 32, np.frexp(low)[1]).astype(np.uint8)
    flat = np.full(lanes * LANE, 255, np.uint8)
    flat[:n] = bits
    wide[:, :LANE] = flat.reshape(lanes, LANE)

    chosen = np.zeros((lanes, LANE), np.uint8)
    widest, reach = wide, 1                      # widest id of `reach` ids from each place on
    for selector in range(len(COUNTS) - 1, 0, -1):
        count = int(COUNTS[selector])
        while reach < count:
            step = min(reach, count - reach)
            widest = np.maximum(widest[:, :-step], widest[:, step:])
            reach += step
        np.copyto(chosen, np.uint8(selector), where=widest[:, :LANE] <= WIDTHS[selector])

    ends = np.minimum(np.arange(1, lanes + 1) * LANE, n)
    at, starts = np.arange(lanes) * LANE, []
    chosen = chosen.reshape(-1)
    while len(at):
        starts.append(at)
        at = at + COUNTS[chosen[at]]
        going = at < ends
        at, ends = at[going], ends[going]
    begin = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    selectors = chosen[begin]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        if selector == 0:
            words[mine] |= np.arange(len(mine), dtype=np.uint64)
            continue
        for i in range(COUNTS[selector] if WIDTHS[selector] else 0):
            words[mine] |= ids[begin[mine] + i] << np.uint64(i * WIDTHS[selector])
    return words, ids[begin[selectors == 0]]


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Ids of packed words, all words at once."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    sizes = COUNTS[selectors]
    begin = np.cumsum(sizes) - sizes
    ids = np.zeros(int(sizes.sum()), np.uint64)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        if selector == 0:
            ids[begin[mine]] = escapes
            continue
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for i in range(COUNTS[selector] if WIDTHS[selector] else 0):
            ids[begin[mine] + i] = (words[mine] >> np.uint64(i * WIDTHS[selector])) & mask
    return ids


def token_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode documents (`doc_id`, `text`) in the order of their ids, as rows of FILE_SCHEMA.

    Every text is encoded whole and `end_id` follows; a null text counts as empty.  A block
    holds whole documents of about BLOCK_IDS ids together; `in_shard` counts the ids before it
    in its shard.
    """
    schema = pa.schema([("shard", pa.int32()), ("in_shard", pa.int64()), ("n_ids", pa.int64()), ("words", pa.binary()),
                        ("escapes", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32()))])

    def packed(shard: int, before: int, doc_ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
        words, escapes = encode(np.frombuffer(b"".join(texts), "<u4"))
        return pa.RecordBatch.from_pylist([{
            "shard": shard, "in_shard": before, "n_ids": sum(map(len, texts)) // 4, "words": words.tobytes(),
            "escapes": escapes.tobytes(), "doc_ids": doc_ids, "lengths": [len(t) // 4 for t in texts]}], schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        shard, before, doc_ids, texts, size = 0, 0, [], [], 0
        for batch in batches:
            for shard, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text) + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield packed(shard, before, doc_ids, texts)
                    before, doc_ids, texts, size = before + size, [], [], 0
        if doc_ids:
            yield packed(shard, before, doc_ids, texts)

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .select(F.spark_partition_id().alias("shard"), "doc_id", "text"))
    return ordered.mapInArrow(blocks, FILE_SCHEMA)


def read_documents(files: DataFrame) -> DataFrame:
    """Decode token files: doc_id, start, n_tokens and ids_crc32 of every document.

    `start` counts the ids of all documents before it; the checksum is over little-endian
    unsigned 32-bit ids.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["escapes"], np.uint64))
                data = memoryview(ids.astype("<u4").tobytes())
                ends = np.cumsum(np.array(row["lengths"], np.int64))
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["begun"], pa.int64()),
                     pa.array(row["lengths"], pa.int64()),
                     pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends, strict=True)], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per shard, of which there are at most `spark.sql.shuffle.partitions`.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("held")).select(
        "shard", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    return (files.join(F.broadcast(shards), "shard")
            .select((F.col("before") + F.col("in_shard")).alias("begun"), "words", "escapes", "doc_ids", "lengths")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and return what reading them back gives."""
    blocks = token_blocks(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), 0)
    return read_documents(materialize(blocks, "token-files"))
