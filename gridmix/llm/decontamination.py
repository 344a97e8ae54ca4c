"""Benchmark items that stand in training documents.

Containment search with MinHash signatures, partitioned by size. An item's
signature is as many of its smallest shingle hashes as a document can't all
miss while containing three quarters of the item; how many that is depends on
the partition of item sizes. A document of any length is a candidate if it has
one of them, and its exact share of the item's shingles then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.llm.hashing import PUNCTUATION, SHINGLE_WORDS, run_sets, shingle_sets, slices, word_hashes
from gridmix.llm.tables import BITMAP_WORDS, bitmap_of, keyed, read, without_rows, words_of_bitmap, written_once

CONTAINED_PERCENT = 75


def _signature_size(n_shingles: int) -> int:
    """One more than the shingles that may be missing from the largest item of the size partition (a power of two)."""
    largest = 1 << (n_shingles - 1).bit_length()
    return min(n_shingles, largest * (100 - CONTAINED_PERCENT) // 100 + 1)


def _item_shingles(items: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            n_words = np.minimum(np.diff(word_hashes(texts, PUNCTUATION)[1]), SHINGLE_WORDS).tolist()
            rows = [
                (i, n_words[i], len(found), shingle, rank < _signature_size(len(found)))
                for i, found in enumerate(shingle_sets(texts, PUNCTUATION))
                for rank, shingle in enumerate(found.view(np.int64).tolist())
            ]
            place, lengths, sizes, shingles, signs = zip(*rows, strict=True) if rows else ([], [], [], [], [])
            place = pa.array(place, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("item_id").take(place),
                    batch.column("item_key").take(place),
                    pa.array(lengths, pa.int32()),
                    pa.array(sizes, pa.int64()),
                    pa.array(shingles, pa.int64()),
                    pa.array(signs, pa.bool_()),
                ],
                ["item_id", "item_key", "run_words", "item_shingles", "shingle", "in_signature"],
            )

    kind = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(
        sign, f"item_id {kind}, item_key long, run_words int, item_shingles long, shingle long, in_signature boolean"
    )


def _candidate_shingles(docs: DataFrame, lengths: list[int], signatures: np.ndarray, shingles: np.ndarray) -> DataFrame:
    """The runs of so many words that a document may share with items, for documents that may share one of a signature."""

    def has(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
        slots = values & (BITMAP_WORDS * 64 - 1)
        return (bitmap[slots >> 6] >> (slots & 63)) & 1 == 1

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            shared = []
            for found in run_sets(texts, PUNCTUATION, lengths):
                found = found.view(np.int64)
                found = found[has(shingles, found)]
                shared.append(found if has(signatures, found).any() else found[:0])
            place = pa.array(np.repeat(np.arange(len(shared)), [len(x) for x in shared]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(place), batch.column("row_key").take(place), pa.array(np.concatenate([np.zeros(0, np.int64), *shared]))],
                ["doc_id", "row_key", "shingle"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(probe, f"doc_id {kind}, row_key long, shingle long")


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Each document and benchmark item of which it contains 75 % or more of the distinct five-word shingles.

    Words are runs of letters and digits in lower case, so changed punctuation
    hides nothing. An item of fewer words is found where they all stand in a
    row; items and documents without words match nothing. Repeated rows give
    one match.
    """
    items = items.select("item_id", "text", F.xxhash64("item_id", "text").alias("item_key")).distinct()
    items = written_once(_item_shingles(items), "items")
    signatures, shingles = (words_of_bitmap(bitmap_of(rows, "shingle")) for rows in (items.where("in_signature"), items))
    lengths = sorted({SHINGLE_WORDS} | {row.run_words for row in items.select("run_words").distinct().collect()})
    shared = _candidate_shingles(keyed(docs), lengths, signatures, shingles).distinct().join(items, "shingle")
    return (
        shared.groupBy("row_key", "item_key")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("item_id").alias("item_id"),
            F.count("*").alias("shared_shingles"),
            F.first("item_shingles").alias("item_shingles"),
            F.max("in_signature").alias("candidate"),
        )
        .where(f"candidate and 100 * shared_shingles >= {CONTAINED_PERCENT} * item_shingles")
        .select("row_key", "doc_id", "item_id", "shared_shingles", "item_shingles", F.expr("shared_shingles / item_shingles").alias("containment"))
    )


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, all columns as they are, that contain no benchmark item."""
    return without_rows(docs, contained_items(docs, items))


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the whole ``documents`` table."""
    return contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark")).drop("row_key")
