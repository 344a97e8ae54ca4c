"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are split into segments, each with an index of its own. A query looks up
all segment values within a radius that grows one bit at a time. Once every
segment was searched to radius r, a code not met yet differs in at least
``segments * (r + 1)`` bits, so the search ends as soon as the k-th verified
distance is below that. Blocks of codes are indexed and searched side by side.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.llm.tables import read, written_once

WORD_BITS = 64
SEGMENT_BITS = 16
NEIGHBOURS = 10
QUERY_EVERY = 20
BLOCK_CODES = 1 << 16
BLOCK_QUERIES = 1024
_flips: dict[int, np.ndarray] = {}


def _flips_of(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    if radius not in _flips:
        _flips[radius] = np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)
    return _flips[radius]


class SegmentIndex:
    """The codes of one block, one row of 64-bit words for each, sorted by the value of each segment."""

    def __init__(self, codes: np.ndarray):
        self.size, self.words = len(codes), [np.ascontiguousarray(word) for word in codes.T]
        self.order, self.first = [], []
        for values in self._segments(codes).T:
            self.order.append(np.argsort(values, kind="stable"))
            self.first.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << SEGMENT_BITS))]))

    @staticmethod
    def _segments(codes: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(codes).view(np.uint16).astype(np.int64)

    def nearest(self, query: np.ndarray, held: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes up to the distance at which ``held`` (rows of each code) sums to k."""
        seen = np.zeros(self.size, bool)
        parts = self._segments(query[None])[0].tolist()
        for radius in range(SEGMENT_BITS + 1):
            for segment, part in enumerate(parts):
                values = part ^ _flips_of(radius)
                first, last = self.first[segment][values], self.first[segment][values + 1]
                count = last - first
                places = np.arange(count.sum()) + np.repeat(last - np.cumsum(count), count)
                seen[self.order[segment][places]] = True
            found = np.flatnonzero(seen)
            distance = sum(np.bitwise_count(word[found] ^ own).astype(np.int64) for word, own in zip(self.words, query, strict=True))
            order = np.argsort(distance, kind="stable")
            found, distance = found[order], distance[order]
            enough = np.searchsorted(np.cumsum(held[found]), k)
            if enough < len(found) and distance[enough] < len(parts) * (radius + 1):
                near = distance <= distance[enough]
                return found[near], distance[near]
            if len(found) == self.size:
                break
        return found, distance


def binary_codes(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``code``: a bit for the sign of each component, in words of 64.

    A null component counts as not positive; null vectors have no code.
    """
    words = F.sequence(F.lit(0), F.floor((F.greatest(F.size("embedding"), F.lit(1)) - 1) / WORD_BITS).cast("int"))

    def word(at: Column) -> Column:
        bit = lambda code, x: F.shiftleft(code, 1).bitwiseOR(F.when(x > 0, 1).otherwise(0).cast("long"))
        return F.aggregate(F.slice("embedding", at * WORD_BITS + 1, F.lit(WORD_BITS)), F.lit(0).cast("long"), bit)

    return vectors.where("vec_id is not null and embedding is not null").select("vec_id", F.transform(words, word).alias("code"))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows of ``codes`` for each row of ``queries`` by Hamming distance, ties by the smaller id.

    Both have ``vec_id`` and ``code``. A row isn't its own neighbour, nor is any
    other row of its id; an id with several codes can be found by each of them.
    A shorter code counts as zero beyond its end. Rows with one code are indexed
    once, with as many of their smallest ids as an answer can hold.
    """
    several = codes.distinct().groupBy("vec_id").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    need = k + several
    rank = F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))
    # each task keeps a code's smallest ids before the shuffle brings them together
    local = F.row_number().over(Window.partitionBy("code", "part").orderBy("vec_id"))
    ids = codes.distinct().withColumn("part", F.pmod(F.hash("vec_id"), F.lit(64))).withColumn("rank", local).where(F.col("rank") <= need)
    ids = ids.withColumn("rank", rank).where(F.col("rank") <= need)
    indexed = written_once(ids.groupBy("code").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "codes")
    # a code travels as a number until the answers are complete
    asked = written_once(queries.select("code").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    n_codes, words = indexed.agg(F.count("*"), F.coalesce(F.max(F.size("code")), F.lit(1))).first()
    blocks, parts = 1 + n_codes // BLOCK_CODES, 1 + asked.count() // BLOCK_QUERIES

    def matrix(codes: pd.Series) -> np.ndarray:
        rows = np.zeros((len(codes), words), np.int64)
        for row, code in zip(rows, codes, strict=True):
            row[: len(code)] = code
        return rows.view(np.uint64)

    def spread(df: DataFrame, own: str, own_count: int, other: str, count: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("code"), F.lit(own_count)).cast("int").alias(own)
        return df.select("*", mine, F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(other))

    def search(indexed: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        index, held, rows = SegmentIndex(matrix(indexed["code"])), indexed["ids"].map(len).to_numpy(), []
        for query, code in zip(asked["query"], matrix(asked["code"]), strict=True) if len(indexed) else []:
            found, distance = index.nearest(code, held, need)
            rows.append(pd.DataFrame({"query": query, "distance": distance, "ids": indexed["ids"].to_numpy()[found]}))
        return pd.concat(rows) if rows else pd.DataFrame({"query": [], "distance": [], "ids": []})

    answers = (
        spread(indexed, "block", blocks, "part", parts)
        .groupBy("block", "part")
        .cogroup(spread(asked, "part", parts, "block", blocks).groupBy("block", "part"))
        .applyInPandas(search, "query long, distance int, ids array<long>")
        .select("query", "distance", F.explode("ids").alias("neighbour"))
    )
    best = Window.partitionBy("query").orderBy("distance", "neighbour")
    answers = (
        answers.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= need)
        .groupBy("query")
        .agg(F.array_sort(F.collect_list(F.struct("distance", "neighbour"))).alias("near"))
    )
    others = F.slice(F.filter("near", lambda n: n.neighbour != F.col("vec_id")), 1, k)
    return queries.join(asked, "code").join(answers, "query").select("vec_id", F.posexplode(others).alias("rank", "n")).select(
        "vec_id", (F.col("rank") + 1).alias("rank"), "n.neighbour", "n.distance"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every 20th id of ``embeddings`` among all rows of the table."""
    codes = written_once(binary_codes(read(spark, folder, "embeddings")), "signs")
    return nearest_codes(codes, codes.where(F.col("vec_id") % QUERY_EVERY == 0))
