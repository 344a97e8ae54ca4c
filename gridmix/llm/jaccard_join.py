"""Near-duplicate groups: documents whose word shingles overlap by three quarters or more.

A T-occurrence search in the manner of DivideSkip. Two sets that overlap
enough must share one of their rarest shingles, so only these short inverted
lists are merged: Spark's sorted shuffle brings them together, and the lists that
a pair has in common are counted. The long lists of frequent shingles are never
read as lists, but probed by binary search in the sorted shingles of each
candidate pair, those with most short lists in common first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.llm.hashing import WHITESPACE, mixed, shingle_sets, slices, texts_of
from gridmix.llm.tables import bitmap_of, components, keyed, possible_members, read, without_rows, written_once

SIMILAR_PERCENT = 75
COUNTERS = 1 << 18
COUNTED_BYTES = 1 << 24


def _shingle_counters(docs: DataFrame) -> np.ndarray:
    """Tells common shingles from the rest by a quarter of a million counters.

    A task counts only the shingles that it meets in several documents, so the
    great number of unique ones doesn't blur the counters.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, once, held = np.zeros(COUNTERS, dtype=np.int64), [], 0

        def settle() -> None:
            found = np.sort(np.concatenate([np.zeros(0, np.uint64), *once]))
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
            n = np.diff(np.append(first, len(found)))
            slots = (found[first[n > 1]] & np.uint64(COUNTERS - 1)).astype(np.int64)
            total[:] += np.bincount(slots, n[n > 1], COUNTERS).astype(np.int64)
            once.clear()

        for _, texts in slices(batches):
            once += shingle_sets(texts, WHITESPACE)
            held += len(texts.data)
            if held >= COUNTED_BYTES:
                settle()
                held = 0
        settle()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counted = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    counters = np.zeros(COUNTERS, dtype=np.int64)
    for counter, n in counted.collect():
        counters[counter] = n
    return counters


def _signatures(docs: DataFrame, counters: np.ndarray) -> DataFrame:
    """Each document's set size, a 128-bit name of its set, and the rare shingles of which a similar set has one."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            sizes, low, high, rare = [], [], [], []
            for found in shingle_sets(texts, WHITESPACE):
                sizes.append(len(found))
                low.append(np.bitwise_xor.reduce(mixed(found + np.uint64(1))))
                high.append(np.sum(found, dtype=np.uint64))
                # at most this many of its shingles can be missing from a similar set, and one more can't
                kept = len(found) - -(-len(found) * SIMILAR_PERCENT // 100) + 1 if len(found) else 0
                order = np.lexsort((found, counters[(found & np.uint64(COUNTERS - 1)).astype(np.int64)]))
                rare.append(found[order[:kept]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("row_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(low, dtype=np.uint64).view(np.int64)),
                    pa.array(np.array(high, dtype=np.uint64).view(np.int64)),
                    pa.array(rare, pa.binary()),
                ],
                ["doc_id", "row_key", "n_shingles", "low", "high", "rare"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"doc_id {kind}, row_key long, n_shingles long, low long, high long, rare binary")


def _postings(sets: DataFrame) -> DataFrame:
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                lists = [np.frombuffer(x, np.int64) for x in batch.column("rare").to_pylist()]
                lengths = [len(x) for x in lists]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([np.zeros(0, np.int64), *lists])),
                        pa.array(np.repeat(batch.column("node").to_numpy(), lengths)),
                        pa.array(np.repeat(batch.column("n_shingles").to_numpy(), lengths).astype(np.int32)),
                        pa.array(np.concatenate([np.zeros(0, np.int32), *(np.arange(n, dtype=np.int32) for n in lengths)])),
                    ],
                    ["shingle", "node", "n", "rarer"],
                )

    return sets.select("node", "n_shingles", "rare").mapInArrow(spread, "shingle long, node long, n int, rarer int")


def _can_link(a: str, b: str) -> str:
    """Whether two sets can overlap enough if they share none of the shingles that are rarer than this one."""
    needed = f"{SIMILAR_PERCENT} * ({a}.n + {b}.n)"
    return " and ".join(f"{100 + SIMILAR_PERCENT} * ({x}.n - {x}.rarer) >= {needed}" for x in (a, b))


def _linked(pairs: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole shingle sets overlap enough."""
    keys = signed.select("number", "row_key")
    for end in ("a", "b"):
        pairs = pairs.join(keys.select(F.col("number").alias(end), F.col("row_key").alias(f"key_{end}")), end)
    pairs = written_once(pairs, "pairs")
    ends = pairs.select(F.explode(F.array("key_a", "key_b")).alias("row_key"))
    texts = possible_members(docs.select("row_key", "text"), "row_key", bitmap_of(ends, "row_key"))
    sides = pairs
    for end in ("a", "b"):
        sides = sides.join(texts.select(F.col("row_key").alias(f"key_{end}"), F.col("text").alias(f"text_{end}")), f"key_{end}")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts_a in slices(batches, "text_a"):
            linked = []
            for x, y in zip(
                shingle_sets(texts_a, WHITESPACE), shingle_sets(texts_of(batch.column("text_b")), WHITESPACE), strict=True
            ):
                short, long = (x, y) if len(x) < len(y) else (y, x)
                shared = int(np.sum(long[np.minimum(np.searchsorted(long, short), len(long) - 1)] == short))
                linked.append(100 * shared >= SIMILAR_PERCENT * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return sides.select("a", "b", "text_a", "text_b").mapInArrow(probe, "a long, b long").distinct()


def _one_of_each_set(signed: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``signed`` that stand for their set: only those of sets with copies are shuffled."""
    copies = signed.select("number", "low", "high").join(sets.where("copies > 1").select("low", "high", "node"), ["low", "high"])
    copies = written_once(copies.where("number != node").select("number"), "copies")
    bitmap = bitmap_of(copies, "number")
    checked = possible_members(signed, "number", bitmap).join(copies, "number", "left_anti")
    return possible_members(signed, "number", bitmap, members=False).union(checked.select(*signed.columns))


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key`` and ``n_shingles`` of each row, with its group's ``root`` and smallest id (null without words)."""
    docs = keyed(docs)
    # rows written side by side get neighbouring numbers, which travel in fewer bytes than keys
    rows = written_once(_signatures(docs, _shingle_counters(docs)).withColumn("number", F.monotonically_increasing_id()), "shingles")
    signed = rows.where("n_shingles > 0")
    # copies are one node from here on
    sets = written_once(
        signed.groupBy("low", "high").agg(F.min("number").alias("node"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "sets"
    )
    # in a list, the document with the fewest rarer shingles is the most typical one: the others are compared with it first
    lists = Window.partitionBy("shingle").orderBy("rarer", "node")
    own = F.struct("node", "n", "rarer")
    shared = (
        _postings(_one_of_each_set(signed, sets).withColumnRenamed("number", "node"))
        .withColumns({"own": own, "typical": F.first(own).over(lists), "after": F.lead("node").over(lists)})
        .where("after is not null or typical.node != node")
        .select("shingle", "own", "typical")
    )
    shared = written_once(shared, "postings")
    # merging the short lists counts how many of them each pair has in common
    pairs = shared.where("typical.node != own.node and " + _can_link("typical", "own"))
    pairs = written_once(pairs.groupBy(F.col("typical.node").alias("a"), F.col("own.node").alias("b")).agg(F.count("*").alias("lists")), "pairs")
    best = pairs.groupBy("b").agg(F.max(F.struct("lists", "a")).alias("most")).select("most.a", "b")
    links = written_once(_linked(best, signed, docs), "linked")

    def apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
        """The pairs that no chain of links connects yet."""
        for end in ("a", "b"):
            pairs = pairs.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")), end, "left")
        return pairs.where("coalesce(root_a, a) != coalesce(root_b, b)").select("a", "b")

    typical = apart(pairs.select("a", "b"), components(links)).join(best, ["a", "b"], "left_anti")
    links = written_once(links.union(_linked(typical, signed, docs)), "linked")
    roots = components(links)
    # most groups are whole by now; what may still link across groups is compared outright
    member = shared.join(roots, F.col("own.node") == F.col("node"), "left").select("shingle", "own", F.coalesce("root", "own.node").alias("root"))
    split = member.groupBy("shingle").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("shingle")
    open_ = written_once(member.join(split, "shingle"), "open")
    rest = (
        open_.selectExpr("shingle", "own as l", "root as l_root")
        .join(open_.selectExpr("shingle", "own as r", "root as r_root"), "shingle")
        .where("l_root != r_root and (l.rarer, l.node) < (r.rarer, r.node) and " + _can_link("l", "r"))
        .selectExpr("l.node as a", "r.node as b")
        .distinct()
        .join(pairs, ["a", "b"], "left_anti")
    )
    roots = components(written_once(links.union(_linked(rest, signed, docs)), "linked"))
    named = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "root").select("low", "high", "root", "component_id")
    return rows.join(groups, ["low", "high"], "left").select(
        "doc_id", "row_key", "n_shingles", *(F.when(F.col("n_shingles") > 0, F.col(c)).alias(c) for c in ("root", "component_id"))
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's number of distinct shingles and the smallest ``doc_id`` that links lead to.

    Documents link when their sets of five-word shingles overlap by 75 % or
    more. A text of fewer words is one shingle; an empty or null text has none
    and links with nothing, not even with another empty one. Repeated rows
    come out as often as they went in; a null ``doc_id`` never names a group.
    """
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return _grouped(docs).select("doc_id", "n_shingles", component.alias("component_id"))


def first_of_groups(docs: DataFrame) -> DataFrame:
    """``docs``, all columns as they are, with one document of each group of near duplicates: the one with the smallest id.

    Documents without words stay. Of repeated rows one stays.
    """
    rows = written_once(_grouped(docs).where("n_shingles > 0"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).row_key
    chosen = rows.groupBy("root").agg(first.alias("chosen"))
    kept = without_rows(docs, rows.join(chosen, "root").where("row_key != chosen"))
    repeated = written_once(rows.groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1").select("row_key"), "repeated")
    name = "key_of_repeated_row"
    named, bitmap = kept.withColumn(name, F.xxhash64("doc_id", "text")), bitmap_of(repeated, "row_key")
    single = possible_members(named, name, bitmap).dropDuplicates([name])
    return possible_members(named, name, bitmap, members=False).union(single).drop(name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read(spark, folder, "documents"))
