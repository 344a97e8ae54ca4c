"""Removal of long byte strings that occur more than once in the corpus.

Prefix-free parsing cuts every text into phrases around triggers: the
TRIGGER_BYTES whose rolling hash is smallest in each string of WINDOW_BYTES.
Equal strings have the same trigger, so they can only be found in phrases with
that trigger. The parse settles most of the text: a trigger that occurs once
repeats nothing, and a phrase that occurs twice repeats whole.

Where one trigger has different phrases, these are brought into suffix order:
Spark sorts them by the text from the trigger on, and again by the text before
it, read backwards. A phrase shares the most text with its neighbours in either
order, and so do the strings around its trigger. Only where the neighbours leave
a string open are the strings of that trigger compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.llm.hashing import SLICE_BYTES, mixed, prefix_hashes, range_hashes, slices, texts_of, window_hashes
from gridmix.llm.tables import bitmap_of, keyed, possible_members, read, written_once

WINDOW_BYTES = 400
TRIGGER_BYTES = 240
#: A string of WINDOW_BYTES has this much text around its trigger.
AROUND = WINDOW_BYTES - TRIGGER_BYTES


def _smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each ``reach`` neighbouring values."""
    rows = np.concatenate([values, np.full(-len(values) % reach, ~np.uint64(0))]).reshape(-1, reach)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - reach + 1
    return np.minimum(from_right[:count], from_left[reach - 1 : len(values)])


def _parsed(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """The phrases of one text: first string, number of strings, bytes of it before the trigger, hashes of trigger and phrase."""
    prefix = prefix_hashes(data)
    hashes = window_hashes(prefix, TRIGGER_BYTES)
    # the place in the lower half lets the first of equal hashes win
    low_half = np.uint64((1 << 32) - 1)
    place = _smallest_in_reach(hashes & ~low_half | np.arange(len(hashes), dtype=np.uint64), AROUND + 1) & low_half
    start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    strings = np.diff(np.append(start, len(place)))
    trigger = place[start].astype(np.int64)
    phrase = range_hashes(prefix, start, start + strings - 1 + WINDOW_BYTES)
    return start, strings, trigger - start, hashes[trigger].view(np.int64), phrase.view(np.int64)


def _phrases(docs: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            parts = [[np.zeros(0, np.int64)] for _ in range(6)]
            for key, low, high in zip(batch.column("row_key").to_pylist(), texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True):
                # a very long text is parsed in blocks; each string lies in one of them
                for first in range(low, high - WINDOW_BYTES + 1, SLICE_BYTES):
                    found = _parsed(texts.data[first : min(first + SLICE_BYTES + WINDOW_BYTES - 1, high)])
                    own = (np.full(len(found[0]), key), found[0] + first - low, *found[1:])
                    for part, values in zip(parts, own, strict=True):
                        part.append(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(p)) for p in parts], ["row_key", "start", "strings", "before", "trigger", "phrase"]
            )

    return docs.mapInArrow(parse, "row_key long, start long, strings long, before long, trigger long, phrase long")


def _with_text(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrases`` with the text after the trigger (``after``) and the text before it read backwards (``back``)."""
    own = F.struct("start", "strings", "before", "trigger", "known")
    wanted = phrases.groupBy("row_key").agg(F.collect_set(own).alias("phrases"))
    texts = possible_members(docs.select("row_key", "text"), "row_key", bitmap_of(phrases, "row_key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            lists = batch.column("phrases")
            found = lists.flatten()
            start, strings, before, trigger, known = (found.field(i).to_numpy(zero_copy_only=False) for i in range(5))
            row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            low = texts.offsets[row] + start
            middle, high, data = low + before, low + strings - 1 + WINDOW_BYTES, texts.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(batch.column("row_key").to_numpy()[row]),
                    pa.array(start + before),
                    pa.array(trigger),
                    pa.array(known, pa.bool_()),
                    pa.array([data[a:b][::-1] for a, b in zip(low.tolist(), middle.tolist(), strict=True)], pa.binary()),
                    pa.array([data[a + TRIGGER_BYTES : b] for a, b in zip(middle.tolist(), high.tolist(), strict=True)], pa.binary()),
                ],
                ["row_key", "place", "trigger", "known", "back", "after"],
            )

    return texts.join(wanted, "row_key").mapInArrow(cut, "row_key long, place long, trigger long, known boolean, back binary, after binary")


def _common(column: pa.Array) -> np.ndarray:
    """How many bytes each value shares with the next one from its start on."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    inside = np.arange(AROUND + 1) < np.diff(offsets)[:, None]
    # beyond its end a value differs from all bytes, and at the last column all values end
    padded = np.full(inside.shape, -1, np.int16)
    padded[inside] = data
    padded[1::2][~inside[1::2]] = -2
    return (padded[1:] != padded[:-1]).argmax(axis=1)


def _shared_with_neighbours(phrases: DataFrame, first: str, second: str) -> DataFrame:
    """What phrases share with those beside them when sorted by trigger, ``first`` and ``second``.

    Each phrase has a row for either neighbour: ``shared``, the bytes of
    ``first`` in common, and from ``low`` to ``high`` the numbers of bytes
    before the trigger of the strings that both contain. A neighbour in another
    task may share everything.
    """
    columns = ["row_key", "place", "shared", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(table: pa.RecordBatch, places: np.ndarray, shared: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
            own = table.select(["row_key", "place"]).take(pa.array(places))
            return pa.RecordBatch.from_arrays([*own.columns, *(pa.array(x.astype(np.int32)) for x in (shared, low, high))], columns)

        def edge(table: pa.RecordBatch) -> pa.RecordBatch:
            return rows(table, np.zeros(1, int), np.array([AROUND]), np.array([1]), np.array([0]))

        last = None
        for batch in batches:
            if not len(batch):
                continue
            if last is None:
                yield edge(batch)
            else:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            last = batch.slice(len(batch) - 1)
            trigger = batch.column("trigger").to_numpy()
            pairs = np.flatnonzero(trigger[1:] == trigger[:-1])
            common = {name: _common(batch.column(name))[pairs] for name in (first, second)}
            found = common[first], AROUND - common["after"], common["back"]
            for side in (pairs, pairs + 1):
                yield rows(batch, side, *found)
        if last is not None:
            yield edge(last)

    order = ["trigger", first, second]
    ordered = phrases.repartitionByRange(*order).sortWithinPartitions(*order).select("row_key", "place", "trigger", "back", "after")
    return ordered.mapInArrow(compare, "row_key long, place long, shared int, low int, high int")


def _one_by_one(phrases: DataFrame) -> DataFrame:
    """``row_key``, ``place`` and ``bytes_before`` the trigger of the strings that occur in several phrases of a trigger.

    Only strings from ``low`` to ``high`` can. One in a ``known`` phrase occurs
    several times.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                back, after = batch.column("back").to_pylist(), batch.column("after").to_pylist()
                low, high = batch.column("low").to_numpy(), batch.column("high").to_numpy()
                ends = np.cumsum([len(b) + len(a) for b, a in zip(back, after, strict=True)])
                data = np.frombuffer(b"".join(b[::-1] + a for b, a in zip(back, after, strict=True)), np.uint8)
                hashes = window_hashes(prefix_hashes(data), AROUND)
                count = high - low + 1
                row = np.repeat(np.arange(len(batch)), count)
                before = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + low[row]
                middle = np.append(0, ends[:-1]) + np.array([len(b) for b in back])
                trigger = batch.column("trigger").to_numpy()[row].view(np.uint64)
                string = mixed(hashes[middle[row] - before] ^ mixed(trigger + before.astype(np.uint64)))
                own = batch.select(["row_key", "place", "known"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(string.view(np.int64)), *own.columns, pa.array(before)], ["string", "row_key", "place", "known", "bytes_before"]
                )

    strings = phrases.mapInArrow(spread, "string long, row_key long, place long, known boolean, bytes_before long")
    strings = written_once(strings, "strings")
    repeated = strings.groupBy("string").agg(F.count("*").alias("n"), F.max("known").alias("known")).where("n > 1 or known").select("string")
    return strings.join(repeated, "string").select("row_key", "place", "bytes_before")


def _repeated_parts(docs: DataFrame, open_phrases: DataFrame) -> DataFrame:
    """``row_key``, ``start`` and ``stop`` of the strings in ``open_phrases`` that others of the same trigger contain too."""
    phrases = written_once(_with_text(docs, open_phrases), "order")
    after = _shared_with_neighbours(phrases, "after", "back").withColumns({"shared_after": F.col("shared"), "shared_back": F.lit(0)})
    back = _shared_with_neighbours(phrases, "back", "after").withColumns({"shared_after": F.lit(0), "shared_back": F.col("shared")})
    span = F.when(F.col("low") <= F.col("high"), F.struct("low", "high"))
    limits = (
        after.union(back)
        .groupBy("row_key", "place")
        .agg(
            F.array_sort(F.collect_set(span)).alias("spans"),
            (AROUND - F.max("shared_after")).alias("least"),
            F.max("shared_back").alias("most"),
        )
    )
    # the first string that no neighbour settles, going up from the least one that can repeat
    reached = F.aggregate("spans", F.col("least"), lambda at, s: F.when(s.low <= at, F.greatest(at, s.high + 1)).otherwise(at))
    limits = written_once(limits.withColumn("open", reached <= F.col("most")), "limits")
    settled = limits.select("row_key", "place", F.explode("spans").alias("s")).select(
        "row_key", (F.col("place") - F.col("s.high")).alias("start"), (F.col("place") - F.col("s.low") + WINDOW_BYTES).alias("stop")
    )
    bounds = F.greatest(F.col("least"), AROUND - F.length("after")).alias("low"), F.least(F.col("most"), F.length("back")).alias("high")
    limited = phrases.join(limits.drop("spans"), ["row_key", "place"]).select(
        "row_key", "place", "trigger", "back", "after", "known", "open",
        *(F.when(F.col("known"), whole).otherwise(bound).alias(name) for name, bound, whole in (("low", bounds[0], AROUND - F.length("after")), ("high", bounds[1], F.length("back")))),
    )
    undecided = limited.where("open and not known").select("trigger").distinct()
    rest = _one_by_one(limited.join(undecided, "trigger", "left_semi").where("low <= high").drop("open"))
    start = F.col("place") - F.col("bytes_before")
    return settled.union(rest.select("row_key", start.alias("start"), (start + WINDOW_BYTES).alias("stop")))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``row_key`` with the byte ranges (``start``, ``stop``) that lie in a string of WINDOW_BYTES found elsewhere too."""
    phrases = written_once(_phrases(docs), "phrases")
    repeated = written_once(phrases.groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1").select("trigger"), "triggers")
    shared = possible_members(phrases, "trigger", bitmap_of(repeated, "trigger")).join(repeated, "trigger")
    shared = written_once(shared, "shared")
    dictionary = written_once(
        shared.groupBy("trigger", "phrase").agg(F.count("*").alias("n"), F.min(F.struct("row_key", "start", "strings", "before")).alias("sample")),
        "dictionary",
    )
    whole = shared.join(dictionary.where("n > 1").select("trigger", "phrase"), ["trigger", "phrase"], "left_semi").select(
        "row_key", "start", (F.col("start") + F.col("strings") - 1 + WINDOW_BYTES).alias("stop")
    )
    various = dictionary.groupBy("trigger").agg(F.count("*").alias("phrases")).where("phrases > 1").select("trigger")
    open_phrases = written_once(dictionary.join(various, "trigger").select("trigger", "sample.*", (F.col("n") > 1).alias("known")), "open")
    return whole.union(_repeated_parts(docs, open_phrases))


def _merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges that overlap or touch become one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])[: len(starts)])
    return starts[first], reach[np.append(first[1:], len(starts)) - 1] if len(first) else reach


def _digests(rows: DataFrame) -> DataFrame:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans, found = texts_of(batch.column("text")), batch.column("spans"), []
            for i, (low, high) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)):
                own = spans[i].values
                text, kept, at = texts.data[low:high], hashlib.sha256(), 0
                starts, stops = _merged(*(own.field(k).to_numpy() for k in (0, 1))) if own is not None else (np.zeros(0, int),) * 2
                for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
                    kept.update(text[at:start])
                    at = stop
                kept.update(text[at:])
                found.append((len(text), int((stops - starts).sum()), len(starts), kept.hexdigest()))
            columns = zip(*found, strict=True) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "spans").mapInArrow(
        digest, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text when every byte inside a repeated string of WINDOW_BYTES is removed.

    Returns the text's length in bytes, how many are removed in how many runs,
    and the SHA-256 of the rest. A match lies within one text, and one that
    overlaps itself counts. Null texts are empty and keep the hash of no bytes;
    repeated rows repeat each other and come out as often as they went in.
    """
    docs = keyed(docs)
    spans = written_once(repeated_spans(docs), "spans")
    bitmap = bitmap_of(spans, "row_key")
    by_row = spans.groupBy("row_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    touched = possible_members(docs, "row_key", bitmap).join(by_row, "row_key", "left")
    clean = possible_members(docs, "row_key", bitmap, members=False).withColumn("spans", F.lit(None).cast(by_row.schema["spans"].dataType))
    return _digests(touched).union(_digests(clean))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table without its repeated strings."""
    return without_repeats(read(spark, folder, "documents"))
