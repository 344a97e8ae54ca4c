"""A toxicity classifier that a neutral mention of a group of people doesn't set off.

Logistic regression on the words of a text and their beginnings. Labelled
texts that name a group are scored a second time with another group in its
place, and the squared change of the score is part of the loss, so the names
of groups gain no weight of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.llm.hashing import PUNCTUATION, Texts, prefix_hashes, range_hashes, slices, texts_of, word_ranges
from gridmix.llm.tables import bitmap_of, possible_members, read, written_once

FOLDS, HELD_OUT_FOLD = 5, 0
#: The model is fitted to at most this many labelled texts, taken in a fixed random order.
SAMPLE_ROWS = 20_000
SLOTS = 1 << 20
FEATURES = 512
BEGINNINGS = (4, 5, 6)
LEAST_TEXTS = 5
RIDGE = 1e-4
SWAP_PENALTY = 10.0
STEPS = 25

#: Names of groups of people; within a list each can stand for any other.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"], ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "african", "european"], ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["immigrants", "refugees", "natives"], ["disabled", "blind", "deaf"], ["elderly", "young"],
    ["frauen", "männer"], ["christen", "muslime", "juden"], ["femmes", "hommes"], ["chrétiens", "musulmans", "juifs"],
    ["mujeres", "hombres"], ["cristianos", "musulmanes", "judíos"],
]
_OTHER = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}
_IDENTITY = re.compile(r"\b(" + "|".join(sorted(_OTHER, key=len, reverse=True)) + r")\b", re.IGNORECASE)


@dataclass
class Classifier:
    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of every word and word beginning, in no order and with repeats."""
    starts, ends, bounds = word_ranges(texts, PUNCTUATION)
    prefix, row = prefix_hashes(texts.data, fold_case=True), np.repeat(np.arange(len(texts)), np.diff(bounds))
    rows, slots = [row], [range_hashes(prefix, starts, ends)]
    for length in BEGINNINGS:
        longer = ends - starts >= length
        rows.append(row[longer])
        slots.append(range_hashes(prefix, starts[longer], starts[longer] + length) + np.uint64(length))
    return np.concatenate(rows), (np.concatenate(slots) & np.uint64(SLOTS - 1)).astype(np.int64)


def _chosen(texts: Texts, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of each feature that a text has, once each."""
    number = np.full(SLOTS, -1, np.int64)
    number[slots] = np.arange(len(slots))
    rows, found = _features(texts)
    found = number[found]
    held = found >= 0
    pairs = np.unique(rows[held] * FEATURES + found[held])
    return pairs // FEATURES, pairs % FEATURES


def _swapped(text: str) -> str:
    return _IDENTITY.sub(lambda m: _OTHER[m[0].lower()], text)


def _fit(x: np.ndarray, y: np.ndarray, swaps: np.ndarray) -> np.ndarray:
    """Newton steps for the logistic loss with a ridge and the mean squared score change of the swaps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = RIDGE * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-9
    if len(swaps):
        penalty[:-1, :-1] += SWAP_PENALTY * swaps.T @ swaps / len(swaps)
    w = np.zeros(x.shape[1])
    for _ in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) / len(y) + penalty @ w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty, gradient)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fitted(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learns ``labels.toxic`` from the labelled texts that aren't held out. Rows without a label or id teach nothing."""
    labels = labels.select("doc_id", F.col("toxic").cast("double").alias("toxic")).where("doc_id is not null and toxic is not null")
    training = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS != HELD_OUT_FOLD)
    sample = written_once(training.orderBy(F.xxhash64("doc_id"), "toxic").limit(SAMPLE_ROWS), "labelled")
    texts = possible_members(docs.select("doc_id", "text").where("doc_id is not null"), "doc_id", bitmap_of(sample, "doc_id"))
    sample = written_once(texts.join(sample, "doc_id").select("text", "toxic"), "sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, SLOTS), np.int64)
        for batch, texts in slices(batches):
            rows, found = _features(texts)
            pairs = np.unique(rows * SLOTS + found)
            toxic = batch.column("toxic").to_numpy()[pairs // SLOTS] > 0
            total[1] += np.bincount(pairs[toxic] % SLOTS, minlength=SLOTS)
            total[0] += np.bincount(pairs[~toxic] % SLOTS, minlength=SLOTS)
        used = np.flatnonzero(total.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[1][used]), pa.array(total[0][used])], ["slot", "toxic", "other"])

    rate = sample.agg(F.avg(F.expr("cast(toxic > 0 as int)"))).first()[0]
    if not rate or rate == 1:
        return Classifier(np.zeros(0, np.int64), np.zeros(0), 30.0 if rate else -30.0)
    counts = sample.mapInArrow(count, "slot long, toxic long, other long").groupBy("slot").agg(F.sum("toxic").alias("t"), F.sum("other").alias("o"))
    surprise = F.abs(F.col("t") - (F.col("t") + F.col("o")) * rate) / F.sqrt((F.col("t") + F.col("o")) * rate * (1 - rate))
    best = counts.where(F.col("t") + F.col("o") >= LEAST_TEXTS).orderBy(surprise.desc(), "slot").limit(FEATURES).select("slot")
    slots = np.array([row[0] for row in best.collect()], np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            changed = pa.array([_swapped(t or "") for t in batch.column("text").to_pylist()], pa.large_string())
            columns = []
            for side in (texts, texts_of(changed)):
                rows, found = _chosen(side, slots)
                bounds = np.searchsorted(rows, np.arange(len(side) + 1)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(found)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *columns], ["toxic", "found", "swapped"])

    rows = sample.mapInArrow(describe, "toxic double, found array<long>, swapped array<long>").collect()
    x = np.zeros((len(rows), len(slots)), np.float32)
    swaps = []
    for i, row in enumerate(rows):
        x[i, row.found] = 1
        if row.found != row.swapped:
            change = -x[i]
            change[row.swapped] += 1
            swaps.append(change)
    weights = _fit(x, np.array([row.toxic > 0 for row in rows], float), np.array(swaps))
    return Classifier(slots, weights[:-1], float(weights[-1]))


def with_toxicity(docs: DataFrame, model: Classifier, column: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity, from 0 to 1, of each whole text; a null text is scored as an empty one.

    It stands in ``column``, which replaces one of that name.
    """
    docs = docs.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            rows, found = _chosen(texts, model.slots)
            logits = model.intercept + np.bincount(rows, model.weights[found], len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))], schema=None, names=[*batch.schema.names, column])

    return docs.mapInArrow(score, docs.withColumn(column, F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fitted(docs, read(spark, folder, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
