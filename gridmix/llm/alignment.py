"""Alignment of two tokenizers' tokens over the same text.

Tokens of both sides that overlap belong to one group. Each token points to
the farthest token of the other side that it overlaps; doubling the pointers
(every token takes over its successor's successor) leads all of them to the
last token of their group after a few steps, for any number of texts at once.

Both tokenizers treat the pieces of a text between single spaces and line ends
alike wherever they stand, so each distinct piece is aligned once. How often
two ids are linked in the corpus is counted for large blocks of documents
first: only a block's distinct pairs meet those of other blocks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.llm.hashing import slices
from gridmix.llm.tables import read, written_once

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
CACHED_PIECES = 400_000
CACHED_CHARS = 1 << 24
PIECES_AT_ONCE = 1000
BLOCK_LINKS = 1 << 21
SPACE = "\u2581"


def byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def last_of_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of either side, the last b token of its group; both sides end at the same byte."""
    to_b = len(a_ends) + np.searchsorted(b_ends, a_ends)
    to_a = np.searchsorted(a_ends, b_ends)
    terminal = a_ends[to_a] == b_ends
    successor = np.concatenate([to_b, np.where(terminal, len(a_ends) + np.arange(len(b_ends)), to_a)])
    while True:
        further = successor[successor]
        if np.array_equal(further, successor):
            return successor[: len(a_ends)] - len(a_ends), successor[len(a_ends) :] - len(a_ends)
        successor = further


class _Grown:
    """An array that values are added to."""

    def __init__(self, kind: type, *width: int):
        self.held, self.size = np.zeros((1 << 16, *width), kind), 0

    def add(self, values: np.ndarray) -> None:
        if self.size + len(values) > len(self.held):
            more = np.zeros((self.size + 2 * len(values), *self.held.shape[1:]), self.held.dtype)
            self.held = np.concatenate([self.held, more])
        self.held[self.size : self.size + len(values)] = values
        self.size += len(values)


class Aligner:
    """Groups and links of texts; ``a`` is a byte-level tokenizer, ``b`` one of pieces with a leading space."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_tokenizer), SentencePieceProcessor(model_file=piece_tokenizer)
        self.a.encode_special_tokens = True
        byte_of = byte_level_bytes()
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(byte_of[c] for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)
        ]
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in own]) for own in (self.a_bytes, self.b_bytes))
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self._forget()

    def _forget(self) -> None:
        pending = self.pending = []

        class Codes(dict):
            def __missing__(self, piece: str) -> int:
                self[piece] = code = len(self)
                pending.append(piece)
                return code

        self.codes, self.chars = Codes(), 0
        self.texts: list[str] = []
        # of each piece: numbers of a and b tokens, whether it stands alone among white space, and the last of its links
        self.counts, self.odd, self.ends, self.links = _Grown(np.int64, 2), _Grown(bool), _Grown(np.int64), _Grown(np.int64)

    def aligned(self, text: str, bounds: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray] | None:
        """The groups of ``text``, which starts with a space or line end, as text; token counts, links and link counts.

        The text is laid out of parts that end at the bytes ``bounds``. None if
        a tokenizer changes the text or joins two parts.
        """
        a = np.array(self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids)
        b = np.array(self.b.encode(text[1:]) if text[0] == " " else self.b.encode(text)[1:])
        whole = text.encode()
        if any(b"".join([own[i] for i in ids.tolist()]) != whole for own, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            return None
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        a_group, b_group = last_of_groups(a_ends, b_ends)
        last = np.flatnonzero(b_group == np.arange(len(b)))
        cuts = b_ends[last]
        links_to = np.searchsorted(cuts, bounds, "right")
        if not np.array_equal(cuts[links_to - 1], bounds):
            return None
        last_a = np.searchsorted(a_ends, cuts)
        size = len(self.names) // 3
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        marks = np.zeros(len(order), np.int64)
        marks[last_a], marks[len(a) + last] = size, 2 * size
        names = [self.names[i] for i in (np.concatenate([a, b]) + marks)[order].tolist()]
        a_to, b_to = np.searchsorted(a_ends, bounds, "right"), np.searchsorted(b_ends, bounds, "right")
        groups = ["".join(names[i:j]) for i, j in zip([0, *(a_to + b_to)[:-1].tolist()], (a_to + b_to).tolist(), strict=True)]
        counts = np.stack([np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)], axis=1)
        return groups, counts, a[last_a] << 32 | b[last], np.diff(links_to, prepend=0)

    def _learn(self) -> None:
        """Aligns the pieces met for the first time."""
        inner = [piece[piece[:1] == "\n" :] for piece in self.pending]
        odd = [not piece or piece[0].isspace() or piece[-1].isspace() for piece in inner]
        laid = [piece if piece[:1] == "\n" else " " + piece for piece in self.pending]
        parts = ["" if skip else piece for piece, skip in zip(laid, odd, strict=True)]
        for start in range(0, len(parts), PIECES_AT_ONCE):
            self._keep(parts[start : start + PIECES_AT_ONCE])
        self.odd.add(np.array(odd, bool))
        self.chars += sum(map(len, self.pending))
        self.pending.clear()

    def _keep(self, parts: list[str]) -> None:
        taken = [i for i, part in enumerate(parts) if part]
        found = self.aligned("".join(parts), np.cumsum([len(parts[i].encode()) for i in taken])) if taken else None
        if found is None and len(parts) > 1:
            for part in parts:
                self._keep([part])
            return
        texts, counts, ends = [""] * len(parts), np.zeros((len(parts), 2), np.int64), np.zeros(len(parts), np.int64)
        if found:
            groups, counts[taken], links, ends[taken] = found
            for i, group in zip(taken, groups, strict=True):
                texts[i] = group
        before = self.links.size
        if found:
            self.links.add(links)
        self.texts += texts
        self.counts.add(counts)
        self.ends.add(before + np.cumsum(ends))

    def align(self, texts: list[str]) -> Iterator[tuple[str, int, int, np.ndarray]]:
        """For each text its groups as text (``a1,a2|b1;a3|b2``), its numbers of tokens and its links as ``a << 32 | b``.

        A text that is empty or that a tokenizer changes has no tokens.
        """
        if len(self.codes) > CACHED_PIECES or self.chars > CACHED_CHARS:
            self._forget()
        split = [text.replace("\n", " \n").split(" ") if text else [] for text in texts]
        coded = [np.fromiter(map(self.codes.__getitem__, pieces), np.int64, len(pieces)) for pieces in split]
        if self.pending:
            self._learn()
        for text, codes in zip(texts, coded, strict=True):
            if self.odd.held[codes].any():
                whole = " " + text
                found = self.aligned(whole, np.array([len(whole.encode())]))
                groups, counts, links, _ = found or ([""], np.zeros((1, 2), np.int64), np.zeros(0, np.int64), None)
                yield groups[0][:-1], *counts[0].tolist(), links
                continue
            counts = self.counts.held[codes]
            if not len(codes) or not counts[:, 0].all():
                yield "", 0, 0, np.zeros(0, np.int64)
                continue
            ends = self.ends.held[codes]
            lengths = ends - np.where(codes > 0, self.ends.held[codes - 1], 0)
            total = np.cumsum(lengths)
            places = np.arange(total[-1]) + np.repeat(ends - total, lengths)
            n_a, n_b = counts.sum(axis=0).tolist()
            yield "".join([self.texts[code] for code in codes.tolist()])[:-1], n_a, n_b, self.links.held[places]


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(folder: str | None) -> Aligner:
    folder = folder or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER)
    if paths not in _aligners:
        _aligners[paths] = Aligner(*paths)
    return _aligners[paths]


def token_groups(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``doc_id`` and ``groups``: the ids of both tokenizers that cover the same bytes, as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that a tokenizer doesn't give back
    unchanged, has no groups. ``tokenizers`` is the folder of the tokenizer
    files, by default the one that TOKENIZER_DIR names.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizers)
        for batch, _ in slices(batches):
            groups = [found[0] for found in aligner.align([text or "" for text in batch.column("text").to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(groups, pa.string())], ["doc_id", "groups"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, groups string")


def _planes(codes: np.ndarray) -> bytes:
    """Codes with all their low bytes first and the mostly empty high bytes last, which compresses well."""
    return codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _codes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _blocks(docs: DataFrame, tokenizers: str | None) -> DataFrame:
    """One row for each document, and one for each block of documents with its distinct pairs of ids and their counts.

    A document's ``links`` are places in its block's list of pairs.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ["block", "doc_id", "n_a", "n_b", "groups_sha256", "links", "pairs", "counts"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, id_type = _aligner(tokenizers), TaskContext.get().partitionId() << 32, pa.null()
        ids, found, links, held = [], [], [], 0

        def finished() -> pa.RecordBatch:
            pairs, codes, counts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            codes, bounds = place[codes], np.cumsum([0, *map(len, links)])
            own, rows = [_planes(codes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], len(ids)
            n_a, n_b, digests = zip(*found, strict=True)
            last, nothing = [None], [None] * rows
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([block] * (rows + 1), pa.int64()),
                    pa.concat_arrays([*ids, pa.array(last, id_type)]),
                    pa.array([*n_a, None], pa.int64()),
                    pa.array([*n_b, None], pa.int64()),
                    pa.array([*digests, None], pa.string()),
                    pa.array(own + last, pa.binary()),
                    pa.array([*nothing, pairs[order]], pa.list_(pa.int64())),
                    pa.array([*nothing, counts[order]], pa.list_(pa.int64())),
                ],
                columns,
            )

        for batch, _ in slices(batches):
            id_type = batch.schema.field("doc_id").type
            for start in range(0, len(batch), 1000):
                some = batch.slice(start, 1000)
                for i, (groups, n_a, n_b, own) in enumerate(aligner.align([text or "" for text in some.column("text").to_pylist()])):
                    ids.append(some.column("doc_id").slice(i, 1))
                    found.append((n_a, n_b, hashlib.sha256(groups.encode()).hexdigest() if n_a else ""))
                    links.append(own)
                    held += len(own)
                    if held >= BLOCK_LINKS:
                        yield finished()
                        ids, found, links, held, block = [], [], [], 0, block + 1
        if ids:
            yield finished()

    return docs.select("doc_id", "text").mapInArrow(
        align,
        f"block long, doc_id {kind}, n_a long, n_b long, groups_sha256 string, links binary, pairs array<long>, counts array<long>",
    )


def alignments(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """How well two tokenizers' tokens of each document match, measured by how often ids are linked in the whole corpus.

    Two tokens are linked where they end together, which is once in each group.
    ``n_best`` counts the links whose pair of ids no other partner of the
    second id exceeds; ``count_sum`` adds up the corpus-wide counts of all
    links. Texts without tokens, as in :func:`token_groups`, have zeros and an
    empty digest. Repeated rows count each time.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = written_once(_blocks(docs, tokenizers), "alignment")
    pairs = blocks.where("pairs is not null").select(
        F.col("block").alias("pairs_of"), F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "own")
    ).select("pairs_of", "place", F.col("own.pairs").alias("pair"), F.col("own.counts").alias("n"))
    counts = written_once(pairs.groupBy("pair").agg(F.sum("n").alias("count")), "pairs")
    b_id = F.col("pair").bitwiseAND((1 << 32) - 1).alias("b_id")
    # one row for each id of the second vocabulary
    highest = counts.groupBy(b_id).agg(F.max("count").alias("highest"))
    rated = counts.select("*", b_id).join(F.broadcast(highest), "b_id").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))

    def rate(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        size = len(pairs)
        count, best = np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64)
        place = pairs.column("place").to_numpy()
        count[place], best[place] = pairs.column("count").to_numpy(), pairs.column("best").to_numpy()
        sums = [(len(c), int(best[c].sum()), int(count[c].sum())) for c in map(_codes, rows.column("links").to_pylist())]
        links, n_best, count_sum = (pa.array(x, pa.int64()) for x in (zip(*sums, strict=True) if sums else ([], [], [])))
        return pa.table(
            {
                **{c: rows.column(c) for c in ("doc_id", "n_a", "n_b")},
                "n_groups": links,
                "n_links": links,
                "n_best": n_best,
                "count_sum": count_sum,
                "groups_sha256": rows.column("groups_sha256"),
            }
        )

    own = blocks.where("pairs is null").select("block", "doc_id", "n_a", "n_b", "groups_sha256", "links")
    return (
        own.groupBy("block")
        .cogroup(pairs.join(rated, "pair").select("pairs_of", "place", "count", "best").groupBy("pairs_of"))
        .applyInArrow(
            rate,
            f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
        )
    )


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the two tokenizers over the whole ``documents`` table."""
    return alignments(read(spark, folder, "documents"))
