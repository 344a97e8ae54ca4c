"""Token ids of a corpus in binary shard files with keyed access.

The files are a Parquet table whose rows are shards: the raw little-endian ids
of a run of documents in ascending ``doc_id`` order, and a minimal perfect
hash index from each ``doc_id`` to its place, with a stored fingerprint that
rejects ids the shard doesn't hold. Spark commits the files, so they survive
lost executors and lie in whatever store Spark can reach.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.llm.hashing import mixed, slices
from gridmix.llm.tables import read
from gridmix.session import work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SHARD_IDS = 1 << 21
#: Texts are encoded in parts of this size; in larger ones more pieces repeat.
PART_BYTES = 1 << 23
PIECES_AT_ONCE = 1000
#: A task remembers the ids of about half a million words.
KNOWN_BYTES = 1 << 23
#: Characters with Unicode's White_Space property, other than the line end
WHITE_SPACE = r"\t\x0b-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

SHARD_SCHEMA = (
    "part int, number int, first_id long, last_id long, n_ids long, id_bytes int, "
    "ids binary, starts binary, doc_ids binary, level_sizes binary, bits binary, ranks binary, fingerprints binary, places binary"
)


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class PieceEncoder:
    """Token ids of whole texts; each distinct piece between spaces and line ends is encoded once in a call.

    Pieces of earlier calls are remembered too; if they take more than
    KNOWN_BYTES, only those of the last call.

    The tokenizer never joins what stands before a space or line end to it or
    to what follows, so a text's ids are those of its pieces in a row. A piece
    keeps the line end before it. Texts in which a space or line end touches
    other white space are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        # byte-level vocabularies write a space as Ġ and a line end as Ċ
        self.opens[[i for token, i in vocabulary.items() if token[:1] in ("Ġ", "Ċ")]] = True
        self._remember(pa.array([], pa.large_string()), np.zeros(0, self.id_type), np.zeros(0, np.int64))

    def _remember(self, pieces: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known, self.known_ids, self.known_lengths = pieces, ids, lengths

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.id_type) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _in_a_row(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces, end to end, and how many each has."""
        found, lengths = [], []
        for i in range(0, len(pieces), PIECES_AT_ONCE):
            row = pieces[i : i + PIECES_AT_ONCE]
            # the tokenizer's own results take some hundred bytes a token, so only one row has them at a time
            ids = self._whole(["".join(row)])[0]
            first = np.flatnonzero(self.opens[ids])
            if len(first) == len(row):
                lengths.append(np.diff(first, append=len(ids)))
            else:  # the vocabulary doesn't show where pieces start
                alone = self._whole(row)
                ids = np.concatenate(alone)
                lengths.append(np.array([len(x) for x in alone]))
            found.append(ids)
        return np.concatenate([np.zeros(0, self.id_type), *found]), np.concatenate([np.zeros(0, np.int64), *lengths])

    def _of_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where those of each piece start and how many it has; all pieces differ."""
        place = pc.index_in(pieces, value_set=self.known).fill_null(-1).to_numpy().astype(np.int64)
        new = pieces.filter(pa.array(place < 0))
        space = pa.scalar(" ", new.type)
        spaced = pc.if_else(pc.starts_with(new, "\n"), new, pc.binary_join_element_wise(space, new, pa.scalar("", new.type)))
        ids, lengths = self._in_a_row(spaced.to_pylist())
        place[place < 0] = len(self.known) + np.arange(len(new))
        ids, lengths = np.concatenate([self.known_ids, ids]), np.concatenate([self.known_lengths, lengths])
        starts = np.cumsum(lengths) - lengths
        if self.known.nbytes + new.nbytes <= KNOWN_BYTES:
            self._remember(pa.concat_arrays([self.known, new]), ids, lengths)
        elif pieces.nbytes <= KNOWN_BYTES:
            self._remember(pieces, ids[_places(starts[place], lengths[place])], lengths[place])
        return ids, starts[place], lengths[place]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none may be null."""
        if not len(texts):
            return []
        split = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()), "\n", " \n"), " ")
        bounds = split.offsets.to_numpy().astype(np.int64)
        bounds, pieces = bounds - bounds[0], split.flatten()
        # no space stands before the first piece of a text
        openings = pieces.take(pa.array(bounds[:-1]))
        apart = pc.match_substring_regex(openings, f"^$|[{WHITE_SPACE}]$").to_numpy(zero_copy_only=False) & (np.diff(bounds) > 1)
        opening_ids = self._whole(openings.to_pylist())

        coded = pieces.dictionary_encode()
        distinct, numbers = coded.dictionary, coded.indices.to_numpy().copy()
        del split, pieces, coded
        touching = pc.match_substring_regex(distinct, f"^\n?([{WHITE_SPACE}]|$)|[{WHITE_SPACE}]$")
        touching_at = touching.to_numpy(zero_copy_only=False)
        starts, lengths = np.zeros((2, len(distinct)), np.int64)
        ids, starts[~touching_at], lengths[~touching_at] = self._of_pieces(distinct.filter(pc.invert(touching)))
        numbers[bounds[:-1]] = len(distinct) + np.arange(len(texts))
        apart |= np.logical_or.reduceat(np.append(touching_at, np.zeros(len(texts), bool))[numbers], bounds[:-1])

        opening_lengths = np.array([len(x) for x in opening_ids], np.int64)
        starts = np.concatenate([starts, len(ids) + np.cumsum(opening_lengths) - opening_lengths])
        lengths, ids = np.concatenate([lengths, opening_lengths]), np.concatenate([ids, *opening_ids])
        found = []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            own = numbers[low:high]
            found.append(ids[_places(starts[own], lengths[own])])
        for i in np.flatnonzero(apart).tolist():
            found[i] = self._whole([texts[i].as_py()])[0]
        return found


_encoders: dict[str, PieceEncoder] = {}


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys.view(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def build_index(keys: np.ndarray, places: np.ndarray) -> dict[str, bytes]:
    """A minimal perfect hash over distinct int64 keys.

    On each level the keys that have a slot to themselves stay; the others go
    on. A key's number is the count of set bits before its own.
    """
    sizes, levels, rest, numbered_keys = [], [], np.arange(len(keys)), []
    while len(rest):
        size = 64 * (1 + 2 * len(rest) // 64)
        slots = _slots(keys[rest], len(sizes), size)
        alone = np.bincount(slots, minlength=size)[slots] == 1
        bits = np.zeros(size, bool)
        bits[slots[alone]] = True
        numbered_keys.append(rest[alone][np.argsort(slots[alone])])
        sizes.append(size)
        levels.append(bits)
        rest = rest[~alone]
    bits = np.concatenate([np.zeros(0, bool), *levels])
    order = np.concatenate([np.zeros(0, np.int64), *numbered_keys])
    ranks = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(axis=1))]).astype("<u4")
    prints = (mixed(keys[order].view(np.uint64)) >> np.uint64(32)).astype("<u4")
    return {
        "level_sizes": np.array(sizes, "<i8").tobytes(),
        "bits": np.packbits(bits, bitorder="little").tobytes(),
        "ranks": ranks.tobytes(),
        "fingerprints": prints.tobytes(),
        "places": places[order].astype("<u4").tobytes(),
    }


def find(index: dict[str, bytes], keys: np.ndarray) -> np.ndarray:
    """The place of each key, or -1 where the fingerprint says that the index doesn't hold it."""
    bits = np.frombuffer(index["bits"], np.uint8)
    ranks, prints, places = (np.frombuffer(index[c], "<u4") for c in ("ranks", "fingerprints", "places"))
    number, first = np.full(len(keys), -1, np.int64), 0
    for level, size in enumerate(np.frombuffer(index["level_sizes"], "<i8").tolist()):
        slots = first + _slots(keys, level, size)
        hit = (number < 0) & ((bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1)
        word = bits.reshape(-1, 8)[slots[hit] >> 6]
        before = np.unpackbits(word, axis=1, bitorder="little") & (np.arange(64) < (slots[hit] & 63)[:, None])
        number[hit] = ranks[slots[hit] >> 6] + before.sum(axis=1)
        first += size
    held = number >= 0
    held[held] = prints[number[held]] == (mixed(keys[held].view(np.uint64)) >> np.uint64(32)).astype(np.uint32)
    found = np.full(len(keys), -1, np.int64)
    found[held] = places[number[held]]
    return found


def _shard(part: int, number: int, doc_ids: list[int | None], ids: list[np.ndarray], id_type: np.dtype) -> dict:
    known = [i for i in doc_ids if i is not None]
    # null ids come first; of repeated ids the index names the first, the others follow it
    keys, first = np.unique(np.array(known, np.int64), return_index=True)
    return {
        "part": part,
        "number": number,
        "first_id": known[0] if known else None,
        "last_id": known[-1] if known else None,
        "n_ids": sum(map(len, ids)),
        "id_bytes": id_type.itemsize,
        "ids": np.concatenate(ids).tobytes(),
        "starts": np.cumsum([0, *map(len, ids)]).astype("<i8").tobytes(),
        "doc_ids": np.array(known, "<i8").tobytes(),
        **build_index(keys, first + len(doc_ids) - len(known)),
    }


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encodes every text, with ``end_id`` after each, and writes the shards to ``path``, which must not exist.

    A null text has the end id only. Rows with a null ``doc_id`` come first and
    are no keys of the index.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = PieceEncoder(tokenizer)
        encoder, part, number = _encoders[tokenizer], TaskContext.get().partitionId(), 0
        end = np.array([end_id], encoder.id_type)
        doc_ids, ids, held = [], [], 0

        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_shard(part, number, doc_ids, ids, encoder.id_type)], arrow)

        for batch, _ in slices(batches, size=PART_BYTES):
            texts = batch.column("text").fill_null("")
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                doc_ids.append(doc_id)
                ids.append(np.concatenate([found, end]))
                held += len(found) + 1
                if held >= SHARD_IDS:
                    yield shard()
                    doc_ids, ids, held, number = [], [], 0, number + 1
        if doc_ids:
            yield shard()

    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in SHARD_SCHEMA.split(", "))])
    docs = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    docs.mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


def token_ids(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, found through its shard's index; only that shard is read."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    for shard in shards.orderBy("part", "number").toLocalIterator():
        place = int(find(shard.asDict(), np.array([doc_id], np.int64))[0])
        if place >= 0:
            starts = np.frombuffer(shard.starts, "<i8")
            return np.frombuffer(shard.ids, f"<u{shard.id_bytes}")[starts[place] : starts[place + 1]]
    return None


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of the files, from its ids as stored: ``start``, ``n_tokens`` and the CRC-32 of the ids as 32-bit integers."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    order = shards.select("part", "number", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                ids = np.frombuffer(shard["ids"], f"<u{shard['id_bytes']}").astype("<u4")
                starts, known = np.frombuffer(shard["starts"], "<i8"), np.frombuffer(shard["doc_ids"], "<i8")
                nulls = len(starts) - 1 - len(known)
                repeats = np.arange(len(known)) - np.searchsorted(known, known)
                places = np.concatenate([np.arange(nulls), find(shard, known) + repeats])
                low, high = starts[places], starts[places + 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([None] * nulls + known.tolist(), pa.int64()),
                        pa.array(low + shard["shard_start"]),
                        pa.array(high - low),
                        pa.array([zlib.crc32(ids[a:b]) for a, b in zip(low, high, strict=True)], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # the order has one short row for each shard; without the hint the ids would be shuffled to meet it
    return shards.join(F.broadcast(order), ["part", "number"]).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Writes the token files of ``docs`` to a new shared folder and returns what they hold for each document."""
    spark = docs.sparkSession
    path = work_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(spark, path)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of the whole ``documents`` table, read back."""
    return encoded(read(spark, folder, "documents"))
