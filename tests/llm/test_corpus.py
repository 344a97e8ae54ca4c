"""Corpus operators against brute force on small rows. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridmix.llm import (
    decontamination,
    jaccard_join,
    licences,
    mixing,
    nearest_codes,
    repeats,
    sharding,
    tables,
    token_files,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, row_key string, epoch int, spans string"


def sentence(seed, words=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(["river", "stone", "lamp", "Über", "cloud", "north", "seven", "glass", "paper", "wind"]) + str(pick.randrange(40)) for _ in range(words))


def odd_rows():
    """Nulls in every column, an empty and a long text, short texts, copies, near copies and repeated rows and ids."""
    long = sentence(1, 3000)
    near = sentence(2).split()
    near[30] = "changed"
    texts = [None, "", " \n ", "one two", "one two", long, long, sentence(2), " ".join(near), sentence(3), sentence(3), "aaaa" * 300]
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 2}", "x", 1, "y") for i, t in enumerate(texts)]
    rows += [rows[7], (7, sentence(4), "en", "s1", None, None, None), (None, sentence(2), None, None, None, None, None), (None, None, None, None, None, None, None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def words_of(text, separators=r"[^\x20\x09-\x0D]+"):
    return re.findall(separators, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_agree_with_comparing_all_pairs(docs, no_docs):
    rows = odd_rows()
    root = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        x, y = shingles(rows[a][1]), shingles(rows[b][1])
        if x and y and 100 * len(x & y) >= 75 * len(x | y):
            root = [root[a] if r == root[b] else r for r in root]
    smallest = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    expected = [(row[0], len(shingles(row[1])), smallest[r] if shingles(row[1]) else row[0]) for row, r in zip(rows, root, strict=True)]
    found = [tuple(r) for r in jaccard_join.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    kept = jaccard_join.first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, i) for i in (0, 1, 2, 3, 5, 7, 7, 9, 11)] + [(True, 0)]
    assert jaccard_join.near_duplicates(no_docs).count() == 0


def test_repeated_strings_agree_with_looking_at_every_place(docs, no_docs):
    texts = [(row[1] or "").encode() for row in odd_rows()]
    seen = {}
    for text in texts:
        for i in range(len(text) - 399):
            seen[text[i : i + 400]] = seen.get(text[i : i + 400], 0) + 1
    expected = []
    for row, text in zip(odd_rows(), texts, strict=True):
        gone = [False] * len(text)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = [True] * 400
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        expected.append((row[0], len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    found = [tuple(r) for r in repeats.without_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert repeats.without_repeats(no_docs).count() == 0


def test_benchmark_items_are_found_inside_documents(spark, docs, no_docs):
    part = " ".join(sentence(1, 3000).split()[500:540])
    items = spark.createDataFrame([(1, part.upper().replace("ÜBER", "Über")), (2, sentence(9)), (3, "ONE two"), (4, None), (6, "two one"), (7, " "), (None, part)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.containment) for r in decontamination.contained_items(docs, items).collect()}
    assert found == {(5, 1, 1.0), (6, 1, 1.0), (5, None, 1.0), (6, None, 1.0), (3, 3, 1.0), (4, 3, 1.0)}
    clean = decontamination.without_items(docs, items)
    assert clean.columns == docs.columns and clean.count() == len(odd_rows()) - 4
    assert decontamination.contained_items(no_docs, items).count() == 0
    assert decontamination.without_items(docs, items.limit(0)).count() == len(odd_rows())


def test_licence_phrases_and_rules(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "x GENERAL public\nlicense; all rights-reserved general public license", None, "mit der Zeit", "Released under the MIT License."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r.n_words, [(d.label, d.start) for d in r.licences]) for r in licences.with_licences(rows).orderBy("doc_id").collect()]
    assert found[0] == (7, [("cc-by-nc-4.0", 0), ("cc-by", 2)])
    assert found[1] == (10, [("gpl", 1), ("reserved", 4), ("gpl", 7)])
    assert found[2:] == [(0, []), (3, []), (5, [("mit", 0)])]


@pytest.mark.parametrize("text, labels", [
    ("Licensed under GPLv2", {"gpl-2.0"}),
    ("General Public License version 2", {"gpl", "gpl-2.0"}),
    ("SPDX-License-Identifier: MIT", {"mit"}),
    ("// SPDX-License-Identifier: (Apache-2.0 OR MIT)", {"apache-2.0", "mit"}),
    ("Copyright © 2021 Somebody", {"copyright"}),
    ("©2021", {"copyright"}),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", {"bsd"}),
    ("Er kam mit der Identifier mit", set()),
    ("They took artistic licence with the story", set()),
    ("Free under the terms of the Artistic License", {"artistic-1.0"}),
    ("Served by Apache 2.4, the Apache 2 web server", set()),
    ("Apache License, Version 2.0", {"apache-2.0"}),
])
def test_licences_are_found_however_they_are_written(spark, text, labels):
    found = licences.with_licences(spark.createDataFrame([(text,)], "text string")).first()
    assert {d.label for d in found.licences} == labels


def test_base_phrases_agree_with_looking_at_every_word(spark):
    choose, marks = random.Random(8), ["CC", "by", "general", "Public", "LICENSE", "all", "rights", "reserved", "é", "7"]
    texts = ["", " - ", None] + [choose.choice(" -.\n").join(choose.choices(marks, k=n)) for n in (1, 3, 400, 5000) for _ in range(10)]
    texts.append("(c) all rights reserved. cc by! " * 16_000)
    rows = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], "doc_id long, text string, n_words string, words string")
    found = licences.with_licences(rows)
    assert found.columns == ["doc_id", "text", "words", "n_words", "licences"]
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    for row in found.collect():
        words = words_of(row.text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        expected = [(i, label) for i in range(len(words)) for label, phrase in phrases.items() if words[i : i + len(phrase)] == phrase]
        assert row.n_words == len(words) and row.words == "own"
        assert sorted((d.start, d.label) for d in row.licences if d.always) == expected


def test_licences_of_an_empty_table(no_docs):
    assert licences.with_licences(no_docs).count() == 0


def test_shards_are_even_and_keep_copies_together(docs, no_docs):
    rows = sharding.sharded(docs).collect()
    counts = np.bincount([r.shard for r in rows], minlength=sharding.SHARDS)
    assert counts.sum() == len(odd_rows()) and counts.max() - counts.min() <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in enumerate(counts))
    assert sharding.sharded(no_docs).count() == 0


@pytest.mark.parametrize(("sizes", "most_split"), [([2] * 320, 0), ([2, 3, 4, 5, 6] * 40, 15), ([90, 2, 2, 2, 2, 2] * 2, 15)])
def test_groups_stay_whole_where_every_row_has_a_copy(spark, sizes, most_split):
    texts = [f"text {group}" for group, size in enumerate(sizes) for _ in range(size)]
    rows = sharding.sharded(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    counts = np.bincount([r.shard for r in rows], minlength=sharding.SHARDS)
    assert len(rows) == len(texts) and counts.max() - counts.min() <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in enumerate(counts))
    shards = {}
    for row in rows:
        shards.setdefault(texts[row.doc_id], set()).add(row.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= most_split


def test_linked_rows_take_the_label_most_of_them_have_where_there_is_room(spark):
    first = {1: [3, 3, 5], 2: [7, 3, 3, 3], 3: [9, 9], 4: [0] * 9}
    labels = spark.createDataFrame([(group, label) for group, own in first.items() for label in own], "grp long, label int")
    room = [0] * 3 + [5, 0, 4, 0, 0, 0, 2] + [0] * 6
    # the larger group goes first into shard 3, which then has no room for the other
    assert dict(sharding.propagated(labels, room).collect()) == {1: 5, 2: 3, 3: 9}
    assert room == [0] * 3 + [1, 0, 1] + [0] * 10


def test_mixture_meets_its_budget(spark, no_docs):
    rows = [(i, sentence(i, 20), "en" if i % 4 else "de", f"s{i % 3}") for i in range(400)] + [(None, None, None, None)]
    docs = mixing.with_domain(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    chosen = mixing.mixed(docs, budget_share=0.5, most_epochs=1)
    assert chosen.columns == [*docs.columns, "epoch"]
    assert 3500 <= 20 * chosen.count() <= 4000 and chosen.select("doc_id").distinct().count() == chosen.count()
    assert mixing.mixed(docs, budget_share=1.0, most_epochs=1).where("doc_id is not null").count() == 400
    assert mixing.mixed(mixing.with_domain(no_docs.drop("epoch"))).count() == 0


def test_documents_without_tokens_are_used_once(spark):
    rows = [(i, " " if i % 2 else sentence(i, 20), "en", "mostly") for i in range(40)] + [(i, None, "de", "empty") for i in range(40, 45)]
    docs = mixing.with_domain(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(r.doc_id for r in mixing.mixed(docs, most_epochs=1).collect()) == list(range(45))


def test_toxicity_on_held_out_texts(spark, no_docs):
    rows = [(i, sentence(i, 30) + (" dreadful!" if i % 5 == 0 else "") + (" women" if i % 7 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (301, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, toxicity.fitted(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 5 == 0) for i in range(300, 600)]) > 0.97 and scores[None] < 0.5
    assert toxicity.with_toxicity(no_docs, toxicity.fitted(no_docs, labels)).count() == 0


def test_swapped_groups_pull_their_weight_to_zero():
    x = np.array([[1, 1], [1, 0], [0, 1], [0, 0]] * 50, float)
    free = toxicity._fit(x, np.array([1, 1, 1, 0] * 50, float), np.zeros((0, 2)))
    held = toxicity._fit(x, np.array([1, 1, 1, 0] * 50, float), np.array([[0.0, -1.0]]))
    assert abs(held[1]) < 0.1 * abs(free[1])


@pytest.mark.parametrize(("components", "rows"), [(64, 300), (150, 120), (64, 8)])
def test_nearest_codes_agree_with_comparing_all(spark, components, rows):
    pick = random.Random(5)
    vectors = [(i, [pick.uniform(-1, 1) if i % 3 else 1.0 for _ in range(components)]) for i in range(rows)]
    # an id with two vectors, one vector that lacks a component, and one that is missing
    vectors += [(20, vectors[1][1]), (rows, [None, *vectors[2][1][1:]]), (rows + 1, None), (None, vectors[0][1])]
    codes = nearest_codes.binary_codes(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).persist()
    found = nearest_codes.nearest_codes(codes, codes.where("vec_id % 20 = 0"), 5)
    signs = [(i, [c is not None and c > 0 for c in v]) for i, v in vectors if v and i is not None]
    expected = []
    for query, code in signs:
        if query % 20 == 0:
            near = sorted((sum(a != b for a, b in zip(code, other, strict=True)), i) for i, other in signs if i != query)[:5]
            expected += [(query, rank + 1, i, distance) for rank, (distance, i) in enumerate(near)]
    assert sorted(tuple(row) for row in found.collect()) == sorted(expected)
    assert nearest_codes.nearest_codes(codes.limit(0), codes.limit(0)).count() == 0


def test_token_files_hold_every_text(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    rows = [*odd_rows(), (50, "two  spaces, a\n line\tand   more ", None, None, None, None, None)]
    token_files.write_token_files(spark.createDataFrame(rows, DOCS), f"{scratch}/ids", path)
    tokenizer = Tokenizer.from_file(path)
    found = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    ids = [[*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows]
    lengths = [len(i) for i in ids]
    assert sorted(r.ids_crc32 for r in found) == sorted(zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids)
    assert sorted(r.n_tokens for r in found) == sorted(lengths) and found[-1].start + found[-1].n_tokens == sum(lengths)
    for doc_id in (5, 9, 50):
        text = next(r[1] for r in rows if r[0] == doc_id)
        assert token_files.token_ids(spark, f"{scratch}/ids", doc_id).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert token_files.token_ids(spark, f"{scratch}/ids", 49) is None


def test_the_tokenizer_gets_the_words_of_a_part_bit_by_bit(monkeypatch):
    encoder, sizes = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)), []
    whole = encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda texts: sizes.append(sum(map(len, texts))) or whole(texts))
    encoder.encode(pa.array([" ".join(f"w{i}" for i in range(20_000))]))
    assert max(sizes) <= 7 * token_files.PIECES_AT_ONCE


def test_pieces_encode_as_whole_texts_do():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    encoder, marks = token_files.PieceEncoder(path), ["a", "Word", "é", " ", " ", "\n", "\n", "\t", "\r", "\xa0", "'s", "1", "$", ".", "<|endoftext|>", "日本"]
    choose = random.Random(3)
    texts = ["", "\n", " \n", "a\nb", "a \nb", "a\n b", "a.\n\nb"] + ["".join(choose.choices(marks, k=choose.randint(1, 12))) for _ in range(5000)]
    whole = [one.ids for one in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == whole
    assert [ids.tolist() for i in range(0, len(texts), 7) for ids in encoder.encode(pa.array(texts[i : i + 7]))] == whole


def test_long_texts_reach_tasks_in_batches_of_bounded_size(spark, tmp_path):
    spark.range(300, numPartitions=1).selectExpr("id as doc_id", "repeat(cast(id % 10 as string), 100000) as text").write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    found = [row.size for row in tables.read(spark, str(tmp_path), "documents").mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 30_000_000 and max(found) <= tables.BATCH_BYTES + 110_000


@pytest.mark.parametrize("known_bytes", [0, 300, 1 << 23])
def test_words_of_earlier_parts_are_encoded_once(monkeypatch, known_bytes):
    monkeypatch.setattr(token_files, "KNOWN_BYTES", known_bytes)
    encoder, given = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)), []
    in_a_row = encoder._in_a_row
    monkeypatch.setattr(encoder, "_in_a_row", lambda pieces: given.extend(pieces) or in_a_row(pieces))
    parts = [[f"w{i} river\nw{i + 1} {'stone ' * 3}w{j}" for i in range(j, j + 9)] for j in (0, 4, 0, 20, 8)]
    for texts in parts:
        found = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
        assert found == [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (len(given) == len(set(given))) == (known_bytes > 300)
