"""Alignment of tokenizers against comparing all pairs of tokens. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

from tokenizers import Tokenizer

from gridmix.llm import alignment

TEXTS = [None, "", "Hello world", "Hello  world ", "naïve café\nübergroß 12345", "日本語 text", "a \u2581 mark", "<|endoftext|> </s> <0x41>", "\n\n x", " ", "Hello world", "tail\n"]


def tokens(aligner, text):
    """Both tokenizers' ids with the byte range of each, or none where the text isn't given back."""
    sides = []
    for ids, names in ((aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.a_bytes), (aligner.b.encode(text), aligner.b_bytes)):
        at, side = 0, []
        for i in ids:
            side.append((i, at, at := at + len(names[i])))
        sides.append(side)
        if not text or b"".join(names[i] for i in ids) != (" " + text).encode():
            return [], []
    return sides


def groups_of(a, b):
    ends = sorted({x[2] for x in a} & {x[2] for x in b})
    return [([i for i, _, end in a if low < end <= high], [i for i, _, end in b if low < end <= high]) for low, high in zip([0, *ends], ends)]


def expected_rows(aligner, texts):
    sides = [tokens(aligner, text or "") for text in texts]
    links = [[(i, j) for i, _, x in a for j, _, y in b if x == y] for a, b in sides]
    count = Counter(pair for own in links for pair in own)
    best = {j: max(n for (_, k), n in count.items() if k == j) for _, j in count}
    for doc_id, ((a, b), own) in enumerate(zip(sides, links, strict=True)):
        groups = groups_of(a, b)
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        yield doc_id, len(a), len(b), len(groups), len(own), sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own), digest


def test_alignments_agree_with_comparing_all_tokens(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    aligner = alignment.Aligner(f"{folder}/{alignment.BYTE_TOKENIZER}", f"{folder}/{alignment.PIECE_TOKENIZER}")
    choose = random.Random(7)
    marks = ["a", "Word", "é", " ", " ", "\n", "\t", "\r", "\xa0", "'s", "17", "$", ".", "日本", "unbelievable", "🙂"]
    texts = TEXTS + ["".join(choose.choices(marks, k=choose.randint(1, 12))) for _ in range(300)]
    rows = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, groups string, block int")
    found = [tuple(row) for row in alignment.alignments(rows.repartition(3)).orderBy("doc_id").collect()]
    assert found == list(expected_rows(aligner, texts))
    written = {row.doc_id: row.groups for row in alignment.token_groups(rows).collect()}
    assert all(hashlib.sha256(written[row[0]].encode()).hexdigest() == row[-1] or not written[row[0]] for row in found)
    assert alignment.alignments(rows.limit(0)).count() == 0


def test_small_blocks_and_caches_change_nothing():
    folder = os.environ["TOKENIZER_DIR"]
    aligner = alignment.Aligner(f"{folder}/{alignment.BYTE_TOKENIZER}", f"{folder}/{alignment.PIECE_TOKENIZER}")
    first = [(g, a, b, links.tolist()) for g, a, b, links in aligner.align([text or "" for text in TEXTS])]
    aligner._forget()
    again = [(g, a, b, links.tolist()) for text in TEXTS for g, a, b, links in aligner.align([text or ""])]
    assert first == again
