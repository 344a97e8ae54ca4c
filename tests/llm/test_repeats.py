"""Repeated strings against looking at every place, where many passages overlap. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from gridmix.llm import hashing, repeats

WIDTH = repeats.WINDOW_BYTES


def removed(texts):
    """For each text the number of bytes and runs inside a string of WIDTH bytes that starts anywhere else, and the digest of the rest."""
    seen = {}
    for text in texts:
        for i in range(len(text) - WIDTH + 1):
            seen[text[i : i + WIDTH]] = seen.get(text[i : i + WIDTH], 0) + 1
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - WIDTH + 1):
            if seen[text[i : i + WIDTH]] > 1:
                gone[i : i + WIDTH] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        yield int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if text else 0, hashlib.sha256(kept).hexdigest()


def overlapping_texts(seed):
    """Cuts of a few passages with other text around and some letters changed, and regular texts."""
    pick = random.Random(seed)
    passages = ["".join(pick.choice("ab ") if pick.random() < 0.3 else pick.choice("cdefgh") for _ in range(900)) for _ in range(4)]
    for _ in range(70):
        text = ""
        for _ in range(pick.randint(1, 3)):
            start = pick.randint(0, 500)
            own = list(pick.choice(passages)[start : start + pick.randint(300, 700)])
            for _ in range(pick.randint(0, 2)):
                own[pick.randrange(len(own))] = pick.choice("cxyz")
            text += "".join(pick.choice("cdefgh") for _ in range(pick.randint(0, 60))) + "".join(own)
        yield text
    yield from ("x" * 900, "xy" * 450, "x" * 399, "x" * 400)


@pytest.mark.parametrize("seed", [1, 2])
def test_strings_that_overlap_in_many_ways(spark, monkeypatch, seed):
    texts = list(overlapping_texts(seed))
    # small blocks, so that long texts are cut
    monkeypatch.setattr(repeats, "SLICE_BYTES", 1000)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = repeats.without_repeats(frame).orderBy("doc_id").collect()
    assert [(r.n_removed, r.n_spans, r.kept_sha256) for r in found] == list(removed([t.encode() for t in texts]))


def test_regular_words_have_different_hashes():
    # letters by the parity of set bits, and with every letter exchanged: equal modulo any power of two
    first = "".join("ab"[bin(i).count("1") % 2] for i in range(4096))
    other = first.translate({ord("a"): "b", ord("b"): "a"})
    texts = hashing.texts_of(__import__("pyarrow").array([first, other, first]))
    words, _ = hashing.word_hashes(texts, hashing.WHITESPACE)
    assert words[0] == words[2] != words[1]
