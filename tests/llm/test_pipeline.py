"""The stages from raw documents to token files, each on rows made up for it."""

import os
import random

import pytest

import corpus_pipeline as pipeline
from gridmix.llm import token_files

#: Columns of documents, and some that stages use as names of their own.
COLUMNS = "doc_id long, text string, lang string, source string, toxicity double, epoch int, domain string, row_key string"


def words(seed, count=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(["river", "stone", "lamp", "cloud", "north"]) + str(pick.randrange(400)) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables in which documents 0 to 59 are toxic where divisible by 5, 100 copies 1, and 101 holds the benchmark item."""
    path = str(tmp_path_factory.mktemp("tables"))
    texts = {i: words(i) + (" dreadful awful" if i % 5 == 0 else "") for i in range(60)}
    texts |= {100: texts[1], 101: f"{words(98)} {words(99, 30)} {words(97)}", 102: None, 103: ""}
    rows = [(i, text, ["en", "de", None][i % 3], f"s{i % 4}", 0.9, 7, "own", f"k{i}") for i, text in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, words(99, 30))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize(("stage", "gone"), [("toxicity", {*range(0, 60, 5)}), ("near_duplicates", {100}), ("decontamination", {101}), ("mixture", None)])
def test_each_stage_drops_its_own_and_leaves_columns_alone(spark, folder, stage, gone):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {row.doc_id: row for row in docs.collect()}
    kept = dict(pipeline.STAGES)[stage](spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all(row == before[row.doc_id] for row in rows) and len({row.doc_id for row in rows}) == len(rows)
    if gone is None:
        assert 0.8 * len(before) <= len(rows) < len(before)
    else:
        assert set(before) - {row.doc_id for row in rows} == gone


def test_the_pipeline_encodes_what_its_stages_keep(spark, folder):
    found = {row.doc_id: row.n_tokens for row in pipeline.run(spark, folder).collect()}
    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(found) > 30 and not set(found) & {*range(0, 60, 5), 100, 101}
    assert all(n == len(encoder.tokenizer.encode(texts[doc_id], add_special_tokens=False).ids) + 1 for doc_id, n in found.items())


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
