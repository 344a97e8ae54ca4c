"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes the documents that the one before kept. What a stage decides
takes effect: toxic documents, near duplicates and documents with benchmark
items go, and the rest is drawn to the target mixture before it is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.llm.decontamination import without_items
from gridmix.llm.jaccard_join import first_of_groups
from gridmix.llm.mixing import mixed, with_domain
from gridmix.llm.tables import read, written_once
from gridmix.llm.token_files import encoded
from gridmix.llm.toxicity import fitted, with_toxicity

#: Of the tokens that are left, the mixture takes this share, each document once.
MIXTURE_SHARE = 0.9


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier scores below one half."""
    score = "toxicity_of_row"
    return with_toxicity(docs, fitted(docs, read(spark, sf_dir, "labels")), score).where(f"{score} < 0.5").drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return first_of_groups(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return without_items(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that domains, languages and sources come near their target weights."""
    read_here = ["doc_id", "text", "lang", "source"]
    # other columns travel in one, so that none is taken for a column of the mixture
    others = F.struct(F.lit(None).alias("none"), *(c for c in docs.columns if c not in read_here)).alias("others")
    chosen = mixed(with_domain(docs.select(*read_here, others)), budget_share=MIXTURE_SHARE, most_epochs=1)
    return chosen.select(*(c if c in read_here else f"others.{c}" for c in docs.columns))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents, and what they hold for each."""
    return encoded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("mixture", mix_sources),
    ("token_files", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each result is written and read again before the next stage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written_once(stage(spark, docs, sf_dir), name)
    return docs
