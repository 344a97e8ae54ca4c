"""Choosing documents so that domains, languages and sources meet target weights.

Hierarchical budgeting: the token budget is passed down a tree of domains,
their languages and their sources. A node that holds less than its share gives
the shortage to its siblings by their weights; only what no sibling can take
reaches the level above. Each source then supplies the first tokens of its
documents in seeded random orders, one order for each epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.llm.tables import read, written_once

LEVELS = ("domain", "lang", "source")
#: English counts for as much as the three other languages together; what isn't listed weighs 1.
WEIGHTS = {"lang": {"en": 3.0, "de": 1.0, "es": 1.0, "fr": 1.0}}
MOST_EPOCHS = 4
SEED = 17
BUCKETS = 4096
DOMAINS = 4


def tokens_of(text: Column) -> Column:
    """Words between white space; a null text has none."""
    return F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), F.lit(0))).cast("long")


def _place(key: Column, epoch: Column, seed: int) -> Column:
    """A document's place in the random order of an epoch, as an integer below 2^62."""
    return F.xxhash64(key, epoch, F.lit(seed)).bitwiseAND((1 << 62) - 1)


def _path(depth: int) -> Column:
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in LEVELS[:depth]], F.lit(depth))


def _budgets(leaves: DataFrame, weights: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """The tokens that each leaf has to supply: ``leaf``, ``tokens`` (held), ``budget``."""
    given = None
    for depth, level in enumerate(LEVELS, 1):
        weight = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, w).otherwise(weight)
        nodes = leaves.groupBy(*LEVELS[:depth]).agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens"))
        nodes = nodes.select(_path(depth).alias("node"), _path(depth - 1).alias("parent"), "capacity", "tokens", weight.alias("weight"))
        nodes = nodes.withColumn("share", F.lit(float(budget))) if given is None else nodes.join(given, "parent")
        by_need = Window.partitionBy("parent").orderBy(F.col("capacity") / F.col("weight"), "node")
        family = Window.partitionBy("parent")
        nodes = nodes.withColumns(
            {
                "spent": F.coalesce(F.sum("capacity").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
                "heavier": F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)),
            }
        ).withColumn("short", F.expr("capacity / weight <= (share - spent) / heavier"))
        rest = F.col("share") - F.sum(F.when(F.col("short"), F.col("capacity")).otherwise(0)).over(family)
        open_weight = F.sum(F.when(F.col("short"), 0.0).otherwise(F.col("weight"))).over(family)
        given = nodes.select(
            F.col("node").alias("parent"),
            "tokens",
            F.when(F.col("short"), F.col("capacity")).otherwise(rest * F.col("weight") / open_weight).alias("share"),
        )
        held, given = given, given.select("parent", "share")
    return held.select(F.col("parent").alias("leaf"), "tokens", F.floor(F.col("share") + 1e-6).alias("budget"))


def _cuts(rows: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """For each leaf its number of whole epochs, and the last place that its budget reaches in the epoch after them."""
    whole = F.when(F.col("held") > 0, F.floor(F.col("budget") / F.col("held"))).otherwise(0)
    plan = budgets.withColumnRenamed("tokens", "held").withColumn("epochs", whole).withColumn("rest", F.expr("budget - epochs * held"))
    placed = rows.join(plan, "leaf").withColumn("place", _place(F.col("row_key"), F.col("epochs"), seed))
    placed = placed.withColumn("bucket", F.shiftright("place", 50).cast("int"))
    # sums by bucket find the one bucket in which the budget ends; only its rows are put in order
    before = Window.partitionBy("leaf").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.groupBy("leaf", "rest", "bucket").agg(F.sum("tokens").alias("in_bucket"))
    buckets = buckets.withColumn("sum_before", F.coalesce(F.sum("in_bucket").over(before), F.lit(0)))
    last = buckets.where("sum_before <= rest and rest < sum_before + in_bucket").select("leaf", "bucket", "sum_before")
    running = Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    ends = (
        placed.join(last, ["leaf", "bucket"])
        .withColumn("sum", F.col("sum_before") + F.sum("tokens").over(running))
        .groupBy("leaf", "bucket")
        .agg(F.max(F.when(F.col("sum") <= F.col("rest"), F.col("place"))).alias("cut"))
        .select("leaf", F.coalesce("cut", F.shiftleft(F.col("bucket").cast("long"), 50) - 1).alias("cut"))
    )
    return plan.select("leaf", F.col("epochs").cast("int").alias("epochs")).join(ends, "leaf", "left")


def mixed(
    docs: DataFrame,
    weights: dict[str, dict[str, float]] = WEIGHTS,
    budget_share: float = 1.0,
    most_epochs: int = MOST_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """The chosen documents with all their columns and ``epoch``, from 0; one row for each time a document is used.

    An own column ``epoch`` is replaced.

    ``docs`` has ``doc_id``, ``text`` and the LEVELS. The budget is
    ``budget_share`` of all tokens; no source is used more than
    ``most_epochs`` times. A null level is a node of its own, documents without
    tokens cost nothing and are used once each, and equal rows are chosen together.
    """
    columns = [c for c in docs.columns if c != "epoch"]
    leaf, key = _path(len(LEVELS)), F.xxhash64("doc_id", "text")
    rows = docs.select(*LEVELS, leaf.alias("leaf"), key.alias("row_key"), tokens_of(F.col("text")).alias("tokens"))
    rows = written_once(rows, "tokens")
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")).withColumn("capacity", F.col("tokens") * most_epochs)
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    budgets = written_once(_budgets(leaves, weights, total * budget_share), "budgets")
    cuts = written_once(_cuts(rows.select("leaf", "row_key", "tokens"), budgets, seed), "cuts")
    cuts = cuts.select(F.col("leaf").alias("cut_leaf"), F.struct("epochs", "cut").alias("chosen_cut"))
    uses = F.col("chosen_cut.epochs") + (_place(key, F.col("chosen_cut.epochs").cast("bigint"), seed) <= F.coalesce("chosen_cut.cut", F.lit(-1))).cast("int")
    uses = F.when(F.coalesce("text", F.lit("")).rlike(r"\S"), uses).otherwise(1)
    # a row for each source: Spark sends this table to all tasks if its files are small enough, else it shuffles
    chosen = docs.join(cuts, leaf == F.col("cut_leaf")).withColumn("epoch_uses", uses).where("epoch_uses > 0")
    return chosen.select(*columns, F.explode(F.sequence(F.lit(0), F.col("epoch_uses") - 1)).alias("epoch"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Adds ``domain``: tables without a catalogue of domains deal their sources to DOMAINS of them by name."""
    return docs.withColumn("domain", F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(DOMAINS)))


def weighted_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture drawn from the whole ``documents`` table, as ids with their place in the tree."""
    docs = with_domain(read(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    return mixed(docs).select("doc_id", *LEVELS, "epoch", tokens_of(F.col("text")).alias("tokens"))
