"""Dealing documents out to shards so that equal texts stay together and shards stay even.

Balanced label propagation: documents with equal texts are linked, and every
document starts with a shard as its label. In each round the documents take the
label that most of those linked to them have, out of the shards with room for
them all; where more ask for a shard than fit, the largest groups go first and
the others ask again in the next round. Linked documents all see the same labels,
so a group moves as one, and it is split only when no shard has room for all of
it. Documents without links then fill the shards up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.llm.tables import numbered, read, written_once

SHARDS = 16


def _label(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SHARDS)).cast("int")


def _admitted(asking: dict[tuple[int, int], int], room: list[int]) -> list[tuple[int, int, int]]:
    """Which groups a shard takes in, of those ``asking`` by shard and size: shard, size and the number of the first one refused.

    The groups are numbered through all shards and sizes. ``room`` shrinks by what is taken.
    """
    firsts, number = {}, 0
    for wish in sorted(asking):
        firsts[wish] = number
        number += asking[wish]
    plan = []
    for shard, members in sorted(asking, reverse=True):
        taken = min(asking[shard, members], room[shard] // members)
        room[shard] -= taken * members
        plan.append((shard, members, firsts[shard, members] + taken))
    return plan


def propagated(labels: DataFrame, room: list[int]) -> DataFrame:
    """The shard (``shard``) that all rows of a group ``grp`` agree on, for each group that fits into one.

    ``labels`` has the first label of every linked row. ``room`` is how many
    rows each shard can take, and shrinks by those placed.
    """
    spark = labels.sparkSession
    votes = labels.groupBy("grp", "label").agg(F.count("*").alias("n"))
    undecided = written_once(
        votes.groupBy("grp").agg(F.sum("n").alias("members"), F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("votes")), "votes"
    )
    settled, refused = [], True
    while refused:
        # a shard that no linked row is in yet has no votes; equal votes are told apart by hash, so that groups spread
        ranked = [
            F.when(
                F.col("members") <= room[shard],
                F.struct(F.coalesce(F.try_element_at("votes", F.lit(shard)), F.lit(0)), F.xxhash64("grp", F.lit(shard)), F.lit(shard).alias("shard")),
            )
            for shard in range(SHARDS)
        ]
        asking = undecided.withColumn("shard", F.greatest(*ranked)["shard"]).where("shard is not null")
        asking = numbered(asking, ["shard", "members", "grp"], "asking")
        counts = {(shard, members): n for shard, members, n in asking.groupBy("shard", "members").count().collect()}
        if not counts:
            break
        before = sum(room)
        plan = spark.createDataFrame(_admitted(counts, room), "shard int, members long, refused long")
        refused = before - sum(room) < sum(members * n for (_, members), n in counts.items())
        judged = asking.join(F.broadcast(plan), ["shard", "members"])
        settled.append(judged.where("place < refused").select("grp", "shard"))
        undecided = judged.where("place >= refused").select("grp", "members", "votes")
    return reduce(DataFrame.union, settled, spark.createDataFrame([], "grp long, shard int"))


def sharded(docs: DataFrame) -> DataFrame:
    """A shard from 0 to 15 for each row, and its ``slot``: gapless from 0 within the shard.

    Law ``rows``: the shards' counts differ by one at most. Rows with equal
    texts are linked; a null text counts as empty. At most 15 groups of linked
    rows are split. Repeated rows get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("grp"))
    rows = written_once(rows, "rows")
    total = rows.count()
    quotas = [total // SHARDS + (s < total % SHARDS) for s in range(SHARDS)]
    linked = rows.groupBy("grp").agg(F.count("*").alias("members")).where("members > 1").select("grp")
    room = list(quotas)
    agreed = propagated(rows.join(linked, "grp").select("grp", _label(F.col("doc_id")).alias("label")), room)
    # rows without a shard come first in this order, and those of one group stand together
    placed = numbered(rows.join(agreed, "grp", "left"), ["shard", "grp", "doc_id"], "numbered")
    runs, row = [], 0
    for shard in range(SHARDS):
        runs.append((row + room[shard], shard, quotas[shard] - room[shard] - row))
        row += room[shard]
    for shard in range(SHARDS):
        runs.append((row + quotas[shard] - room[shard], shard, -row))
        row += quotas[shard] - room[shard]
    plan = F.array(*[F.struct(F.lit(stop).cast("long").alias("stop"), F.lit(s).alias("shard"), F.lit(shift).cast("long").alias("shift")) for stop, s, shift in runs])
    return placed.drop("shard").withColumn("run", F.filter(plan, lambda r: r.stop > F.col("place"))[0]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "run.shard",
        (F.col("place") + F.col("run.shift")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the whole ``documents`` table."""
    return sharded(read(spark, folder, "documents"))
