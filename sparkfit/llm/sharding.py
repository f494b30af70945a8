"""Shards of even size that keep linked documents together.

Documents that share a group (here: an equal text) are linked. Every round,
the members of a group look where most of the group is and move there, as
far as the shards' quotas allow. At the end the documents are laid out by
shard and group and the layout is cut at equal counts, so shard sizes differ
by one row at most and no more groups are cut than there are borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.operators.scan import ordered_scan
from sparkfit.session import work_path
from sparkfit.sources.sinks import write_table
from sparkfit.sources.tables import read_table

ROUNDS = 4
# How far a shard may exceed the even share while documents still move.
SLACK = 0.05


def accepted_shares(moves: list[list[int]], sizes: list[int]) -> list[float]:
    """Share of the documents that want to enter each shard for which there is room.

    ``moves[a][b]`` documents want to go from a to b. Room in a shard depends
    on how many leave it, which depends on the room elsewhere; starting from
    everyone moving, the shares fall until no quota is exceeded.
    """
    count = len(sizes)
    quota = (1 + SLACK) * sum(sizes) / count
    shares = [1.0] * count
    for _ in range(100):
        for b in range(count):
            coming = sum(moves[a][b] for a in range(count))
            room = quota - sizes[b] + sum(shares[c] * moves[b][c] for c in range(count))
            shares[b] = min(shares[b], max(0.0, room / coming)) if coming else shares[b]
    return shares


def move_towards_groups(rows: DataFrame, shards: int, step: int, quotas: bool = True) -> DataFrame:
    """One round: (id, group, shard) rows with the shards that members of groups move to."""
    votes = rows.groupBy("group", "shard").agg(F.count("*").alias("votes"))
    favourite = votes.groupBy("group").agg(
        F.max(F.struct("votes", F.xxhash64(F.lit(step), "group", "shard").alias("tie"), "shard"))["shard"].alias("target"),
        F.count("*").alias("places")).where("places > 1").select("group", "target")
    if quotas:
        favourite = within_quotas(votes, favourite, shards, step)
    return rows.join(favourite, "group", "left").select("id", "group", F.coalesce("target", "shard").alias("shard"))


def within_quotas(votes: DataFrame, favourite: DataFrame, shards: int, step: int) -> DataFrame:
    """The groups that may move this round, drawn so that no shard outgrows its quota."""
    flows = votes.join(favourite, "group", "left").groupBy("shard", "target").agg(F.sum("votes").alias("votes")).collect()
    moves, sizes = [[0] * shards for _ in range(shards)], [0] * shards
    for flow in flows:
        sizes[flow["shard"]] += flow["votes"]
        if flow["target"] is not None and flow["target"] != flow["shard"]:
            moves[flow["shard"]][flow["target"]] += flow["votes"]
    shares = F.array(*map(F.lit, accepted_shares(moves, sizes)))
    chance = F.pmod(F.xxhash64(F.lit(step), "group"), F.lit(1 << 30)) / float(1 << 30)
    return favourite.where(chance < F.get(shares, F.col("target")))


def assign_shards(rows: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Shard and gapless slot for each row of (id, group).

    Sizes differ by one row at most. Null groups count as one group, repeated
    rows as rows of their own; an empty table gives no rows.
    """
    spark = rows.sparkSession
    group = F.coalesce(F.col("group"), F.lit(0))
    placed = rows.select("id", group.alias("group"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    for step in range(rounds):
        placed = write_table(move_towards_groups(placed, shards, step, quotas=step < rounds - 1), work_path(spark, "sharding"))
    total = placed.count()
    laid = ordered_scan(placed.withColumn("layout", F.lit(0)), "layout", ["shard", "group", "id"], count="position")
    place = F.col("position") - 1
    laid = laid.select("id", "group", place.alias("place"), F.expr(f"(position - 1) * {shards} div {max(total, 1)}").alias("shard"))
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return laid.select("id", "group", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Put every document into one of ``shards`` shards with equal numbers of rows, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 8).cast("long")
    docs = read_table(spark, folder, "documents").select("doc_id", size.alias("size"), F.crc32(text).alias("crc"),
                                                         F.xxhash64(text).alias("group"))
    facts = F.struct("doc_id", "size", "crc")
    placed = assign_shards(docs.select(facts.alias("id"), "group"), shards)
    return placed.select("id.doc_id", "id.size", F.col("id.crc").alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
