"""Even shards that keep equal texts together, by balanced label propagation.

Documents with equal texts are neighbours.  A group larger than a shard fills whole
shards, and only what is left of it goes on like any other group.  Each document of
the others starts in a shard drawn from a hash; then, round by round, documents move
to the shard where most of their neighbours are.  Moves into a shard are thinned to
the room it has, but for the last round, which gathers every group.

At last, shards with too many linked documents pass groups on to those with the most
room, where only the groups at a cut are split.  Documents without neighbours fill
what is left, and every shard holds the same number of documents, give or take one.

Neighbours count only by how many of a group each shard holds, so the work grows
with the documents and not with their pairs.  A null text has the size of an empty
one and is its equal.  Repeated rows are separate documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlink.llm.numbering import number_within
from kinlink.session import cut_lineage

#: Rows that one task numbers at a time.
BUCKET_ROWS = 100_000
#: What neighbours in a full shard count for, against 1 in a shard with room.
FULL_WEIGHT = 0.4


def _draw(*parts: Column | str) -> Column:
    """A number from 0 to below 1 that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 30)) / float(1 << 30)


def propagate(state: DataFrame, room: dict[int, float], quota: float, turn: int) -> tuple[DataFrame, dict[int, float]]:
    """One round over (node, group, n, shard): the new state and the room left in each shard.

    ``n`` is the size of the group, and ``room`` has how many more linked documents a shard
    could take."""
    spark = state.sparkSession
    free = spark.createDataFrame([(s, left >= 1) for s, left in room.items()], "shard int, free boolean")
    cells = (state.filter("n > 1").groupBy("group", "shard").agg(F.count(F.lit(1)).alias("here"))
             .join(F.broadcast(free), "shard")
             .withColumn("votes", F.col("here") * F.when(F.col("free"), 1.0).otherwise(FULL_WEIGHT)))
    homes = (cells.groupBy("group").agg(F.max(F.struct("votes", _draw("group", "shard").alias("tie"), "shard", "free")).alias("home"))
             .select(F.col("group").alias("_group"), "home"))
    wish = F.when(F.col("home.free"), F.col("home.shard")).otherwise(F.col("shard"))
    wishes = cut_lineage(state.join(homes, F.col("group") == F.col("_group"), "left")
                         .select("node", "group", "n", "shard", wish.alias("wish")))
    stay, come = dict.fromkeys(room, 0), dict.fromkeys(room, 0)
    for r in wishes.filter("n > 1").groupBy("wish", (F.col("wish") == F.col("shard")).alias("stays")).count().collect():
        (stay if r["stays"] else come)[r["wish"]] = r["count"]
    chance = {s: min(1.0, max(0, quota - stay[s]) / come[s]) if come[s] else 0.0 for s in room}
    odds = spark.createDataFrame([*chance.items()], "_wish int, chance double")
    moved = (wishes.join(F.broadcast(odds), F.col("wish") == F.col("_wish"))
             .withColumn("shard", F.when(_draw("node", F.lit(-turn)) < F.col("chance"), F.col("wish")).otherwise(F.col("shard")))
             .select("node", "group", "n", "shard"))
    return moved, {s: quota - stay[s] - chance[s] * come[s] for s in room}


def moves(loads: dict[int, int], room: dict[int, int], first: dict[int, int]) -> list[tuple[int, int, int, int, int]]:
    """Who goes where so that no shard has more than its room: (shard, first place, places, new shard, first slot).

    Places beyond a shard's room go, in order, to the shard that has most room left.
    ``first`` has the first free slot of each shard and is moved on."""
    rows, left = [], {}
    for s in room:
        n = min(loads.get(s, 0), room[s])
        rows.append((s, 0, n, s, first[s]))
        first[s] += n
        left[s] = room[s] - n
    for s in room:
        at = room[s]
        while at < loads.get(s, 0):
            to = max(left, key=lambda k: left[k])
            n = min(loads[s] - at, left[to])
            rows.append((s, at, n, to, first[to]))
            at, left[to], first[to] = at + n, left[to] - n, first[to] + n
    return rows


def fill_shards(sizes: list[tuple[int, int]], share: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """Whole shards, from the first on, for groups larger than a shard: (group, first place, places, shard)."""
    rows, shard = [], 0
    for group, n in sizes:
        at = 0
        while shard in share and 0 < share[shard] <= n - at:
            rows.append((group, at, share[shard], shard))
            at, shard = at + share[shard], shard + 1
    return rows


def assign(nodes: DataFrame, shards: int = 40, rounds: int = 3) -> DataFrame:
    """``nodes`` with ``shard`` (from 0) and ``slot``, a document's number in its shard.

    ``nodes`` has ``group``, a long; rows with the same value belong together."""
    names = [c for c in nodes.columns if c not in ("shard", "slot")]
    stored = cut_lineage(nodes.select(*names).withColumn("node", F.monotonically_increasing_id()))
    spark, total = stored.sparkSession, stored.count()
    quota, buckets = max(1, total // shards), 1 + total // BUCKET_ROWS
    share = {s: total // shards + (s < total % shards) for s in range(shards)}
    sizes = stored.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").withColumnRenamed("group", "_group")
    state = (stored.join(sizes, F.col("group") == F.col("_group"), "left")
             .select("node", "group", F.coalesce("_n", F.lit(1)).alias("n")))

    # a shard holds less than any of these groups, so they are few
    large = sorted(((r["_group"], r["_n"]) for r in sizes.filter(F.col("_n") > quota).collect()), key=lambda g: (-g[1], g[0]))
    filled = fill_shards(large, share)
    whole = None
    if filled:
        state = cut_lineage(state)
        by_node = F.pmod(F.xxhash64("node"), F.lit(buckets))
        numbered = cut_lineage(number_within(state.filter(F.col("n") > quota), ["group"], by_node, ["node"], "place"))
        table = spark.createDataFrame(filled, "_group long, _from long, _places long, shard int")
        at = F.col("place") - F.col("_from")
        whole = (numbered.join(F.broadcast(table), (F.col("group") == F.col("_group")) & (at >= 0) & (at < F.col("_places")))
                 .select(F.col("node").alias("_node"), "shard", at.alias("slot")))
        taken = dict.fromkeys((g for g, _ in large), 0)
        for group, _, places, _ in filled:
            taken[group] += places
        ends = spark.createDataFrame([(g, taken[g], n - taken[g]) for g, n in large], "_group long, _taken long, _rest long")
        rest = (numbered.join(F.broadcast(ends), F.col("group") == F.col("_group")).filter(F.col("place") >= F.col("_taken"))
                .select("node", "group", F.col("_rest").alias("n")))
        state = state.filter(F.col("n") <= quota).unionByName(rest)

    free = range(len(filled), shards)
    state = state.withColumn("shard", (F.floor(_draw("node") * len(free)) + len(filled)).cast("int"))
    room = dict.fromkeys(free, float(quota))
    for turn in range(1, rounds + 1 if free else 1):
        last = turn == rounds
        state, room = propagate(state, dict.fromkeys(free, math.inf) if last else room, math.inf if last else quota, turn)
    state = cut_lineage(state.withColumn("linked", F.col("n") > 1))

    loads: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for r in state.groupBy("linked", "shard").count().collect():
        loads[r["linked"]][r["shard"]] = r["count"]
    first = dict.fromkeys(free, 0)
    rows = [(True, *m) for m in moves(loads[True], {s: share[s] for s in free}, first)]
    rows += [(False, *m) for m in moves(loads[False], {s: share[s] - first[s] for s in free}, first)]
    # the rows of a group follow each other; those of one that is large for a task go to several buckets in a row
    parts = 1 + quota // BUCKET_ROWS
    by_group = F.pmod(F.xxhash64("group"), F.lit(buckets)) * parts + F.when(
        F.col("n") > BUCKET_ROWS, F.pmod(F.xxhash64("node"), F.lit(parts))).otherwise(0)
    placed = number_within(state, ["linked", "shard"], F.when(F.col("linked"), by_group).otherwise(
        F.pmod(F.xxhash64("node"), F.lit(buckets))), ["group", "node"], "place")
    table = spark.createDataFrame(rows, "_linked boolean, _shard int, _from long, _places long, _to int, _slot long")
    at = F.col("place") - F.col("_from")
    final = (placed.join(F.broadcast(table), (F.col("linked") == F.col("_linked")) & (F.col("shard") == F.col("_shard"))
                         & (at >= 0) & (at < F.col("_places")))
             .select(F.col("node").alias("_node"), F.col("_to").alias("shard"), (F.col("_slot") + at).alias("slot")))
    final = final if whole is None else final.unionByName(whole)
    return stored.join(final, F.col("node") == F.col("_node")).select(*names, "shard", "slot")


def shard_texts(docs: DataFrame, id_column: str = "doc_id", shards: int = 40) -> DataFrame:
    """Each document's id, ``size`` (bytes of its text plus 16), ``text_crc32``, ``shard`` and ``slot``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    nodes = docs.select(F.col(f"`{id_column}`"), (F.octet_length(text) + 16).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"))
    return assign(nodes, shards).drop("group")
