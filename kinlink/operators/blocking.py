"""Candidate generation by blocking.

Comparing every pair of n records costs n(n-1)/2 comparisons.  Blocking
pairs only records that agree exactly on a rule's key; the union of several
rules catches matches that any single noisy field would miss.  Every rule is
an equi-join on its key (a sort-merge or hash join), never one join on an OR
of keys, which Spark can only run as a nested loop.

Pairs grow faster than records, so no pair is ever shuffled.  A pair that an
earlier rule has made too is left out where it arises, because both records
carry the keys of all rules.  They can carry more columns along, so that
comparing a pair needs no join either.

Skew: a block of k records yields k(k-1)/2 pairs, all on one key.  Keys whose
block exceeds ``SALT_ROWS`` records are split: the right side is spread over
``ceil(k / SALT_ROWS)`` salt buckets by a hash of the record id and the left
side is replicated to every bucket, so each pair is still produced exactly
once while the work of a hot block spreads over many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlink.session import cut_lineage

# Blocks larger than this are split across salt buckets.
SALT_ROWS = 2000
# Buckets of keys, for each rule, in which large blocks are looked for.
KEY_BUCKETS = 1 << 16

# Blocking rules of candidate generation, in rule order (match_key 0..5).
RULES = [
    ("block_name", ["first_name", "last_name"]),
    ("block_email", ["email"]),
    ("block_phone", ["phone"]),
    ("block_dob_postcode", ["date_of_birth", "postcode"]),
    ("block_surname_postcode", ["last_name", "postcode"]),
    ("block_initial_surname_dob", ["first_initial", "last_name", "date_of_birth"]),
]
RULE_KEYS = dict(RULES)
# Keys that are part of the keys of several rules, with the numbers of these rules: records that
# meet there once are paired by all of them.
MEETINGS = [(["first_initial", "last_name"], [0, 5]), (["email"], [1]), (["phone"], [2]), (["postcode"], [3, 4])]
# Columns of the records that these rules read.
RULE_FIELDS = ["first_name", "last_name", "email", "phone", "date_of_birth", "postcode"]

# High-precision rules whose pairs estimate the match prior.
DETERMINISTIC_RULES = [["email"], ["phone", "last_name"], ["date_of_birth", "postcode", "last_name"]]

# Training blocks: session number and key.
TRAINING_SESSIONS = [(1, ["first_name", "last_name"]), (2, ["date_of_birth"]), (3, ["postcode"])]


def key_column(name: str, side: str = "") -> Column:
    """A key part, of one ``side`` of a pair (_l or _r); ``first_initial`` is the first code point of first_name."""
    if name == "first_initial":
        return F.substring(f"first_name{side}", 1, 1)
    return F.col(f"{name}{side}")


def keyed(records: DataFrame, parts: list[str]) -> DataFrame:
    """(source_record_id, k0, k1, ...) for records whose key parts are all non-empty."""
    cols = [key_column(p).alias(f"k{i}") for i, p in enumerate(parts)]
    out = records.select("source_record_id", *cols)
    for i in range(len(parts)):
        c = F.col(f"k{i}")
        out = out.filter(c.isNotNull() & (c != ""))
    return out


def _key_string(width: int) -> Column:
    # key parts joined by a control character that does not occur in names
    return F.concat_ws("\u0001", *[F.col(f"k{i}") for i in range(width)])


def _keys_of(rules: list[list[str]]) -> Column:
    """One struct (_at, _key) for each rule, null where a part of the key is missing."""
    return F.array(*[F.when(reduce(Column.__and__, [key_column(p) != "" for p in parts]),
                            F.struct(F.lit(n).alias("_at"), F.concat_ws("\u0001", *[key_column(p) for p in parts]).alias("_key")))
                     for n, parts in enumerate(rules)])


def heavy_keys(records: DataFrame, rules: list[list[str]]) -> DataFrame:
    """(rule index, key, salt count) of every block above ``SALT_ROWS`` records, for several rules at once.

    Records are counted by a hash of their keys first, which shuffles ``KEY_BUCKETS`` counts a
    rule and task at most.  Only the keys of buckets above ``SALT_ROWS`` are counted one by one."""
    keys = records.select(F.explode(_keys_of(rules)).alias("_of")).filter("_of is not null").select(
        F.col("_of._at").alias("_rule"), "_of._key").withColumn("_bucket", F.pmod(F.xxhash64("_key"), F.lit(KEY_BUCKETS)).cast("int"))
    full = keys.groupBy("_rule", "_bucket").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > SALT_ROWS)
    sizes = keys.join(F.broadcast(full.drop("_n")), ["_rule", "_bucket"], "left_semi").groupBy("_rule", "_key").agg(F.count(F.lit(1)).alias("_n"))
    return sizes.filter(F.col("_n") > SALT_ROWS).select(
        "_rule", "_key", F.ceil(F.col("_n") / F.lit(SALT_ROWS)).cast("int").alias("_s"))


def same_block(parts: list[str]) -> Column:
    """Whether both records of a pair, with columns _l and _r, have equal non-empty keys."""
    equal = [(key_column(p, "_l") == key_column(p, "_r")) & (key_column(p, "_l") != "") for p in parts]
    return F.coalesce(reduce(Column.__and__, equal), F.lit(False))


def in_candidates() -> Column:
    """Whether any blocking rule makes a pair with the ``RULE_FIELDS`` of both records."""
    return reduce(Column.__or__, [same_block(parts) for _, parts in RULES])


def _joined(left: DataFrame, right: DataFrame, parts: list[str], salted: bool = False) -> DataFrame:
    """Pairs of two copies of the rows, whose columns get the endings _l and _r."""
    left, right = (t.select(F.col("source_record_id").alias(f"id{side}"), *[F.col(c).alias(f"{c}{side}") for c in t.columns if c != "source_record_id"])
                   for t, side in ((left, "_l"), (right, "_r")))
    on = [key_column(p, "_l") == key_column(p, "_r") for p in parts] + ([F.col("_salt_l") == F.col("_salt_r")] if salted else [])
    return left.join(right, on).filter(F.col("id_l") < F.col("id_r")).drop("_salt_l", "_salt_r")


def _block_join(rows: DataFrame, parts: list[str], heavy: DataFrame | None) -> DataFrame:
    for p in parts:
        rows = rows.filter(key_column(p).isNotNull() & (key_column(p) != ""))
    if heavy is None:
        return _joined(rows, rows, parts)
    # both sides of the many small blocks are the same rows, which Spark shuffles once
    key = F.concat_ws("\u0001", *[key_column(p) for p in parts])
    small = rows.join(heavy, key == F.col("_key"), "left_anti")
    large = rows.join(heavy, key == F.col("_key")).drop("_key")
    copied = large.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_s") - 1))).drop("_s")
    spread = large.withColumn("_salt", F.pmod(F.xxhash64("source_record_id"), F.col("_s")).cast("int")).drop("_s")
    return _joined(small, small, parts).unionByName(_joined(copied, spread, parts, salted=True))


def block_pairs_many(records: DataFrame, rules: list[list[str]], once: bool = False, carry: bool = False) -> list[DataFrame]:
    """Pairs (id_l < id_r) of several rules; hot blocks of all rules are found in one pass.

    With ``once``, a rule leaves out the pairs of the rules before it.  With ``carry``, every
    other column c of ``records`` comes along as c_l and c_r.

    The heavy-key table holds at most n / SALT_ROWS keys per rule; it is
    materialised once and broadcast per rule when its size allows.
    """
    heavy = cut_lineage(heavy_keys(records, rules))
    counts = {r["_rule"]: r["count"] for r in heavy.groupBy("_rule").count().collect()}
    out = []
    for idx, keys in enumerate(rules):
        n_heavy = counts.get(idx, 0)
        rule_heavy = None
        if n_heavy:
            rule_heavy = heavy.filter(F.col("_rule") == idx).select("_key", "_s")
            rule_heavy = F.broadcast(rule_heavy) if n_heavy <= 200_000 else rule_heavy
        pairs = _block_join(records, keys, rule_heavy)
        for earlier in rules[:idx] if once else []:
            pairs = pairs.filter(~same_block(earlier))
        out.append(pairs if carry else pairs.select("id_l", "id_r"))
    return out


# Rows that a task sorts and pairs at most, about.
TASK_ROWS = 500_000


@dataclass
class Unmade:
    """The pairs of several rules before any of them is made: a comparison makes them itself.

    ``rules`` has the keys by rule number, which pairs show as the column ``label``.  With
    ``once``, a rule leaves out the pairs of the rules before it.  ``meetings`` has keys and
    the numbers of the rules whose keys include them."""
    records: DataFrame
    rules: dict[int, list[str]]
    label: str
    once: bool
    meetings: list[tuple[list[str], list[int]]]

    def count(self) -> int:
        """How many pairs any of the rules makes, from the sizes of blocks alone.

        Pairs that several rules make are those of one rule with all their keys together, so they are
        taken off and added again in turn.  Keys are told apart by 96 bits."""
        keys, signs = [], []
        for n in range(1, len(self.rules) + 1):
            for chosen in combinations(self.rules.values(), n):
                keys.append(sorted({p for parts in chosen for p in parts}))
                signs.append(1 if n % 2 else -1)
        found = [F.when(reduce(Column.__and__, [key_column(p) != "" for p in parts]), F.struct(
            F.lit(at).alias("at"), F.xxhash64(*map(key_column, parts)).alias("long"), F.hash(*map(key_column, parts)).alias("short"))) for at, parts in enumerate(keys)]
        blocks = self.records.select(F.explode(F.array(*found)).alias("_of")).filter("_of is not null").groupBy("_of.at", "_of.long", "_of.short").count()
        pairs = F.expr("sum(cast(count * (count - 1) div 2 as decimal(38, 0)))").alias("pairs")
        return int(sum(signs[r["at"]] * r["pairs"] for r in blocks.groupBy("at").agg(pairs).collect()))  # one row a set of rules

    def in_blocks(self, columns: dict[str, Column]) -> DataFrame:
        """``columns`` of every record once for each meeting whose key it has; rows of one ``_block``
        stand together in a partition, in the order of their ids.  ``_rules`` has a bit for each rule
        that pairs them.

        The records of a meeting above ``SALT_ROWS`` go out for each of its rules instead.  A rule's
        block above that size is cut into parts, and every two parts meet in a ``_block`` of
        their own: rows are a pair if each is of the part that the other meets."""
        carried = [c.alias(name) for name, c in columns.items()]
        keys = [parts for parts, _ in self.meetings]
        heavy = cut_lineage(heavy_keys(self.records, keys))
        n_heavy = heavy.count()
        served = F.array(*[F.lit(sum(1 << n for n in numbers)) for _, numbers in self.meetings])
        whole = {"_part": F.lit(0), "_other": F.lit(0)}
        rows = _by_key(self.records, carried, keys)
        if n_heavy:
            large = _if_small(heavy.select("_rule", "_key"), n_heavy)
            rows = rows.join(large, ["_rule", "_key"], "left_anti")
        rows = rows.withColumns({"_rules": F.get(served, F.col("_rule")), **whole})
        if n_heavy:
            rows = rows.unionByName(self._of_large_meetings(carried, large))
        rows = rows.select(*columns, "_rules", "_part", "_other", F.xxhash64("_rules", "_key", F.least("_part", "_other"), F.greatest("_part", "_other")).alias("_block"))
        tasks = max(int(self.records.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), self.records.count() * len(keys) // TASK_ROWS)
        return rows.repartition(tasks, "_block").sortWithinPartitions("_block", "source_record_id")

    def _of_large_meetings(self, carried: list[Column], large: DataFrame) -> DataFrame:
        """The rows of ``large`` meetings, once for each rule and part of its block that they meet."""
        numbers = [(n, at) for at, (_, served) in enumerate(self.meetings) for n in served]
        parts = [self.rules[n] for n, _ in numbers]
        heavy = cut_lineage(heavy_keys(self.records, parts))
        meeting = F.array(*[F.concat_ws("\u0001", *[key_column(p) for p in self.meetings[at][0]]) for _, at in numbers])
        rows = _by_key(self.records, [*carried, meeting.alias("_meetings")], parts)
        rows = rows.withColumns({"_at": F.get(F.array(*[F.lit(at) for _, at in numbers]), F.col("_rule")), "_met": F.get("_meetings", F.col("_rule"))}).drop("_meetings")
        rows = rows.join(large.toDF("_at", "_met"), ["_at", "_met"], "left_semi").join(_if_small(heavy, heavy.count()), ["_rule", "_key"], "left")
        cuts = F.coalesce("_s", F.lit(1))
        return rows.withColumns({
            "_part": F.pmod(F.xxhash64("source_record_id"), cuts).cast("int"), "_other": F.explode(F.sequence(F.lit(0), cuts - 1)),
            "_rules": F.get(F.array(*[F.lit(1 << n) for n, _ in numbers]), F.col("_rule"))}).drop("_at", "_met", "_s")


def _by_key(records: DataFrame, columns: list[Column], rules: list[list[str]]) -> DataFrame:
    """``columns`` of every record once for each rule whose key it has, with the place ``_rule`` of the rule and the ``_key``."""
    rows = records.select(*columns, F.explode(_keys_of(rules)).alias("_of")).filter("_of is not null")
    return rows.withColumns({"_rule": F.col("_of._at"), "_key": F.col("_of._key")}).drop("_of")


def _if_small(keys: DataFrame, n: int) -> DataFrame:
    """A table of large blocks, broadcast if it has few rows."""
    return F.broadcast(keys) if n <= 200_000 else keys


def pairs_with(changed: DataFrame, records: DataFrame) -> DataFrame:
    """Candidate pairs (id_l < id_r) of ``records`` in which at least one is of ``changed``.

    Each rule joins the keys of the changed records to all keys, so the pairs grow with the
    change and not with the table.  A block beyond ``SALT_ROWS`` records is split."""
    rules = [parts for _, parts in RULES]
    heavy = cut_lineage(heavy_keys(records, rules))
    out = None
    for idx, parts in enumerate(rules):
        kcols = [f"k{i}" for i in range(len(parts))]
        salts = heavy.filter(F.col("_rule") == idx).select("_key", "_s")
        few, all_ = (keyed(t, parts).withColumn("_key", _key_string(len(parts))).join(salts, "_key", "left").withColumn("_s", F.coalesce("_s", F.lit(1)))
                     for t in (changed, records))
        left = few.select(F.col("source_record_id").alias("x"), *kcols, F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_salt"))
        right = all_.select(F.col("source_record_id").alias("y"), *kcols, F.pmod(F.xxhash64("source_record_id"), F.col("_s")).cast("int").alias("_salt"))
        met = left.join(right, [*kcols, "_salt"]).filter("x <> y").select(F.least("x", "y").alias("id_l"), F.greatest("x", "y").alias("id_r"))
        out = met if out is None else out.union(met)
    return out.distinct()


def block_pairs(records: DataFrame, parts: list[str]) -> DataFrame:
    """Unordered pairs (id_l < id_r) of distinct records with equal non-empty keys."""
    return block_pairs_many(records, [parts])[0]


def rule_pairs(records: DataFrame, rule: str) -> DataFrame:
    """Pairs of one named blocking rule."""
    return block_pairs(records, RULE_KEYS[rule])


def candidate_pairs(records: DataFrame, carry: bool = False, unmade: bool = False) -> DataFrame | Unmade:
    """Union of all rules, each pair once, tagged with the lowest producing rule.

    With ``carry``, the columns of ``records`` come along as in ``block_pairs_many``.  With
    ``unmade``, ``comparison_vectors`` makes the pairs of a ``comparison_pool``."""
    if unmade:
        return Unmade(records, {i: parts for i, (_, parts) in enumerate(RULES)}, "match_key", once=True, meetings=MEETINGS)
    made = block_pairs_many(records, [parts for _, parts in RULES], once=True, carry=carry)
    return reduce(DataFrame.unionByName, [p.withColumn("match_key", F.lit(i)) for i, p in enumerate(made)])


def deterministic_pairs(records: DataFrame, unmade: bool = False) -> DataFrame | Unmade:
    """Pairs matched by any high-precision deterministic rule, each once.

    With ``unmade``, they can be counted without making them."""
    if unmade:
        return Unmade(records, dict(enumerate(DETERMINISTIC_RULES)), "rule", once=True, meetings=[(parts, [i]) for i, parts in enumerate(DETERMINISTIC_RULES)])
    return reduce(DataFrame.union, block_pairs_many(records, DETERMINISTIC_RULES, once=True))


def training_pairs(records: DataFrame, carry: bool = False, unmade: bool = False) -> DataFrame | Unmade:
    """(session, id_l, id_r): every pair of the three training blocks.

    A session keyed on a field with few distinct values (date of birth) creates
    pairs that grow with the square of the data; ``block_report`` tells how many.
    ``carry`` and ``unmade`` are as in ``candidate_pairs``.
    """
    if unmade:
        return Unmade(records, dict(TRAINING_SESSIONS), "session", once=False, meetings=[(parts, [session]) for session, parts in TRAINING_SESSIONS])
    made = block_pairs_many(records, [parts for _, parts in TRAINING_SESSIONS], carry=carry)
    return reduce(DataFrame.unionByName, [p.select(F.lit(session).alias("session"), "*") for (session, _), p in zip(TRAINING_SESSIONS, made)])


def _key_text(width: int) -> Column:
    return F.concat_ws("|", *[F.col(f"k{i}") for i in range(width)])


def block_report(records: DataFrame) -> DataFrame:
    """Per rule, before pairing: blocks, largest block, pairs created, top key."""
    out = None
    for rule, parts in RULES:
        k = keyed(records, parts)
        sizes = k.groupBy(*[f"k{i}" for i in range(len(parts))]).agg(F.count(F.lit(1)).alias("n"))
        rep = sizes.agg(
            F.count(F.lit(1)).alias("blocks"), F.max("n").alias("largest_block"),
            F.sum(F.col("n") * (F.col("n") - 1) / 2).cast("bigint").alias("pairs"),
            F.min(F.struct((-F.col("n")).alias("a"), _key_text(len(parts)).alias("t"))).getField("t")
            .alias("top_key"))
        rep = rep.select(F.lit(rule).alias("rule"), "blocks",
                         F.coalesce("largest_block", F.lit(0)).cast("bigint").alias("largest_block"),
                         F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), "top_key")
        out = rep if out is None else out.union(rep)
    return out


def blocking_coverage(records: DataFrame) -> DataFrame:
    """Worth of each rule, and of all together: true matches it finds, finds alone and misses.

    ``person_index`` is the truth.  Each pair carries a bit for every rule that produces it,
    so one aggregation leaves a row for each combination of rules (63 at most)."""
    spark = records.sparkSession
    tagged = None
    for i, p in enumerate(block_pairs_many(records, [parts for _, parts in RULES])):
        p = p.withColumn("bit", F.lit(1 << i))
        tagged = p if tagged is None else tagged.union(p)
    truth = records.select("source_record_id", "person_index")
    pairs = (tagged.groupBy("id_l", "id_r").agg(F.bit_or("bit").alias("bits"))
             .join(truth.toDF("id_l", "person_l"), "id_l").join(truth.toDF("id_r", "person_r"), "id_r"))
    found = pairs.groupBy("bits").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("person_l") == F.col("person_r")).alias("true"))
    rules = spark.createDataFrame([*((name, 1 << i) for i, (name, _) in enumerate(RULES)), ("all", (1 << len(RULES)) - 1)], "rule string, mask int")
    alone = F.bit_count("bits") == 1
    totals = rules.join(F.broadcast(found), F.col("bits").bitwiseAND(F.col("mask")) != 0, "left").groupBy("rule").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in
          (("pairs", F.col("n")), ("true_pairs", F.col("true")), ("only_here", F.when(alone, F.col("true"))))])
    persons = truth.filter("person_index is not null").groupBy("person_index").agg(F.count(F.lit(1)).alias("k"))
    known = persons.agg(F.coalesce(F.expr("sum(k * (k - 1) div 2)"), F.lit(0)).alias("known"))
    return totals.crossJoin(known).select(
        "rule", "pairs", "true_pairs", "only_here", (F.col("known") - F.col("true_pairs")).alias("missed"),
        F.expr("try_divide(true_pairs, known)").alias("recall"), F.expr("try_divide(true_pairs, pairs)").alias("precision"))


SKETCH_BUCKETS = 1 << 16
SKETCH_REPEATS = 3
#: Three standard deviations of a sketch's sum of squares, as a share of it.
SKETCH_ERROR = 3 * (2 / SKETCH_BUCKETS) ** 0.5


def approx_block_pairs(records: DataFrame, heavy_share: float = 0.01) -> DataFrame:
    """Cheap per-rule estimate of pairs and the keys holding >= 1% of records.

    Pairs = (sum of squared block sizes - n) / 2.  The sum of squares is
    estimated with AMS sign sketches: each record's key hashes to one of
    ``SKETCH_BUCKETS`` buckets with a +-1 sign, and the squared bucket sums
    estimate it without grouping by the key itself, so the shuffle is bounded
    by rules x sketches x buckets rows (median of three sketches).  All rules
    share one pass.  Rules with few pairs are counted exactly.  Heavy keys are
    counted exactly among the keys of hash buckets that hold the share.
    """
    spark = records.sparkSession
    keyed_all = None
    for idx, (_, parts) in enumerate(RULES):
        k = keyed(records, parts).select(F.lit(idx).alias("rule"), _key_text(len(parts)).alias("t"))
        keyed_all = k if keyed_all is None else keyed_all.union(k)
    cells = F.array(*[F.struct(F.lit(rep).alias("rep"),
                               F.pmod(F.xxhash64(F.lit(rep), "t"), F.lit(SKETCH_BUCKETS)).alias("b"),
                               F.when(F.pmod(F.xxhash64(F.lit(rep + 101), "t"), F.lit(2)) == 0, 1)
                               .otherwise(-1).alias("s"))
                      for rep in range(SKETCH_REPEATS)])
    sketch = (keyed_all.select("rule", F.explode(cells).alias("c"))
              .groupBy("rule", "c.rep", "c.b").agg(F.sum("c.s").alias("z"))
              .groupBy("rule", "rep").agg(F.sum(F.col("z").cast("double") * F.col("z")).alias("f2")))
    f2 = {}
    for r in sketch.collect():  # rules x sketches rows
        f2.setdefault(r["rule"], []).append(r["f2"])
    # heavy keys: a key with the share has a hash bucket with at least that share
    bucket = F.pmod(F.xxhash64(F.lit(-1), "t"), F.lit(SKETCH_BUCKETS)).alias("b")
    loads = keyed_all.groupBy("rule", bucket).count().collect()  # rules x buckets rows
    totals: dict = {}
    for r in loads:
        totals[r["rule"]] = totals.get(r["rule"], 0) + r["count"]
    full = [(r["rule"], r["b"]) for r in loads if r["count"] >= heavy_share * totals[r["rule"]]]
    # the sketch is off by up to SKETCH_ERROR of the squares; where pairs are few beside the
    # records that is too much, and blocks are counted one by one
    f2 = {idx: sorted(v)[len(v) // 2] for idx, v in f2.items()}
    few = [idx for idx, v in f2.items() if 0.05 * (v - totals[idx]) < SKETCH_ERROR * v]
    heavy: dict = {}
    if full:
        shown = spark.createDataFrame(full, "rule int, _b long")
        exact = (keyed_all.join(F.broadcast(shown), ["rule"]).filter(bucket == F.col("_b")).groupBy("rule", "t").count())
        limits = F.broadcast(spark.createDataFrame([(k, heavy_share * n) for k, n in totals.items()], "rule int, lim double"))
        for r in exact.join(limits, "rule").filter("count >= lim").collect():  # at most 1 / share keys a rule
            heavy.setdefault(r["rule"], []).append(r["t"])
    pairs = {idx: max(0.0, (v - totals[idx]) / 2.0) for idx, v in f2.items()}
    if few:
        blocks = keyed_all.filter(F.col("rule").isin(few)).groupBy("rule", "t").count()
        counted = blocks.groupBy("rule").agg(F.sum(F.col("count") * (F.col("count") - 1) / 2).alias("pairs"))
        pairs |= {r["rule"]: float(r["pairs"]) for r in counted.collect()}
    rows = [(rule, pairs.get(idx, 0.0), sorted(heavy.get(idx, []))) for idx, (rule, _) in enumerate(RULES)]
    return spark.createDataFrame(rows, "rule string, pairs_estimate double, heavy_keys array<string>")


def record_index(records: DataFrame) -> DataFrame:
    """(source_record_id, idx) with idx dense 0..n-1 in id order."""
    from kinlink.operators.ranking import row_index
    return row_index(records.select("source_record_id"), "source_record_id")


def random_index_pairs(spark, n: int, cap: int = 2_000_000, seed: int = 42) -> DataFrame:
    """About ``cap`` distinct index pairs (i, k), 0 <= i < k < n, each pair of
    the n(n-1)/2 equally likely, generated from ranges without any join.

    When n(n-1)/2 <= 2 x cap every pair index is enumerated from a range and
    kept with probability cap / N by a seeded hash (all pairs when N <= cap).
    Otherwise M draws of two independent uniform indices are made, with M
    chosen so that the expected number of distinct pairs is ``cap``.
    """
    total = n * (n - 1) // 2
    if total == 0:
        return spark.createDataFrame([], "i long, k long")
    if total <= 2 * cap:
        i = spark.range(n).select(F.col("id").alias("i"))
        pairs = (i.filter(F.col("i") < n - 1)
                 .select("i", F.explode(F.sequence(F.col("i") + 1, F.lit(n - 1))).alias("k")))
        if total > cap:
            u = (F.pmod(F.xxhash64(F.lit(seed), "i", "k"), F.lit(1 << 30)) / F.lit(float(1 << 30)))
            pairs = pairs.filter(u < F.lit(cap / total))
        return pairs
    draws = int(math.ceil(-total * math.log1p(-cap / total)))
    r = spark.range(draws)
    a = F.pmod(F.xxhash64(F.lit(seed), F.lit(1), "id"), F.lit(n))
    b = F.pmod(F.xxhash64(F.lit(seed), F.lit(2), "id"), F.lit(n))
    return (r.select(a.alias("a"), b.alias("b")).filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("i"), F.greatest("a", "b").alias("k")).distinct())


def random_pair_sample(records: DataFrame, cap: int = 2_000_000, seed: int = 42) -> DataFrame:
    """About ``cap`` distinct unordered record pairs, each pair equally likely.

    Records get a dense index in id order (so i < k means id_l < id_r); index
    pairs come from ``random_index_pairs`` and are mapped back to ids.
    """
    spark = records.sparkSession
    index = record_index(records)
    n = index.count()
    pairs = random_index_pairs(spark, n, cap, seed)
    left = index.select(F.col("idx").alias("i"), F.col("source_record_id").alias("id_l"))
    right = index.select(F.col("idx").alias("k"), F.col("source_record_id").alias("id_r"))
    return pairs.join(left, "i").join(right, "k").select("id_l", "id_r")
