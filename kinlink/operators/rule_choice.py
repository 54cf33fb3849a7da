"""Choosing blocking rules: most true matches within a budget of pairs to compare.

Every set of one to three identity fields is a possible rule.  How many pairs a rule makes
follows from the sizes of its blocks.  How many true matches rules have in common follows
from the fields in which each true pair agrees, 127 combinations at most, so the choice
itself is made on a small table.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlink.session import cut_lineage

FIELDS = {"first_name": "first_name_std", "last_name": "last_name_std", "date_of_birth": "dob_date", "email": "email_std",
          "phone": "phone_std", "address": "address_std", "postcode": "postcode_std"}
RULES = {"+".join(c): sum(1 << [*FIELDS].index(f) for f in c) for n in (1, 2, 3) for c in combinations(FIELDS, n)}


def _pairs_with_field(records: DataFrame, field: str, others: list[str]) -> DataFrame:
    """(rule, pairs) of every rule of ``field`` alone or with one or two of ``others``.

    The records are dealt out by ``field`` once, and all these rules count their blocks there."""
    rules = [[field, *more] for n in (0, 1, 2) for more in combinations(others, n)]
    value = {f: F.col(FIELDS[f]).cast("string") for f in FIELDS}
    none = F.lit(None).cast("string")
    blocks = F.array(*[F.when(reduce(Column.__and__, [value[f].isNotNull() for f in rule]), F.struct(
        F.lit("+".join(f for f in FIELDS if f in rule)).alias("rule"), *[c.alias(f"v{k}") for k, c in enumerate([*[value[f] for f in rule[1:]], none, none][:2])])) for rule in rules])
    rows = records.filter(value[field].isNotNull())
    if others:  # a field that stands alone may have few values, and is counted before it is dealt out
        rows = rows.repartition(F.col(FIELDS[field]))
    sizes = rows.select(F.col(FIELDS[field]).alias("value"), F.explode(blocks).alias("k")).filter("k is not null").groupBy("value", "k.rule", "k.v0", "k.v1").count()
    return sizes.groupBy("rule").agg(F.expr("sum(count * (count - 1) div 2)").alias("pairs"))


def pairs_of_rules(records: DataFrame) -> dict[str, int]:
    """Pairs of records with equal values, none null, in all fields of each rule."""
    # a rule is counted with the first of its fields in this order, in which values get commoner
    order = ["email", "phone", "address", "postcode", "last_name", "date_of_birth", "first_name"]
    counted = reduce(DataFrame.union, [_pairs_with_field(records, f, order[k + 1:]) for k, f in enumerate(order)])
    return {r["rule"]: int(r["pairs"]) for r in counted.collect()}


def agreements(records: DataFrame, person: str = "person_index") -> dict[int, int]:
    """Number of true pairs by the fields in which they agree, as bits in field order.

    Records of a person that are alike in all fields are counted once and multiplied."""
    columns = [*FIELDS.values()]
    alike = records.filter(F.col(person).isNotNull()).groupBy(F.col(person).alias("person"), *columns).agg(F.count(F.lit(1)).alias("n"))
    alike = alike.withColumn("form", F.to_json(F.struct(*columns)))
    known = sum((F.when(F.col(c).isNotNull(), 1 << k).otherwise(0) for k, c in enumerate(columns)), F.lit(0))
    within = alike.filter("n > 1").select(known.alias("mask"), F.expr("n * (n - 1) div 2").alias("pairs"))
    other = alike.select("person", *[F.col(c).alias(f"{c}_r") for c in columns], F.col("n").alias("n_r"), F.col("form").alias("form_r"))
    equal = sum((F.when(F.col(c) == F.col(f"{c}_r"), 1 << k).otherwise(0) for k, c in enumerate(columns)), F.lit(0))
    between = alike.join(other, "person").filter("form < form_r").select(equal.alias("mask"), F.expr("n * n_r").alias("pairs"))
    return {r["mask"]: r["pairs"] for r in within.union(between).groupBy("mask").agg(F.sum("pairs").alias("pairs")).collect()}


def choose(pairs: dict[str, int], true: dict[int, int], budget: int) -> list[tuple[int, str, int, int, float]]:
    """Rules in the order of choice: position, rule, pairs, new true pairs and recall so far.

    Each step takes the rule that adds most true pairs among those within the rest of the
    budget (then the one with fewer pairs, then the first by name)."""
    left, total, caught, out = dict(true), sum(true.values()), 0, []
    while True:
        offers = [(-sum(n for mask, n in left.items() if mask & bits == bits), pairs.get(rule, 0), rule)
                  for rule, bits in RULES.items() if pairs.get(rule, 0) <= budget]
        new, size, rule = min(offers, default=(0, 0, ""))
        if not new:
            return out
        budget, caught = budget - size, caught - new
        left = {mask: n for mask, n in left.items() if mask & RULES[rule] != RULES[rule]}
        out.append((len(out) + 1, rule, size, -new, caught / total))


def choose_blocking_rules(standardised: DataFrame, persons: DataFrame, pairs_a_record: int = 10) -> DataFrame:
    """The rules worth their pairs: position, rule, pairs, new_true_pairs, recall.

    ``standardised`` has the cleaned fields of each record, ``persons`` its true person_index."""
    records = cut_lineage(standardised.join(persons.select("source_record_id", "person_index"), "source_record_id"))
    chosen = choose(pairs_of_rules(records), agreements(records), pairs_a_record * records.count())
    return records.sparkSession.createDataFrame(chosen, "position int, rule string, pairs bigint, new_true_pairs bigint, recall double")
