"""Sorted neighbours, the choice of blocking rules, households and clients, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest

from kinlink.operators import neighbours, relations, rule_choice

SCHEMA = ("source_record_id string, first_name_std string, last_name_std string, dob_date date, email_std string, phone_std string, "
          "address_std string, postcode_std string, person_index long")


@pytest.fixture(scope="module")
def people():
    """Made-up records with few values, so that many fields agree by chance."""
    rng = random.Random(8)
    pick = lambda values: rng.choice([None, *values])
    return [(f"R{k:03}", pick("abé"), pick("xyzé"), pick([date(1980, 1, d) for d in (1, 2, 30)]), pick("mn"), pick("12"), pick(["", "s t"]), pick("PQ"), k // 4 if k % 9 else None)
            for k in range(130)]


@pytest.mark.parametrize("stretch", [7, 10, 10_000])
def test_sorted_neighbours(spark, people, monkeypatch, stretch):
    monkeypatch.setattr(neighbours, "STRETCH", stretch)
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    found = {}
    for k, order in enumerate(neighbours.PASSES, 1):
        at = [columns.index(c) for c in order]
        key = lambda r: [(r[i] is not None, r[i].encode() if isinstance(r[i], str) else r[i] or 0) for i in at] + [r[0]]
        rows = sorted((r for r in people if r[at[0]] is not None), key=key)
        pairs = [(a[0], b[0]) for i, a in enumerate(rows) for b in rows[i + 1:i + 10]]
        assert len(pairs) == 9 * len(rows) - 45
        for a, b in pairs:
            found.setdefault((min(a, b), max(a, b)), k)
    known = set(random.Random(1).sample(sorted(found), 50))
    got = neighbours.sorted_neighbourhood(spark.createDataFrame(people, SCHEMA), spark.createDataFrame([*known], "id_l string, id_r string"))
    assert sorted(map(tuple, got.collect())) == sorted((a, b, k, (a, b) not in known) for (a, b), k in found.items())


def test_rules_are_chosen_as_by_pairs(spark):
    rng, people = random.Random(6), []
    for person in range(40):  # made-up persons whose records lose and change values
        own = [rng.choice(v) for v in ("abcdef", "tuvwxyz", [date(1980, 1, d) for d in range(1, 29)], "klmnop", "123456", ["s", "t"], "PQRSTUV")]
        for k in range(rng.randint(1, 5)):
            people.append((f"R{person:03}{k}", *[rng.choice([v, v, v, None, other]) for v, other in zip(own, people[0][1:8] if people else own)], person))
    names = [*rule_choice.FIELDS]
    agree = {(a[0], b[0]): {f for f, x, y in zip(names, a[1:8], b[1:8]) if x is not None and x == y} for a, b in combinations(people, 2)}
    true = {(a[0], b[0]) for a, b in combinations(people, 2) if a[8] is not None and a[8] == b[8]}
    made = {rule: {p for p, fields in agree.items() if set(rule.split("+")) <= fields} for rule in rule_choice.RULES}
    budget, caught, want = 10 * len(people), set(), []
    while True:
        offers = [(-len(made[r] & true - caught), len(made[r]), r) for r in made if len(made[r]) <= budget]
        new, size, rule = min(offers, default=(0, 0, ""))
        if not new:
            break
        budget, caught = budget - size, caught | made[rule] & true
        want.append((len(want) + 1, rule, size, -new, len(caught) / len(true)))
    table = spark.createDataFrame(people, SCHEMA)
    got = rule_choice.choose_blocking_rules(table.drop("person_index"), table.select("source_record_id", "person_index"))
    assert [tuple(r) for r in got.collect()] == want and len(want) > 1
    assert rule_choice.choose_blocking_rules(table.drop("person_index").limit(0), table).count() == 0


def test_households(spark, people):
    person = {r[0]: f"MP{k // 2}" for k, r in enumerate(people)}
    homes, group = defaultdict(set), {p: p for p in person.values()}
    for r in people:
        if None not in (r[2], r[6], r[7]) and int(r[0][1:]) % 3 == 0:
            homes[r[2], r[6], r[7], int(r[0][1:]) // 40].add(person[r[0]])
    rows = [(*r[:2], f"{r[2]}{int(r[0][1:]) // 40}" if r[2] and int(r[0][1:]) % 3 == 0 else None, *r[3:]) for r in people]
    for _ in group:  # spread the smallest id until nothing moves
        for home in homes.values():
            least = min(group[p] for p in home)
            group |= {p: least for p in home}
    clusters = spark.createDataFrame([*person.items()], "source_record_id string, master_person_id string")
    profiles = spark.createDataFrame([(p, *[0.1 + k] * 6) for k, p in enumerate(sorted(group))], "master_person_id string, " + ", ".join(f"{a} double" for a in relations.AMOUNTS))
    got = {r["household_id"]: r for r in relations.household_wealth(spark.createDataFrame(rows, SCHEMA), clusters, profiles).collect()}
    want = defaultdict(list)
    for p in sorted(group):
        want[group[p]].append(p)
    assert {h: r["members"] for h, r in got.items()} == want and len(want) < len(group)
    wealth = {p: 0.1 + k for k, p in enumerate(sorted(group))}
    assert all(r["people"] == len(want[h]) and r["net_wealth"] == pytest.approx(sum(wealth[p] for p in want[h])) for h, r in got.items())


def test_clients_across_subsidiaries(spark):
    rows = [("1", "North", "PAYROLL", None), ("2", "North", "CURRENT_ACCOUNT", -5.5), ("3", "South", "SAVINGS_ACCOUNT", 10.0), ("4", "South", "MORTGAGE", 7.0),
            ("5", "East", "INVESTMENT", None), ("6", "East", "PAYROLL", None), ("7", "North", "MORTGAGE", 1.0)]
    person = dict(zip("1234567", ["A"] * 5 + ["B"] * 2))
    records = spark.createDataFrame(rows, "source_record_id string, subsidiary string, record_type string, balance double").selectExpr("* except (balance)", "cast(balance as decimal(18,2)) balance")
    clusters = spark.createDataFrame([*person.items()], "source_record_id string, master_person_id string")
    assert {tuple(r)[:8] + (tuple(r[8]),) for r in relations.cross_subsidiary_clients(records, clusters).collect()} == {
        ("A", "North", True, False, -5.5, 0.0, 10.0, 7.0, ("East", "South")), ("A", "South", False, True, 10.0, 7.0, -5.5, 0.0, ("East", "North")),
        ("A", "East", False, True, 0.0, 0.0, 4.5, 7.0, ("North", "South")), ("B", "East", True, False, 0.0, 0.0, 0.0, 1.0, ("North",)),
        ("B", "North", False, True, 0.0, 1.0, 0.0, 0.0, ("East",))}
