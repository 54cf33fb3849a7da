"""Distinct persons from daily summaries against exact counts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from kinlink.operators.people import add_days, daily_people, people_between, people_by_period


def test_counts(spark, tmp_path):
    rng = random.Random(4)
    start = datetime(2026, 1, 1, 23, 30, tzinfo=timezone.utc)
    rows = [(f"R{rng.randrange(4000)}", rng.choice(["North", "South", "Süd", None]), start + timedelta(days=rng.choice([0, 1, 2, 29, 30, 31, 75]), minutes=rng.randrange(60)))
            for _ in range(9000)] + [("R1", "Rare", start), ("R2", "Rare", start + timedelta(days=1)), ("unknown", "Rare", start)]
    person = {f"R{k}": f"MP{k // 2}" for k in range(4000)}
    clusters = spark.createDataFrame([*person.items()], "source_record_id string, master_person_id string")
    schema = "source_record_id string, subsidiary string, extracted_at timestamp"
    path = str(tmp_path / "people")
    for part in (rows[:5000], rows[4000:], rows[:10]):  # some deliveries repeat rows
        stored = add_days(daily_people(spark.createDataFrame(part, schema), clusters), path)

    seen = [(t.date(), s, person[r]) for r, s, t in rows if r in person]
    days = {d for d, _, _ in seen}
    want = {}
    for end in days:
        inside = [(s, p) for d, s, p in seen if timedelta(0) <= end - d < timedelta(days=30)]
        want |= {(end, s): len({p for t, p in inside if t == s}) for s, _ in inside if s}
        want[end, None] = len({p for _, p in inside})
    got = {(r["day"], r["subsidiary"]): r["people"] for r in people_by_period(stored).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= (0.05 * n if n >= 20 else 0) for k, n in want.items())
    assert min(want.values()) < 20

    first, last = sorted(days)[1], sorted(days)[4]
    exact = len({p for d, s, p in seen if first <= d <= last and s in ("North", "Rare")})
    assert abs(people_between(stored, str(first), str(last), ["North", "Rare"]).first()["people"] - exact) <= 0.05 * exact
    assert people_between(stored, "2030-01-01", "2030-02-01").first()["people"] == 0
    assert people_by_period(stored.limit(0)).count() == 0
