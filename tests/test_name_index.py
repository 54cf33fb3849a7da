"""Searches by an index of pieces of names against a test of every name."""

from __future__ import annotations

import random
import re

from kinlink.operators.name_index import matching_texts, name_pieces


def test_the_same_texts_as_a_full_scan(spark):
    rng = random.Random(5)
    names = ["".join(rng.choice("aAbBcé '") for _ in range(rng.randrange(12))) for _ in range(300)] + ["100% Sure", "a_b", "back\\slash", "𝒜nna Lee", "", None]
    queries = ["", "%", "_", "a", "AB", "abc", "É", "a_b", "a%b", "%ab%c%", "____________", "zzz", "b\\", "\\", "𝒜n", " ", "'", "ab'c", None]
    queries += [n[2:6] for n in names[:40]]

    def matches(q, text):
        pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in q.lower())
        return re.search(pattern, text.lower(), re.S) is not None

    want = {(q, n) for q in queries for n in names if None not in (q, n) and matches(q, n)}
    texts = spark.createDataFrame([(n,) for n in names * 2], "text string")
    got = matching_texts(name_pieces(texts), texts, spark.createDataFrame([(q,) for q in queries * 2], "q string")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
