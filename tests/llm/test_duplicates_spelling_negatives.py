"""Exact duplicates over batches, spelling variants and hard negatives, against plain Python."""

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinlink.llm import exact_dedup, fuse_filter, hard_negatives, skew, spelling


@pytest.mark.parametrize("size", [0, 1, 2, 50, 20_000])
def test_filter_passes_its_keys_and_few_others(size):
    rng = np.random.default_rng(size)
    keys, others = rng.integers(0, 2**63, size, np.uint64), rng.integers(0, 2**63, 50_000, np.uint64)
    built = fuse_filter.build(np.repeat(keys, 2))
    assert fuse_filter.contains(built, keys).all()
    assert fuse_filter.contains(built, others).mean() < 0.01


def weak(text):
    """A digest of few values, so that different texts share one."""
    return F.lpad(F.hex(F.length(text) % 3), 16, "0")


@pytest.mark.parametrize("digest, broadcast", [(exact_dedup.sha256, 1000), (exact_dedup.sha256, 0), (weak, 1000)])
def test_equal_texts_of_three_batches(spark, digest, broadcast, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BROADCAST_ROWS", broadcast)
    monkeypatch.setattr(skew, "FEWEST_ROWS", 3)  # so that the common text counts as a large key
    rng = random.Random(1)
    texts = [rng.choice(["same  text", "same text", "same\ttext\n", "", None, "é" * 3000, f"t {rng.randint(0, 30)}"]) for _ in range(120)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, digest string")
    batches, snapshots = [docs.filter(f"doc_id div 40 = {b}") for b in range(3)], []
    for batch in batches:
        snapshots.append(exact_dedup.add_batch(batch, snapshots, digest=digest))
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[re.sub("[\x20\x09-\x0d]+", " ", t or "")].append(k)
    got = {tuple(r)[:4] for batch, own in zip(batches, snapshots) for r in exact_dedup.members(batch, own, snapshots, digest=digest).collect()}
    assert got == {(k, g[0], len(g), k == g[0]) for g in groups.values() for k in g}


def test_empty_batch_and_stored_snapshot(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b"), (2, "a  b"), (3, "c")], "doc_id long, text string")
    exact_dedup.add_batch(docs, []).save(str(tmp_path / "first"))
    first = exact_dedup.Snapshot.load(spark, str(tmp_path / "first"))
    none = exact_dedup.add_batch(docs.limit(0), [first])
    assert exact_dedup.members(docs.limit(0), none, [first, none]).count() == 0
    later = spark.createDataFrame([(0, "a b"), (9, "new")], "doc_id long, text string")
    second = exact_dedup.add_batch(later, [first, none])
    got = {tuple(r)[:4] for r in exact_dedup.members(later, second, [first, none, second]).collect()}
    assert got == {(0, 1, 3, False), (9, 9, 1, True)}  # the earlier batch keeps its row


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[at:] == b[at + 1:])


def near_words(rng: random.Random, number: int) -> dict[str, int]:
    """Made-up words, many of them one or two edits apart."""
    words = {}
    while len(words) < number:
        word = "".join(rng.choice(["an", "tion", "é", "re", "ß", "ment", "o"]) for _ in range(rng.randint(3, 5)))
        for _ in range(rng.randint(1, 5)):
            if len(word) >= 7:
                words[word] = rng.choice([2, 3, 30, 300, 3000, 40_000])
            at = rng.randint(0, len(word))
            word = word[:at] + rng.choice(["", "a", "é", "n"]) + word[at + rng.randint(0, 1):]
    return words


@pytest.mark.parametrize("common", [1 / 100_000, 1 / 100])
def test_spelling_variants(spark, monkeypatch, common):
    monkeypatch.setattr(spelling, "COMMON", common)
    monkeypatch.setattr(skew, "FEWEST_ROWS", 20)
    words = near_words(random.Random(3), 700)
    table = spark.createDataFrame([*words.items(), (None, 5), ("nothing", None)], "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(table.select("word", "n")).collect()}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v.encode())) for w in words if near[w]}
    form = {w: v for w, v in form.items() if words[v] >= 10 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert got == {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert any(root(w) != form[w] for w in form)


def test_spelling_of_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 34")], "doc_id long, text string")
    assert spelling.words_of(docs).count() == 0
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    repeated = spark.createDataFrame([("repeated", 2), ("repeated", 3)], "word string, n long")
    assert [tuple(r) for r in spelling.group_variants(repeated).collect()] == [("repeated", None, "repeated", 5, 0, None)]


def test_words_keep_accents():
    text = "ÀB cD×é Ω x1y"
    assert re.findall(spelling.LETTERS.encode().decode("unicode_escape"), text) == ["ÀB", "cD×é", "x", "y"]


@pytest.mark.parametrize("scale", [1.0, 1e6])  # the second gives scores that a float does not hold exactly
def test_hard_negatives(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(2)
    rows = [(int(k), [float(x) for x in np.round(rng.normal(size=20), 1) * scale], int(rng.integers(0, 4)), "x") for k in range(300)]
    rows += [(k + 300, v, label, "x") for k, v, label, _ in rows[:40]]  # ties
    odd = [(900, None, 1, "x"), (901, [1.0, None], 1, "x"), (902, [math.nan], 1, "x"), (903, [math.inf], 2, "x"), (904, [1.0], None, "x"), (905, [], 2, "x")]
    table = spark.createDataFrame([*rows, *odd, rows[0]], "vec_id long, embedding array<double>, label int, score string")
    got = {tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()}
    vectors = {k: ([math.floor(256 * x) for x in v], label) for k, v, label, _ in rows} | {905: ([0] * 20, 2)}
    want = set()
    for anchor in (k for k in vectors if k % 10 == 0):
        own, label = vectors[anchor]
        score = {k: sum(a * b for a, b in zip(own, v)) for k, (v, _) in vectors.items()}
        order = sorted(vectors, key=lambda k: (-score[k], k))
        for p in [k for k in order if vectors[k][1] == label and k != anchor][:5]:
            fits = [k for k in order if vectors[k][1] != label and 50 * score[p] <= 100 * score[k] <= 95 * score[p]][:3]
            want |= {(anchor, p, n, k, score[p], score[k]) for n, k in enumerate(fits, 1)}
    assert got == want
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
