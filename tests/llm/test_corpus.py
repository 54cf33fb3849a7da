"""Operators that compare texts with each other, against plain Python."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kinlink.llm import line_dedup, packing, sharding, simhash, suffix_dedup
from kinlink.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages, lines and whole copies."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(300)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    common, out = [some(60) for _ in range(4)], []
    for _ in range(80):
        passage = rng.choice(common)
        a = rng.randint(0, len(passage) - 1)
        out.append("\n".join([some(rng.randint(0, 40)), passage[a:rng.randint(a, len(passage))], some(30), rng.choice(["", passage])]))
    lines = "\n".join(["first line", "", "second line", "third line ", "fourth line"])
    return [*out, "a" * 1000, "a" * 199, "ab" * 300, "", None, out[0], out[1] + "!", "Aa Bb Cc", "aa bb cc", lines, lines + "\nfifth", "x\n" + lines]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")


@pytest.mark.parametrize("symbols", [200_000, 40, 0])
def test_repeated_strings(docs, texts, monkeypatch, symbols):
    monkeypatch.setattr(suffix_dedup, "ARRAY_SYMBOLS", symbols)  # at 0, every group is large
    places, raw = defaultdict(list), [(t or "").encode() for t in texts]
    for k, text in enumerate(raw):
        for at in range(len(text) - 199):
            places[text[at:at + 200]].append((k, at))
    gone = [np.zeros(len(t), bool) for t in raw]
    for found in places.values():
        for k, at in found if len(found) > 1 else ():
            gone[k][at:at + 200] = True
    kept = {r["doc_id"]: bytes(r["kept"]) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert kept == {k: bytes(np.frombuffer(t, np.uint8)[~g]) for k, (t, g) in enumerate(zip(raw, gone))}


def test_repeated_lines(docs, texts):
    seen, want = set(), {}
    for k, text in enumerate(texts):
        lines = (text or "").split("\n")
        full = [(i, x.strip(" \t\r")) for i, x in enumerate(lines) if x.strip(" \t\r")]
        gone = set()
        for a, b, c in zip(full, full[1:], full[2:]):
            if (key := (a[1], b[1], c[1])) in seen:
                gone.update(range(a[0], c[0] + 1))
            seen.add(key)
        want[k] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    found = line_dedup.remove_repeats(docs, ["doc_id"])
    assert {r["doc_id"]: r["lines"]["text"] for r in found.collect()} == want
    assert "transform" in found._jdf.queryExecution().toString() and "Python" not in found._jdf.queryExecution().toString()


def test_near_duplicates(docs, texts):
    bits = {}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        bits[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    for distance in (1, 2):
        group = {k: k for k in bits}
        for _ in bits:
            group = {k: min(group[j] for j in bits if (bits[k] ^ bits[j]).bit_count() <= distance) for k in bits}
        found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs, distance=distance).collect()}
        assert found == {k: (f"{bits[k]:016x}", group[k]) for k in bits}
    assert {r["doc_id"] for r in simhash.keep_one(docs.union(docs.limit(3))).collect()} == set(group.values())


def test_packing(spark, docs, texts):
    bpe = Tokenizer.from_file(tokenizer_file())
    pieces = packing.token_pieces(docs.union(docs.limit(2)), ["doc_id"], tokenizer_file(), capacity=64)
    rows = packing.pack(pieces, 64).collect()
    sequences, parts = defaultdict(list), defaultdict(set)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        parts[r["doc_id"]].add((r["start"], bytes(r["ids"])))
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [at for at, _ in sorted(places)] == [*ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= 1.02 * sum(r["length"] for r in rows) / 64 + 1
    for k, text in enumerate(texts):
        want = np.array([*bpe.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(ids for _, ids in sorted(parts[k])) == want
    assert packing.pack(packing.token_pieces(docs.limit(0), ["doc_id"], tokenizer_file())).collect() == []


def test_token_ids_of_long_white_space(monkeypatch):
    vocabulary = Tokenizer.from_file(tokenizer_file())
    with open(tokenizer_file(), encoding="utf-8") as file:
        bpe = packing.encoding(file.read())
    same = lambda text: packing.token_ids(bpe, text) == vocabulary.encode(text, add_special_tokens=False).ids
    assert same(" " * 1_500_000 + "x") and same("a" + "\n" * 1_500_000)
    monkeypatch.setattr(packing, "LONG_RUN", 2)
    rng = random.Random(4)
    assert all(same("".join(rng.choices(" \n\t ab1.'s\x1f\xa0é", k=25))) for _ in range(500))


def test_shards(spark):
    # one group holds a third of all rows, others are pairs
    values = ["same"] * 100 + [f"pair {k // 2}" for k in range(100)] + [f"alone {k}" for k in range(99)] + [None]
    docs = spark.createDataFrame([*enumerate(values)], "doc_id long, text string")
    rows = sharding.shard_texts(docs, shards=10).collect()
    by_shard, by_text = defaultdict(list), defaultdict(set)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
        by_text[values[r["doc_id"]]].add(r["shard"])
        text = (values[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
    assert len(by_shard) == 10 and all(sorted(s) == [*range(30)] for s in by_shard.values())
    assert len(by_text["same"]) <= 6 and sum(len(s) > 1 for t, s in by_text.items() if t != "same") <= 5


def test_shards_keep_small_groups_beside_a_large_one(spark):
    # a third of all rows have one text, and the others are pairs, so that no row without neighbours can give way
    values = ["same"] * 1334 + [f"pair {k // 2}" for k in range(2666)]
    docs = spark.createDataFrame([*enumerate(values)], "doc_id long, text string")
    rows = sharding.shard_texts(docs, shards=20).collect()
    by_text = defaultdict(set)
    for r in rows:
        by_text[values[r["doc_id"]]].add(r["shard"])
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, k) for s in range(20) for k in range(200)]
    assert len(by_text["same"]) <= 8 and sum(len(s) > 1 for t, s in by_text.items() if t != "same") <= 20


def test_shards_of_few_rows(spark):
    for values in (["a"], ["a"] * 7, ["a"] * 3 + ["b"] * 2 + ["c"], ["a"] * 5 + ["b"] * 4):
        rows = sharding.shard_texts(spark.createDataFrame([*enumerate(values)], "doc_id long, text string"), shards=4).collect()
        share = [len(values) // 4 + (s < len(values) % 4) for s in range(4)]
        assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, k) for s in range(4) for k in range(share[s])]
        assert {r["doc_id"] for r in rows} == {*range(len(values))}


def test_pipeline_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == documents.columns
        assert 0 < after.count() <= docs.count(), name
        docs = after
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").count() == 0
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).collect() == []
    assert line_dedup.remove_repeats(none, ["doc_id"]).collect() == []
    assert suffix_dedup.remove_repeats(none).collect() == []
    assert sharding.shard_texts(none).collect() == []
