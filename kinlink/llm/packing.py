"""Best-fit packing of token sequences by minimum bin slack.

Texts become pieces of at most ``capacity`` tokens, and pieces share sequences of
that size.  Only lengths matter for the packing, so the driver plans with the
histogram of lengths, at most ``capacity`` rows for any corpus.  For each sequence
it takes the longest piece left and finds, by subset sums over the lengths that
remain, the combination that leaves the least slack.  A combination is repeated for
as long as the lengths last.  The pieces are then numbered within their length and
look up their place in the plan.

A null text is empty: it has only the end token.  An empty table gives an empty
result.  Equal rows are separate documents, each with a place of its own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.llm.bytetext import Texts, map_texts
from kinlink.llm.numbering import number_within
from kinlink.session import cut_lineage

#: How a byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as ``SPLIT`` has it, and the length of a run that ``SPLIT`` can't go through.
SPACE, LONG_RUN = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]", 100_000
#: Rows that one task numbers at a time.
BUCKET_ROWS = 10_000


@lru_cache(maxsize=2)
def encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer's JSON file.

    The file writes bytes that have no printable character of their own as
    characters from 256 on.  In such vocabularies an id is also the rank of its merge.
    """
    model = json.loads(vocabulary)
    shown = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(shown))}
    special = {t["content"]: t["id"] for t in model.get("added_tokens", []) if t["special"]}
    ranks = {bytes(byte_of[c] for c in token): n for token, n in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(bpe: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of ``text``.

    ``SPLIT`` remembers each character of a run of white space, of which it leaves the last
    one to the word that follows; very long runs would be too much for it and are cut here."""
    ids, at = [], 0
    for run in re.finditer(f"(?<!{SPACE}){SPACE}{{{LONG_RUN},}}", text) if len(text) >= LONG_RUN else ():
        end = run.end() - (run.end() < len(text))
        ids += bpe.encode(text[at:run.start()], allowed_special="all")
        ids += bpe._encode_single_piece(text[run.start():end])
        at = end
    return ids + bpe.encode(text[at:], allowed_special="all")


def token_pieces(docs: DataFrame, carry: Sequence[str], tokenizer_file: str, capacity: int = 1024,
                 end_id: int = 2) -> DataFrame:
    """The pieces of each text: the columns ``carry``, ``piece`` (from 0), ``start``
    (tokens before it), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).

    Each text ends with ``end_id``.  A text of more than ``capacity`` tokens is cut
    so that all pieces but the first are full.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def measure(texts: Texts, rows: pa.RecordBatch) -> dict[str, object]:
        bpe, out = encoding(shared.value), []
        for text in rows.column("_in_text").to_pylist():
            ids = np.array([*token_ids(bpe, text or ""), end_id], "<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            out.append([{"start": a, "length": b - a, "ids": ids[a:b].tobytes()} for a, b in zip(cuts, cuts[1:])])
        return {"all": out}

    found = map_texts(docs, carry, "_pieces", "all array<struct<start: long, length: long, ids: binary>>", measure)
    kept = [F.col(f"`{c}`") for c in carry if c not in ("piece", "start", "length", "ids")]
    return found.select(*kept, F.posexplode("_pieces.all").alias("piece", "_one")).select(
        *kept, "piece", F.col("_one.start").alias("start"), F.col("_one.length").alias("length"), F.col("_one.ids").alias("ids"))


def fullest(counts: Mapping[int, int], room: int) -> list[int]:
    """Lengths from ``counts`` (length: how many) with the largest sum up to ``room``."""
    sums, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & within
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room:
            break
    best, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> best & 1:
            chosen.append(length)
            best -= length
    return chosen


def plan(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: rows of (length, first rank, ranks, first
    sequence, sequences, offset).  Rank r of a row's range goes to sequence
    first + r % sequences, at offset + r // sequences * length."""
    left, used = {n: c for n, c in counts.items() if c}, dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = [longest, *fullest(rest, capacity - longest)]
        times = {n: chosen.count(n) for n in dict.fromkeys(chosen)}
        repeats = min(left[n] // k for n, k in times.items())
        offset = 0
        for n, k in times.items():
            rows.append((n, used[n], repeats * k, sequence, repeats, offset))
            offset += n * k
            used[n] += repeats * k
            left[n] -= repeats * k
            if not left[n]:
                del left[n]
        sequence += repeats
    return rows


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` (any table with a ``length`` from 1 to ``capacity``) with
    ``sequence_id`` and ``offset``, its place there; offsets have no gaps."""
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    stored = cut_lineage(pieces.select(*names).withColumn("_row", F.monotonically_increasing_id()))
    counts = {r["length"]: r["n"] for r in stored.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = stored.sparkSession.createDataFrame(
        plan(counts, capacity), "_length long, _from long, _ranks long, _first long, _sequences long, _offset long")
    buckets = 1 + sum(counts.values()) // BUCKET_ROWS
    # only lengths are shuffled to be numbered; the pieces themselves move once
    ranked = number_within(stored.select("length", "_row"), ["length"], F.pmod(F.xxhash64("_row"), F.lit(buckets)), ["_row"], "_rank")
    at = F.col("_rank") - F.col("_from")
    placed = (ranked.join(F.broadcast(places), (F.col("length") == F.col("_length")) & (at >= 0) & (at < F.col("_ranks")))
              .select("_row", (F.col("_first") + at % F.col("_sequences")).alias("sequence_id"),
                      (F.col("_offset") + F.floor(at / F.col("_sequences")) * F.col("length")).cast("long").alias("offset")))
    return stored.join(placed, "_row").select(*names, "sequence_id", "offset")
