"""Spelling variants: words that one inserted, deleted or replaced letter tells apart.

Candidates come from an index of grams of variable length.  Starting at each place of a
word, a gram grows while it is still common in the vocabulary, so that no gram's list gets
long where a longer gram tells words apart.  One edit changes only the grams that cover
its place.  So a near word is found in the list of one of two rare grams that don't
overlap, and of all its grams a word lacks no more in the near word than the
most that one edit can change.  Pairs that pass, and whose sets of letters differ by two
at most, are compared.

Rows with a null word or count are left out, rows that repeat a word add up, and an empty
table gives an empty result.  Words must have at least ``LONGEST + 1`` letters: a shorter
one may share no whole gram with a near word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.llm.skew import part_of, parts_of_large_keys
from kinlink.session import cut_lineage

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
SHORTEST, LONGEST = 3, 6
#: A gram is common if it starts at more than this share of all places.  So there are at
#: most 1 / COMMON common grams of each length, whatever the size of the vocabulary.
COMMON = 1 / 100_000
_BEFORE, _AFTER = "\x01" * (SHORTEST - 1), "\x02" * (LONGEST - 1)


def words_of(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, word): every run of letters of every whole text, with A-Z in lower case.

    A null text has no words."""
    lower = F.translate(F.col(f"`{text}`"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(f"`{id_column}`").alias("id"),
                       F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def common_grams(words: DataFrame) -> dict[str, int]:
    """Grams that start at more than the share ``COMMON`` of all places, with their counts."""
    padded = words.select(F.concat(F.lit(_BEFORE), "word", F.lit(_AFTER)).alias("padded"),
                          (F.length("word") + len(_BEFORE)).alias("places"))
    grams = padded.select(F.explode(F.expr(
        f"flatten(transform(sequence(1, places), p -> transform(sequence({SHORTEST}, {LONGEST}), q -> substring(padded, p, q))))"
    )).alias("gram"))
    places = padded.agg(F.sum("places")).first()[0] or 0
    found = grams.groupBy("gram").count().filter(F.col("count") > COMMON * places)
    return {r["gram"]: r["count"] for r in found.collect()}  # at most 4 / COMMON rows


def decompose(word: str, common: dict[str, int]) -> list[tuple[int, str]]:
    """(place, gram) from each place of ``word``; places before the word hold a mark."""
    padded = f"{_BEFORE}{word}{_AFTER}"
    grams = []
    for start in range(len(word) + len(_BEFORE)):
        end = start + SHORTEST
        while end < start + LONGEST and padded[start:end] in common:
            end += 1
        grams.append((start, padded[start:end]))
    return grams


def most_changed(grams: list[tuple[int, str]]) -> int:
    """The most grams that one edit can change: those that cover one letter."""
    change = [0] * (len(grams) + LONGEST)
    for start, gram in grams:
        change[start] += 1
        change[start + len(gram)] -= 1
    return max(islice(accumulate(change), len(_BEFORE), len(grams)), default=0)


def probes(grams: list[tuple[int, str]], common: dict[str, int]) -> set[str]:
    """The two rarest grams that don't overlap: no one edit changes both."""
    ended: list[tuple[int, str] | None] = [None] * (len(grams) + LONGEST)  # the rarest gram that ends at each place
    rarest, least, chosen = None, None, set()
    for start, gram in grams:
        if ended[start] and (rarest is None or ended[start] < rarest):
            rarest = ended[start]  # of all that end here or before
        rows = common.get(gram, 0)
        if rarest and (least is None or rarest[0] + rows < least):
            least, chosen = rarest[0] + rows, {rarest[1], gram}
        end = start + len(gram)
        if ended[end] is None or (rows, gram) < ended[end]:
            ended[end] = rows, gram
    return chosen


def _bits(hashes: Iterable[int]) -> int:
    """A set of hashes as the bits of one 64-bit number."""
    bits = 0
    for h in hashes:
        bits |= 1 << (h & 63)
    return bits - (1 << 64) if bits >> 63 else bits


def _postings(words: DataFrame, common: dict[str, int]) -> DataFrame:
    """(word, letters, grams, bound, gram, probe) for each gram of each word.

    ``letters`` and ``grams`` are the sets of all its letters and grams as bits."""
    shared = words.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            rows: list[tuple] = []
            for word in batch.column("word").to_pylist():
                grams = decompose(word, counts)
                own = {gram for _, gram in grams}
                asked = probes(grams, counts)
                facts = word, _bits(map(ord, word)), _bits(zlib.crc32(g.encode()) for g in own), most_changed(grams)
                rows.extend((*facts, gram, gram in asked) for gram in own)
            columns = zip(*rows) if rows else ([],) * 6
            types = (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["word", "letters", "grams", "bound", "gram", "probe"])

    return words.select("word").mapInArrow(run, "word string, letters long, grams long, bound int, gram string, probe boolean")


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, b), a < b: all pairs of distinct words that one edit tells apart.

    Every word looks in the lists of its probes, among words of its length and one more or
    less.  The longest lists are split over tasks."""
    index = cut_lineage(_postings(words, common_grams(words)).withColumn("size", F.length("word")))
    facts = ("word", "letters", "grams", "bound")
    asked = index.filter("probe").withColumn("size", F.explode(F.array(*[F.col("size") + d for d in (-1, 0, 1)])))
    large = parts_of_large_keys(index.groupBy("gram", "size").agg(F.count(F.lit(1)).alias("rows")), ["gram", "size"])
    left = asked.join(large, ["gram", "size"], "left").select(
        "gram", "size", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"),
        *[F.col(c).alias(f"{c}_a") for c in facts])
    right = index.join(large, ["gram", "size"], "left").select(
        "gram", "size", part_of("word").alias("part"), *[F.col(c).alias(f"{c}_b") for c in facts])
    fits = F.expr("bit_count(letters_a ^ letters_b) <= 2 and bit_count(grams_a & ~grams_b) <= bound_a "
                  "and bit_count(grams_b & ~grams_a) <= bound_b and word_a < word_b")
    met = left.join(right, ["gram", "size", "part"]).filter(fits & (F.levenshtein("word_a", "word_b", 1) == 1))
    return met.select(F.col("word_a").alias("a"), F.col("word_b").alias("b")).distinct()


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word's usual form, from ``words`` with a word and its number ``n``.

    ``form`` is the near word with the largest n (then the first in binary order), if that
    is at least ``ratio`` times the word's own; else null.  ``root`` follows forms to the
    last one.  Returns word, form, root, n, n_near (near words) and form_n."""
    words = cut_lineage(words.filter("word is not null and n is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")))
    pairs = cut_lineage(near_pairs(words))
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    best = both.join(words.toDF("near", "near_n"), "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = (-F.col("best.less") >= ratio * F.col("n"))
    formed = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    return formed.join(_roots(formed.filter("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form.  Counts rise with each step to a form, so there
    are no circles, and every round doubles the steps taken."""
    reached = cut_lineage(forms.toDF("word", "root"))
    while True:
        on = reached.toDF("root", "further")
        if reached.join(on, "root", "left_semi").isEmpty():
            return reached
        reached = cut_lineage(reached.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
