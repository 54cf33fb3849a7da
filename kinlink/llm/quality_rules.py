"""Quality rules: compare the make-up of a text with that of its language.

Every text is reduced to two histograms: how its characters fall into classes
(small letters, capitals, digits, symbols ...) and how often it uses the common
words of its language.  The corpus itself gives the references, one pair of
histograms a language.  A text whose Jensen-Shannon distance from a reference is
too large is rejected, unless it is too short for that histogram.

Base rules come first: a text of fewer than ``min_words`` words, or one in which
over half of the words lie in three-word windows that the text repeats, fails.

A null text counts as empty and fails the base rules.  A null language is a
language of its own.  Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.llm.bytetext import SPACES, SpanHasher, Texts, byte_flags, chunks, map_texts, whole_row, window_hashes
from kinlink.session import cut_lineage

IS_WORD = ~byte_flags(SPACES)
IS_SYMBOL = byte_flags(b"#*$%&|<>")
#: Classes of bytes; whatever is not named falls to the last one.
CLASSES = {
    "small letter": range(0x61, 0x7B), "capital letter": range(0x41, 0x5B), "digit": range(0x30, 0x3A),
    "white space": SPACES, "full stop or comma": b".,", "beyond ASCII": range(0x80, 0x100),
    "symbol": b"#*$%&|<>=@^~_{}[]\\/+", "other punctuation": b"",
}
CLASS_OF = np.full(256, len(CLASSES) - 1, np.uint8)
for _at, _values in enumerate(CLASSES.values()):
    CLASS_OF[list(_values)] = _at


@dataclass(frozen=True)
class Rules:
    """Thresholds.

    A text is judged by a histogram only from ``min_bytes`` bytes or ``min_words_judged``
    words on.  A word is common from the share ``common_share`` of a language on.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.3
    max_word_distance: float = 0.27
    min_bytes: int = 200
    min_words_judged: int = 100
    common_share: float = 0.004


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, SpanHasher]:
    """Start, text and hash of every word."""
    starts, ends = texts.starts_and_ends(IS_WORD[texts.data])
    hasher = SpanHasher(texts.data)
    return starts, texts.row_of(starts), hasher(starts, ends), hasher


def _class_counts(texts: Texts) -> np.ndarray:
    row = np.repeat(np.arange(texts.rows) * len(CLASSES), np.diff(texts.bounds))
    return np.bincount(row + CLASS_OF[texts.data], minlength=texts.rows * len(CLASSES)).reshape(-1, len(CLASSES))


def base_counts(texts: Texts, starts: np.ndarray, row: np.ndarray, words: np.ndarray,
                hasher: SpanHasher) -> dict[str, np.ndarray]:
    """Counts behind the base rules, for each text."""
    data = texts.data
    # words in three-word windows that their text has twice or more
    windows, repeated = window_hashes(words, 3), np.zeros(len(words), bool)
    at = np.flatnonzero(row[:-2] == row[2:])
    for k, twice in enumerate([_met_again(row[at], windows[at], first_too=True)] * 3 if len(at) else []):
        repeated[at[twice] + k] = True
    # lines with a word that equal an earlier line of their text
    line_start, line_end = texts.starts_and_ends(data != 0x0A)
    full = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[full], line_end[full]
    line_row = texts.row_of(line_start)
    again = _met_again(line_row, hasher(line_start, line_end))
    return {
        "n_words": np.bincount(row, minlength=texts.rows),
        "word_chars": texts.sums(IS_WORD[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.sums(IS_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_row[again], minlength=texts.rows),
        "n_repeat_words": np.bincount(row[repeated], minlength=texts.rows),
    }


def _met_again(row: np.ndarray, keys: np.ndarray, first_too: bool = False) -> np.ndarray:
    """True where a text has the key already (or, ``first_too``, more than once)."""
    order = np.lexsort((keys, row))
    same = (keys[order[1:]] == keys[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    if first_too:
        out[order[:-1][same]] = True
    return out


def language_references(docs: DataFrame, rules: Rules = Rules()) -> dict[str | None, dict[str, np.ndarray]]:
    """Histograms of each language, over all of its texts.

    The driver gets a few hundred rows a language: the classes and the common
    words.  Every word is counted in all texts before the common ones are chosen, so
    references don't depend on how the texts are split over workers.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column("text")):
                langs = np.array(batch.column("lang").slice(texts.first_row, texts.rows).to_pylist(), object)
                _, row, words, _ = _words(texts)
                classes = _class_counts(texts)
                for lang in set(langs):
                    own = np.array([x == lang for x in langs])
                    keys, n = np.unique(words[own[row]], return_counts=True)
                    kinds = np.repeat(np.arange(3, dtype=np.int32), [len(CLASSES), 1, len(keys)])
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(kinds), pa.string()), "kind": pa.array(kinds, pa.int32()),
                        "item": np.concatenate([np.arange(len(CLASSES)), [0], keys.view(np.int64)]).astype(np.int64),
                        "n": np.concatenate([classes[own].sum(axis=0), [n.sum()], n]).astype(np.int64)})

    found = cut_lineage(docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
                        .mapInArrow(count, "lang string, kind int, item long, n long")
                        .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))
    totals = (found.filter("kind = 1 and n > 0")
              .select(F.col("lang").alias("_lang"), F.col("n").alias("words")))
    rows = (found.join(F.broadcast(totals), F.col("lang").eqNullSafe(F.col("_lang")))
            .filter((F.col("kind") < 2) | (F.col("n") >= rules.common_share * F.col("words")))
            .select("lang", "kind", "item", "n").collect())
    out: dict[str | None, dict[str, np.ndarray]] = {}
    for lang in {r["lang"] for r in rows}:
        own = [r for r in rows if r["lang"] == lang]
        classes = np.zeros(len(CLASSES))
        for r in own:
            if r["kind"] == 0:
                classes[r["item"]] = r["n"]
        common = sorted((np.int64(r["item"]).view(np.uint64), r["n"]) for r in own if r["kind"] == 2)
        words = np.array([n for _, n in common], float)
        total = sum(r["n"] for r in own if r["kind"] == 1)
        out[lang] = {"classes": classes / classes.sum(), "common": np.array([k for k, _ in common], np.uint64),
                     "words": np.append(words, max(0, total - words.sum())) / total}
    return out


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) of each row of counts from a reference distribution."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def judge(docs: DataFrame, carry: Sequence[str], rules: Rules = Rules()) -> DataFrame:
    """The columns ``carry`` of ``docs`` and a struct ``verdict``: the base counts,
    both distances (null where the text is not judged), base_failed and kept."""
    references = language_references(docs, rules)

    def measure(texts: Texts, rows: pa.RecordBatch) -> dict[str, object]:
        starts, row, words, hasher = _words(texts)
        found: dict[str, object] = base_counts(texts, starts, row, words, hasher)
        langs = np.array(rows.column("_in_lang").cast(pa.string()).to_pylist(), object)
        classes, n_words = _class_counts(texts), found["n_words"]
        by_class, by_word = np.full(texts.rows, np.nan), np.full(texts.rows, np.nan)
        for lang in set(langs) & set(references):
            reference, own = references[lang], np.array([x == lang for x in langs])
            by_class[own] = jensen_shannon(classes[own], reference["classes"])
            common, mine = reference["common"], own[row]
            if len(common):
                at = np.searchsorted(common, words[mine]).clip(max=len(common) - 1)
                at = np.where(common[at] == words[mine], at, len(common))
                new_row = (np.cumsum(own) - 1)[row[mine]]
                counts = np.bincount(new_row * (len(common) + 1) + at, minlength=own.sum() * (len(common) + 1))
                by_word[own] = jensen_shannon(counts.reshape(-1, len(common) + 1), reference["words"])
        by_class[np.diff(texts.bounds) < rules.min_bytes] = np.nan
        by_word[n_words < rules.min_words_judged] = np.nan
        failed = (n_words < rules.min_words) | (100 * found["n_repeat_words"] > rules.max_repeat_percent * n_words)
        far = (by_class > rules.max_class_distance) | (by_word > rules.max_word_distance)
        hidden = lambda x: pa.array(x, mask=np.isnan(x))
        return found | {"class_distance": hidden(by_class), "word_distance": hidden(by_word),
                        "base_failed": failed, "kept": ~failed & ~far}

    fields = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "class_distance double, word_distance double, base_failed boolean, kept boolean")
    return map_texts(docs, carry, "verdict", fields, measure, also=("lang",))


def keep_good(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    judged = judge(docs.select("text", "lang", whole_row(docs)), ["row"], rules)
    return judged.filter("verdict.kept").select("row.*")
