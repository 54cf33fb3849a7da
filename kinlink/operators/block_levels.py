"""Pairs of records in one block, made and compared inside a task.

Pairs outnumber the records by far, so only records are shuffled: each arrives once for
every rule whose key it has, next to the other records of its block.  A task makes their
pairs a piece at a time and gives either the levels of every pair or, for training, how
many pairs have which levels.  Levels are those of ``kinlink.operators.compare``.

Two cheap steps spare most of the string comparisons.  Levels of names that come early, which
are mostly the frequent ones, are remembered.  And two strings that share too few characters
can't be similar, which a few bits for each value tell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kinlink.functions.similarity import jaro_winkler_arrow, jaro_winkler_codes, levenshtein_codes, levenshtein_within, string_codes

# Fields, their columns of levels and highest levels (levels run from 0 to this; -1 = missing).
LEVEL_FIELDS = [
    ("first_name", "first_name_level"), ("last_name", "last_name_level"),
    ("date_of_birth", "dob_level"), ("email", "email_level"), ("phone", "phone_level"),
    ("address", "address_level"), ("postcode", "postcode_level"),
]
LEVEL_COLUMNS = [c for _, c in LEVEL_FIELDS]
MAX_LEVEL = {"first_name": 4, "last_name": 4, "date_of_birth": 5, "email": 5,
             "phone": 3, "address": 4, "postcode": 4}

#: Columns of a ``comparison_pool`` from which, with ``_dob``, all levels follow; others would only be shuffled too.
READ = ["first_name", "last_name", "date_of_birth", "email", "phone", "address", "postcode"]
#: Stands between the fields of a record that travel as one text, and before a letter for itself and for the former.
BETWEEN, ESCAPE = "\u0001", "\u0002"
#: Number of levels of each field, the missing one included.
SIZES = [MAX_LEVEL[f] + 2 for f, _ in LEVEL_FIELDS]
#: Pairs that are compared, and rows that are prepared, at a time.
PIECE, ROWS = 1 << 17, 1 << 15
#: Values of a name field whose levels are remembered, and the longest string in a matrix.
KEPT, LONGEST = 2048, 64
#: Stands for a missing date, far from all days.
NO_DATE = -(1 << 30)
#: Levels by Levenshtein distance.
PHONE, ADDRESS = np.array([2, 2, 1, 0], np.int8), np.array([3, 3, 3, 2, 2, 2, 1, 1, 1, 1, 1, 0], np.int8)


def packed() -> Column:
    """The fields ``READ`` as one text, missing ones as empty: a third less to shuffle than columns."""
    fields = [F.replace(F.replace(F.coalesce(F.col(c), F.lit("")), F.lit(ESCAPE), F.lit(ESCAPE + "b")), F.lit(BETWEEN), F.lit(ESCAPE + "a")) for c in READ]
    return F.concat_ws(BETWEEN, *fields)


def _unpacked(texts: pa.Array) -> dict[str, pa.Array]:
    """The fields ``READ`` of texts that ``packed`` has made."""
    values = pc.split_pattern(texts, BETWEEN).flatten()
    if pc.any(pc.match_substring(texts, ESCAPE)).as_py():
        values = pc.replace_substring(pc.replace_substring(values, ESCAPE + "a", BETWEEN), ESCAPE + "b", ESCAPE)
    return {c: values.take(pa.array(np.arange(n, len(values), len(READ)))) for n, c in enumerate(READ)}


def _numbered(values: pa.Array) -> np.ndarray:
    """A number for each string, the same for equal ones and -1 for empty ones."""
    coded = values.dictionary_encode()
    number = np.arange(len(coded.dictionary), dtype=np.int32)
    number[pc.equal(coded.dictionary, "").to_numpy(zero_copy_only=False).astype(bool)] = -1
    return number[coded.indices.to_numpy()]


def _swapped(born: np.ndarray) -> np.ndarray:
    """Days with day and month exchanged, or ``NO_DATE`` where that gives no other date."""
    days = born.astype("datetime64[D]")
    months = days.astype("datetime64[M]")
    day, month = (days - months).astype(np.int64) + 1, months.astype(np.int64) % 12 + 1
    other = (months + (day - month)).astype("datetime64[D]") + (month - 1)
    return np.where((born != NO_DATE) & (day <= 12) & (day != month), other.astype(np.int64), NO_DATE)


class Values:
    """The distinct values of one column; ``code`` numbers each row's value, below 0 if missing."""

    def __init__(self, column: pa.Array):
        coded = column.dictionary_encode()
        self.values = coded.dictionary
        code = coded.indices.fill_null(-1).to_numpy()
        self.code = np.append(_numbered(self.values), np.int32(-1))[code]


class Characters:
    """Code points of distinct strings, and bits that tell how many characters two of them share at most."""

    def __init__(self, values: pa.Array):
        self.values = values
        self.codes, self.length = string_codes(values)
        there = np.arange(self.codes.shape[1]) < np.where(self.length > LONGEST, 0, self.length)[:, None]
        classes = (self.codes & 31) + np.arange(0, 32 * len(values), 32)[:, None]
        counts = np.bincount(classes[there], minlength=32 * len(values)).astype(np.uint8).reshape(-1, 32)
        # four bits a class of characters: it comes once, twice, three times, four times or more
        self.bits = np.packbits((counts[:, :, None] > np.arange(4, dtype=np.uint8)).reshape(-1, 128), axis=1).view(np.uint64).T.copy()
        self.more = (counts - np.minimum(counts, 4)).sum(axis=1).astype(np.int32)

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The strings a and b have no more characters in common than this."""
        la, lb = self.length[a], self.length[b]
        found = np.minimum(self.more[a], self.more[b])
        for word in self.bits:
            found += np.bitwise_count(word[a] & word[b])
        return np.where(np.maximum(la, lb) > LONGEST, np.minimum(la, lb), found)

    def distance(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """Levenshtein distances; those above ``limit`` come as ``limit`` + 1."""
        out = np.full(len(a), limit + 1, np.int32)
        longer = np.maximum(self.length[a], self.length[b])
        near = np.flatnonzero(longer - self.shared(a, b) <= limit)
        for n in near[longer[near] > LONGEST]:
            out[n] = levenshtein_within(self.values[a[n]].as_py(), self.values[b[n]].as_py(), limit)
        near = near[longer[near] <= LONGEST]
        out[near] = levenshtein_codes(self.codes, self.length, a[near], b[near])
        return np.minimum(out, limit + 1)

    def similarity(self, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
        """Jaro-Winkler similarities of different strings; those below ``least`` may come as 0."""
        la, lb, m = self.length[a], self.length[b], self.shared(a, b)
        jaro = np.minimum((m / np.maximum(la, 1) + m / np.maximum(lb, 1) + 1) / 3, 1.0) + 1e-9
        near = np.flatnonzero((jaro >= 0.7) & (jaro + 0.4 * (1 - jaro) >= least))
        start = np.cumprod(self.codes[a[near], :4] == self.codes[b[near], :4], axis=1).sum(axis=1)
        near = near[jaro[near] + 0.1 * start * (1 - jaro[near]) >= least]
        long = np.maximum(la[near], lb[near]) > LONGEST
        out = np.zeros(len(a))
        out[near[~long]] = jaro_winkler_codes(self.codes, self.length, a[near[~long]], b[near[~long]])
        out[near[long]] = jaro_winkler_arrow(self.values.take(pa.array(a[near[long]])), self.values.take(pa.array(b[near[long]])), least)
        return out


class NameLevels:
    """Levels of a name field, remembered for the first ``KEPT`` values that come."""

    def __init__(self):
        self.kept = pa.array([], pa.string())
        self.known = np.full((KEPT, KEPT), -1, np.int8)

    def numbers(self, values: pa.Array) -> np.ndarray:
        """The number of each of these distinct values among the kept ones, or -1."""
        if len(self.kept) < KEPT:
            new = values.filter(pc.invert(pc.is_in(values, value_set=self.kept)))
            self.kept = pa.concat_arrays([self.kept, new[:KEPT - len(self.kept)]])
        return pc.index_in(values, value_set=self.kept).fill_null(-1).to_numpy()

    def levels(self, names: Characters, numbers: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        i, k = numbers[a], numbers[b]
        kept = (i >= 0) & (k >= 0)
        out = np.where(kept, self.known[i, k], np.int8(-1))
        new = np.flatnonzero(out < 0)
        sim = names.similarity(a[new], b[new], 0.7)
        out[new] = (sim >= 0.70).astype(np.int8) + (sim >= 0.88) + (sim >= 0.92)
        new = new[kept[new]]
        self.known[i[new], k[new]] = out[new]
        return out


def _graded(a: np.ndarray, b: np.ndarray, equal: int, other: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """-1 where a value is missing, ``equal`` where both are the same, and what ``other`` says of the rest."""
    there = (a >= 0) & (b >= 0)
    out = np.where(there, np.int8(equal), np.int8(-1))
    rest = np.flatnonzero(there & (a != b))
    if len(rest):
        out[rest] = other(a[rest], b[rest])
    return out


class Rows:
    """Rows of whole blocks, prepared so that any two of them are compared by numbers."""

    def __init__(self, table: pa.Table, names: dict[str, NameLevels]):
        self.names = names
        fields = _unpacked(table["_fields"].combine_chunks())
        self.of = {f: Values(column) for f, column in fields.items()}
        self.of["_pc"] = Values(pc.replace_substring_regex(fields["postcode"], "[ \\t\\n\\x0B\\f\\r]", ""))
        self.key = {f: v.code for f, v in self.of.items()}
        self.key["first_initial"] = np.append(_numbered(pc.utf8_slice_codeunits(self.of["first_name"].values, 0, 1)), -1)[self.key["first_name"]]
        self.characters = {f: Characters(self.of[f].values) for f in ("first_name", "last_name", "phone", "address", "email")}
        self.numbers = {f: known.numbers(self.of[f].values) for f, known in names.items()}
        email, postcode = self.of["email"].values, self.of["_pc"].values
        local = pc.replace_substring_regex(email, "(?s)@.*", "").dictionary_encode()
        self.local, self.locals = local.indices.to_numpy(), Characters(local.dictionary)
        self.domain = _numbered(pc.replace_substring_regex(email, "^[^@]*@?", ""))
        # area, district and sector
        self.places = [_numbered(place) for place in (pc.extract_regex(postcode, "^(?P<area>[A-Za-z]*)").field("area"),
                                                      pc.utf8_slice_codeunits(postcode, 0, -3), pc.utf8_slice_codeunits(postcode, 0, -2))]
        self.born = table["_dob"].combine_chunks().cast(pa.int32()).fill_null(NO_DATE).to_numpy().astype(np.int64)
        self.swapped = _swapped(self.born)

    def blocks(self, block: np.ndarray, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The rows that have all ``parts`` of a key, and a number for each that is the same for equal
        ones of a ``block``; these stand together and in their order."""
        keys = [self.key[p] for p in parts]
        rows = np.flatnonzero(np.all([key >= 0 for key in keys], axis=0))
        number = block[rows]
        for key in keys:
            number = np.unique(number * (int(key.max(initial=0)) + 1) + key[rows], return_inverse=True)[1]
        order = np.argsort(number, kind="stable")
        return rows[order], number[order]

    def same(self, parts: list[str], i: np.ndarray, k: np.ndarray) -> np.ndarray:
        """Whether the rows i and k have equal non-empty keys."""
        out = np.ones(len(i), bool)
        for p in parts:
            a = self.key[p][i]
            out &= (a == self.key[p][k]) & (a >= 0)
        return out

    def _birth(self, i: np.ndarray, k: np.ndarray) -> np.ndarray:
        a, b = self.born[i], self.born[k]
        gap = np.abs(a - b)
        out = (gap <= 31).astype(np.int8) + (gap <= 366) + (gap <= 3653)
        out[(a == self.swapped[k]) | (b == self.swapped[i])] = 4
        out[a == b] = 5
        out[(a == NO_DATE) | (b == NO_DATE)] = -1
        return out

    def _email(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        la, lb = self.local[a], self.local[b]
        out = ((self.domain[a] == self.domain[b]) & (self.domain[a] >= 0)).astype(np.int8)
        out[la == lb] = 4
        rest = np.flatnonzero(la != lb)
        out[rest[self.locals.similarity(la[rest], lb[rest], 0.88) >= 0.88]] = 2
        out[rest[self.characters["email"].similarity(a[rest], b[rest], 0.88) >= 0.88]] = 3
        return out

    def _postcode(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = np.zeros(len(a), np.int8)
        for level, place in enumerate(self.places, 1):
            out[(place[a] == place[b]) & (place[a] >= 0)] = level
        return out

    def levels(self, i: np.ndarray, k: np.ndarray) -> list[np.ndarray]:
        """The seven levels of the pairs of rows i and k, in the order of ``LEVEL_COLUMNS``."""
        def graded(field, equal, other):
            return _graded(self.of[field].code[i], self.of[field].code[k], equal, other)

        def name(field):
            return graded(field, 4, lambda a, b: self.names[field].levels(self.characters[field], self.numbers[field], a, b))

        return [name("first_name"), name("last_name"), self._birth(i, k), graded("email", 5, self._email),
                graded("phone", 3, lambda a, b: PHONE[self.characters["phone"].distance(a, b, 2)]),
                graded("address", 4, lambda a, b: ADDRESS[self.characters["address"].distance(a, b, 10)]), graded("_pc", 4, self._postcode)]


def _pieces(block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs i < k of rows with equal ``block``, which stand together, about ``PIECE`` at a time."""
    n = len(block)
    last = np.append(np.flatnonzero(block[1:] != block[:-1]), n - 1)
    after = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(n)  # rows that follow in the block
    total = np.cumsum(after)
    start = 0
    while start < n:
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + PIECE, "right")))
        i = np.repeat(np.arange(start, end), after[start:end])
        if len(i):
            yield i, np.arange(len(i)) - (total[i] - after[i] - done) + i + 1
        start = end


def _in_company(table: pa.Table) -> pa.Table:
    """The rows that share their block with another; many stand alone and make no pair."""
    block = table["_block"].to_numpy()
    same = block[1:] == block[:-1]
    return table.filter(pa.array(np.append(same, False) | np.append(False, same)))


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, about ``ROWS`` at a time and cut only between blocks."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch["_block"].to_numpy()
        cuts = np.flatnonzero(block[1:] != block[:-1])
        starts_new = bool(held) and held[-1]["_block"][-1].as_py() != block[0]
        if (len(cuts) or starts_new) and sum(b.num_rows for b in held) + batch.num_rows >= ROWS:
            cut = int(cuts[-1]) + 1 if len(cuts) else 0
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def comparer(rules: dict[int, list[str]], label: str, once: bool, more: list[str], counted: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task does with the rows of its blocks: see ``compare.comparison_vectors``."""
    def compared(batches):
        names = {"first_name": NameLevels(), "last_name": NameLevels()}
        found = {rule: np.zeros(int(np.prod(SIZES)), np.int64) for rule in rules} if counted else {}
        for table in map(_in_company, _whole_blocks(batches)):
            if not table.num_rows:
                continue
            rows = Rows(table, names)
            served, part, other, block = (table[c].to_numpy() for c in ("_rules", "_part", "_other", "_block"))
            block = np.cumsum(np.append(0, block[1:] != block[:-1]))
            for number, parts in rules.items():
                at, same = rows.blocks(block, parts)
                here = (served[at] >> number) & 1 == 1
                at, same = at[here], same[here]
                for i, k in _pieces(same):
                    i, k = at[i], at[k]
                    # a block is known by a hash, so parts may have met by chance
                    met = (served[i] == served[k]) & (part[i] == other[k]) & (other[i] == part[k])
                    for earlier, its_parts in rules.items():
                        if once and earlier < number:
                            met &= ~rows.same(its_parts, i, k)
                    i, k = i[met], k[met]
                    levels = rows.levels(i, k)
                    if counted:
                        pattern = np.zeros(len(i), np.int64)
                        for level, size in zip(levels, SIZES):
                            pattern = pattern * size + level + 1
                        found[number] += np.bincount(pattern, minlength=len(found[number]))
                        continue
                    left, right = pa.array(i), pa.array(k)
                    columns = {"id_l": table["source_record_id"].take(left), "id_r": table["source_record_id"].take(right), label: pa.array(np.full(len(i), number, np.int32))}
                    columns |= {f"{c}_{side}": table[c].take(at_side) for c in more for side, at_side in (("l", left), ("r", right))}
                    columns |= {c: pa.array(level.astype(np.int32)) for c, level in zip(LEVEL_COLUMNS, levels)}
                    yield from pa.table(columns).combine_chunks().to_batches(max_chunksize=20_000)
        for number, counts in found.items():
            pattern = np.flatnonzero(counts)
            levels = [level.astype(np.int32) - 1 for level in np.unravel_index(pattern, SIZES)]
            yield pa.record_batch({label: np.full(len(pattern), number, np.int32), **dict(zip(LEVEL_COLUMNS, levels)), "pairs": counts[pattern]})

    return compared
