"""Jaro-Winkler string similarity.

Spark has Levenshtein and Soundex built in but no Jaro-Winkler, so it runs
inside an Arrow UDF.  The batch version is vectorised with numpy across the
rows of a batch: the greedy matching loop runs over character positions (a few
dozen steps) instead of over rows.  ASCII strings of up to 64 characters, nearly
all of them in practice, are read from Arrow's own buffers, and the matches of a
position are the bits of one number.  Other strings become matrices of code points.

Definition (over Unicode code points, case-sensitive): matching window
max(0, floor(max(|a|, |b|) / 2) - 1); each character of ``a`` matches the
first unmatched equal character of ``b`` inside the window; t = half the
matched characters that are out of order, in whole numbers;
Jaro = (m/|a| + m/|b| + (m - t)/m) / 3 (0 when m = 0); the Winkler prefix
bonus l x 0.1 x (1 - Jaro) with l = common prefix up to 4 applies only when
Jaro >= 0.7.  Equal strings score 1.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType


def jaro(a: str, b: str) -> float:
    """Jaro similarity of two strings (scalar reference version)."""
    if a == b:
        return 1.0 if a else 0.0
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    window = max(0, max(la, lb) // 2 - 1)
    used_b = [False] * lb
    matched_a = []
    for i, ch in enumerate(a):
        for j in range(max(0, i - window), min(lb, i + window + 1)):
            if not used_b[j] and b[j] == ch:
                used_b[j] = True
                matched_a.append(ch)
                break
    m = len(matched_a)
    if m == 0:
        return 0.0
    matched_b = [b[j] for j in range(lb) if used_b[j]]
    transpositions = sum(1 for x, y in zip(matched_a, matched_b) if x != y) // 2
    return (m / la + m / lb + (m - transpositions) / m) / 3.0


def jaro_winkler(a: str, b: str) -> float:
    """Jaro-Winkler similarity of two strings (scalar reference version)."""
    if a == b:
        return 1.0
    j = jaro(a, b)
    if j < 0.7:
        return j
    prefix = 0
    for x, y in zip(a[:4], b[:4]):
        if x != y:
            break
        prefix += 1
    return j + prefix * 0.1 * (1.0 - j)


def _codes(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code-point matrix, a row for each value, padded with -1, and lengths."""
    lengths = np.fromiter(map(len, values), np.int64, len(values))
    out = np.full((len(values), max(int(lengths.max()), 1)), -1, dtype=np.int32)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.frombuffer("".join(values).encode("utf-32-le", "surrogatepass"), np.int32)
    return out, lengths


def levenshtein_codes(codes: np.ndarray, length: np.ndarray, a: np.ndarray, b: np.ndarray, block: int = 4096) -> np.ndarray:
    """Levenshtein distances of the strings a and b of ``string_codes``, none of them empty.

    Myers' bit vectors: bit j of a number stands for character j of b, and a step takes a
    character of a for all pairs of a block at once."""
    out = np.zeros(len(a), np.int32)
    kind = np.dtype(f"uint{codes.shape[1]}").type
    one, order = kind(1), np.argsort(length[a], kind="stable")
    for start in range(0, len(order), block):
        idx = order[start:start + block]
        la, A, B = length[a[idx]], np.ascontiguousarray(codes[a[idx]].T), codes[b[idx]]
        score = length[b[idx]].astype(np.int32)
        last = (score - 1).astype(kind)
        up, down = np.full(len(idx), np.iinfo(kind).max, kind), np.zeros(len(idx), kind)
        for i in range(int(la.max())):
            same = np.packbits(B == A[i][:, None], axis=1, bitorder="little").view(kind)[:, 0]
            across = (((same & up) + up) ^ up) | same
            more, less = down | ~(across | up), up & across
            step = ((more >> last) & one).astype(np.int32) - ((less >> last) & one).astype(np.int32)
            score += step if i < la[0] else step * (i < la)
            more, less, either = (more << one) | one, less << one, same | down
            up, down = less | ~(either | more), more & either
        out[idx] = score
    return out


def levenshtein_within(a: str, b: str, limit: int) -> int:
    """Levenshtein distance of two strings of any length, or ``limit`` + 1 if it is above ``limit``."""
    far = limit + 1
    for _ in range(2):  # what both have at an end in common costs nothing
        a, b = (x[len(commonprefix([a, b])):][::-1] for x in (a, b))
    row = {j: j for j in range(min(limit, len(b)) + 1)}
    for i, ch in enumerate(a, 1):
        new: dict[int, int] = {}
        for j in range(max(0, i - limit), min(len(b), i + limit) + 1):
            new[j] = i if j == 0 else min(row.get(j, far) + 1, new.get(j - 1, far) + 1, row.get(j - 1, far) + (ch != b[j - 1]))
        if min(new.values(), default=far) > limit:
            return far
        row = new
    return min(row.get(len(b), far), far)


def _jaro_winkler_block(A: np.ndarray, la: np.ndarray, B: np.ndarray, lb: np.ndarray) -> np.ndarray:
    n = len(la)
    wa, wb = A.shape[1], B.shape[1]
    window = np.maximum(0, np.maximum(la, lb) // 2 - 1)
    used_b = np.zeros((n, wb), dtype=bool)
    matched_a = np.zeros((n, wa), dtype=bool)
    cols = np.arange(wb)[None, :]
    rows = np.arange(n)
    in_window_lo = cols - window[:, None]     # column j usable for i when j - w <= i
    in_window_hi = cols + window[:, None]     # and i <= j + w
    free_b = cols < lb[:, None]               # padding never matches
    for i in range(wa):
        candidates = ((B == A[:, i:i + 1]) & free_b & (in_window_lo <= i) & (in_window_hi >= i)
                      & (i < la)[:, None])
        has = candidates.any(axis=1)
        if not has.any():
            continue
        first = candidates.argmax(axis=1)
        used_b[rows[has], first[has]] = True
        free_b[rows[has], first[has]] = False
        matched_a[has, i] = True
    m = matched_a.sum(axis=1)
    # k-th matched character of a against the k-th matched character of b
    width = max(wa, wb)
    seq_a = np.full((n, width), -2, dtype=np.int32)
    seq_b = np.full((n, width), -3, dtype=np.int32)
    ra, ca = np.nonzero(matched_a)
    seq_a[ra, np.cumsum(matched_a, axis=1)[ra, ca] - 1] = A[ra, ca]
    rb, cb = np.nonzero(used_b)
    seq_b[rb, np.cumsum(used_b, axis=1)[rb, cb] - 1] = B[rb, cb]
    in_m = np.arange(width)[None, :] < m[:, None]
    transpositions = ((seq_a != seq_b) & in_m).sum(axis=1) // 2
    j = np.where(m > 0, (m / np.maximum(la, 1) + m / np.maximum(lb, 1)
                         + (m - transpositions) / np.maximum(m, 1)) / 3.0, 0.0)
    p = min(4, wa, wb)
    same = (A[:, :p] == B[:, :p]) & (A[:, :p] >= 0)
    prefix = np.cumprod(same, axis=1).sum(axis=1)
    jw = np.where(j >= 0.7, j + prefix * 0.1 * (1.0 - j), j)
    p = min(wa, wb)
    equal = (la == lb) & (A[:, :p] == B[:, :p]).all(axis=1)
    return np.where(equal, 1.0, jw)


def _highest_possible(A: np.ndarray, la: np.ndarray, B: np.ndarray, lb: np.ndarray) -> np.ndarray:
    """A bound that no pair's Jaro-Winkler exceeds, from how often each character comes.

    Two strings can't match more characters than they share.  Characters are counted in
    64 classes; sharing a class only raises the bound."""
    n, shared = len(la), []
    for codes in (A, B):
        row, col = np.nonzero(codes >= 0)
        shared.append(np.bincount(row * 64 + (codes[row, col] & 63), minlength=n * 64))
    m = np.minimum(*shared).reshape(n, 64).sum(axis=1)
    jaro_bound = np.where(m > 0, (m / np.maximum(la, 1) + m / np.maximum(lb, 1) + 1) / 3, 0.0)
    p = min(4, A.shape[1], B.shape[1])
    prefix = np.cumprod((A[:, :p] == B[:, :p]) & (A[:, :p] >= 0), axis=1).sum(axis=1)
    return np.where(la + lb == 0, 1.0, jaro_bound + prefix * 0.1 * (1.0 - jaro_bound) + 1e-9)


def jaro_winkler_batch(a: list[str], b: list[str], block: int = 2048, floor: float = 0.0) -> np.ndarray:
    """Vectorised Jaro-Winkler of equal-length lists of non-null strings.

    Rows are ordered by length and processed in blocks, so short strings are
    not padded to the width of the longest string in the batch.  Pairs that can't
    reach ``floor`` get 0 without being matched character by character.
    """
    n = len(a)
    out = np.zeros(n)
    if n == 0:
        return out
    order = np.argsort(np.fromiter((max(len(x), len(y)) for x, y in zip(a, b)), dtype=np.int64, count=n),
                       kind="stable")
    for start in range(0, n, block):
        idx = order[start:start + block]
        A, la = _codes([a[k] for k in idx])
        B, lb = _codes([b[k] for k in idx])
        if floor > 0:
            near = np.flatnonzero(_highest_possible(A, la, B, lb) >= floor)
            idx, A, la, B, lb = idx[near], A[near], la[near], B[near], lb[near]
        if len(idx):
            out[idx] = _jaro_winkler_block(A, la, B, lb)
    return out


def _ascii_matrix(values: pa.Array, lengths: np.ndarray, width: int, padding: int) -> np.ndarray:
    """Characters of ASCII strings, a row for each value, filled up with ``padding``."""
    _, offsets, data = values.buffers()
    starts = np.frombuffer(offsets, np.int32)[values.offset:values.offset + len(values)]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    places = np.arange(width, dtype=np.int32)
    out = np.append(data, np.uint8(padding))[np.minimum(starts[:, None] + places, len(data))]
    out[places >= lengths[:, None]] = padding
    return out


def string_codes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of strings, a row for each, filled up to 8, 16, 32 or 64 places, and their lengths.

    The row of a string of over 64 characters is empty."""
    length = pc.utf8_length(values).to_numpy().astype(np.int32)
    short = np.where(length > 64, 0, length)
    width = next(w for w in (8, 16, 32, 64) if w >= short.max(initial=1))
    if pc.sum(pc.binary_length(values)).as_py() in (None, int(length.sum())):
        return _ascii_matrix(values, short, width, 255), length
    codes, out = _codes(["" if n > 64 else t for t, n in zip(values.to_pylist(), length)])[0], np.full((len(values), width), -1, np.int32)
    out[:, :codes.shape[1]] = codes
    return out, length


def _jaro_winkler_bits(A: np.ndarray, la: np.ndarray, B: np.ndarray, lb: np.ndarray) -> np.ndarray:
    """Jaro-Winkler of different strings, as rows of characters: bit j of a number stands for character j of b.

    B has 8, 16, 32 or 64 columns, and A at least 4."""
    kind = np.dtype(f"uint{B.shape[1]}").type
    window = np.maximum(0, np.maximum(la, lb) // 2 - 1)
    near = (np.left_shift(kind(1), window.astype(kind)) - kind(1)) * kind(2) + kind(1)  # characters 0 to window
    free = kind(np.iinfo(kind).max) >> (B.shape[1] - lb).astype(kind)
    there = free.copy()
    equal, has = [], []
    for i in range(int(la.max())):
        same = np.packbits(B == A[:, i:i + 1], axis=1, bitorder="little").view(kind)[:, 0]
        found = same & near & free
        free ^= found & (~found + kind(1))  # the first of them
        equal.append(same)
        has.append(found != 0)
        near = (near << kind(1)) | (i < window)
    used = there & ~free
    m, wrong = np.bitwise_count(used).astype(np.int64), np.zeros(len(la), np.int64)
    for same, matched in zip(equal, has):
        first = (used & (~used + kind(1))) * matched
        wrong += matched & ((same & first) == 0)
        used ^= first
    j = np.where(m > 0, (m / np.maximum(la, 1) + m / np.maximum(lb, 1) + (m - wrong // 2) / np.maximum(m, 1)) / 3.0, 0.0)
    prefix = np.cumprod(A[:, :4] == B[:, :4], axis=1).sum(axis=1)
    return np.where(la + lb == 0, 1.0, np.where(j >= 0.7, j + prefix * 0.1 * (1.0 - j), j))


def jaro_winkler_codes(codes: np.ndarray, length: np.ndarray, a: np.ndarray, b: np.ndarray, block: int = 4096) -> np.ndarray:
    """Jaro-Winkler of the strings a and b of ``string_codes``, none of a pair being equal."""
    out = np.zeros(len(a))
    order = np.argsort(length[a], kind="stable")
    for start in range(0, len(order), block):
        idx = order[start:start + block]
        out[idx] = _jaro_winkler_bits(codes[a[idx]], length[a[idx]], codes[b[idx]], length[b[idx]])
    return out


def jaro_winkler_arrow(a: pa.Array, b: pa.Array, floor: float = 0.0, block: int = 4096) -> np.ndarray:
    """Jaro-Winkler of two Arrow string arrays, NaN where either is null.

    Values below ``floor`` may come as 0."""
    out = np.full(len(a), np.nan)
    rows = np.flatnonzero(pc.and_(a.is_valid(), b.is_valid()).to_numpy(zero_copy_only=False))
    if not len(rows):
        return out
    a, b = a.cast(pa.string()).take(pa.array(rows)), b.cast(pa.string()).take(pa.array(rows))
    (la, ca), (lb, cb) = ((pc.binary_length(x).to_numpy().astype(np.int64), pc.utf8_length(x).to_numpy()) for x in (a, b))
    longest = np.maximum(la, lb)
    simple = (la == ca) & (lb == cb) & (longest <= 64)
    order = np.flatnonzero(simple)
    order = order[np.argsort(longest[order], kind="stable")]
    for start in range(0, len(order), block):
        idx = order[start:start + block]
        width = next(w for w in (8, 16, 32, 64) if w >= longest[idx[-1]])
        # the two paddings differ from each other and from every ASCII character
        A, B = (_ascii_matrix(x.take(pa.array(idx)), n[idx], width, padding) for x, n, padding in ((a, la, 255), (b, lb, 254)))
        out[rows[idx]] = _jaro_winkler_bits(A, la[idx], B, lb[idx])
    rest = np.flatnonzero(~simple)
    if len(rest):
        out[rows[rest]] = jaro_winkler_batch(a.take(pa.array(rest)).to_pylist(), b.take(pa.array(rest)).to_pylist(), floor=floor)
    return out


def _similarity(floor: float):
    @arrow_udf(DoubleType())
    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(jaro_winkler_arrow(a, b, floor), pa.float64(), from_pandas=True)

    return similarity


#: Column-wise Jaro-Winkler; null when either side is null.
jaro_winkler_udf = _similarity(0.0)
#: The same for callers that only ask whether it reaches 0.70 (or 0.88): lower values may come as 0.
jaro_winkler_from_70 = _similarity(0.70)
jaro_winkler_from_88 = _similarity(0.88)
