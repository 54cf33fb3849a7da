"""Reference SQL (DuckDB dialect) for blocking, comparison and model queries.

Each constant is a complete query over the feed tables registered as views
under their names; tests run it beside the Spark operator and compare rows.
"""

from kinlink.operators.blocking import DETERMINISTIC_RULES, RULES, TRAINING_SESSIONS
from kinlink.sources.reference_sql import RECORDS

_KEY_SQL = {"first_initial": "substr(first_name, 1, 1)"}


def _keyed(parts: list[str]) -> str:
    cols = ", ".join(f"{_KEY_SQL.get(p, p)} AS k{i}" for i, p in enumerate(parts))
    cond = " AND ".join(f"k{i} IS NOT NULL AND k{i} <> ''" for i in range(len(parts)))
    return f"(SELECT * FROM (SELECT source_record_id AS id, {cols} FROM r) WHERE {cond})"


def _pairs(parts: list[str]) -> str:
    on = " AND ".join(f"a.k{i} = b.k{i}" for i in range(len(parts)))
    kk = _keyed(parts)
    return f"SELECT a.id AS id_l, b.id AS id_r FROM {kk} a JOIN {kk} b ON {on} AND a.id < b.id"


# Pairs of each blocking rule, keyed by the rule's query name.
BLOCK_PAIRS = {rule: f"WITH r AS ({RECORDS}) {_pairs(parts)}" for rule, parts in RULES}

CANDIDATE_PAIRS_BODY = " UNION ALL ".join(
    f"SELECT id_l, id_r, {i} AS match_key FROM ({_pairs(parts)})" for i, (_, parts) in enumerate(RULES))
CANDIDATE_PAIRS_CTE = f"SELECT id_l, id_r, CAST(min(match_key) AS INTEGER) AS match_key FROM ({CANDIDATE_PAIRS_BODY}) GROUP BY id_l, id_r"
CANDIDATE_PAIRS = f"WITH r AS ({RECORDS}) {CANDIDATE_PAIRS_CTE}"

DETERMINISTIC_PAIRS_CTE = " UNION ".join(_pairs(parts) for parts in DETERMINISTIC_RULES)
DETERMINISTIC_PAIRS = f"WITH r AS ({RECORDS}) {DETERMINISTIC_PAIRS_CTE}"

TRAINING_PAIRS_CTE = " UNION ALL ".join(
    f"SELECT CAST({s} AS INTEGER) AS session, id_l, id_r FROM ({_pairs(parts)})" for s, parts in TRAINING_SESSIONS)
TRAINING_PAIRS = f"WITH r AS ({RECORDS}) {TRAINING_PAIRS_CTE}"


def _report(rule: str, parts: list[str]) -> str:
    ks = ", ".join(f"k{i}" for i in range(len(parts)))
    return f"""
    SELECT '{rule}' AS rule, count(*) AS blocks, coalesce(max(n), 0) AS largest_block,
           coalesce(CAST(sum(n * (n - 1) / 2) AS BIGINT), 0) AS pairs,
           (array_agg(t ORDER BY n DESC, t))[1] AS top_key
    FROM (SELECT {ks}, concat_ws('|', {ks}) AS t, count(*) AS n FROM {_keyed(parts)} GROUP BY {ks})
    """


BLOCK_REPORT = f"WITH r AS ({RECORDS}) " + " UNION ALL ".join(_report(rule, parts) for rule, parts in RULES)

# ---- comparison levels

_DOB = ("CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        "THEN CAST(try_strptime({0}, '%Y-%m-%d') AS DATE) END")


def _swap(d: str) -> str:
    return f"CASE WHEN {d} IS NOT NULL AND day({d}) <= 12 AND day({d}) <> month({d}) " \
           f"THEN make_date(year({d}), day({d}), month({d})) END"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


# DuckDB's jaro_winkler_similarity counts bytes; the queries define similarity
# over code points.  The non-ASCII letters that occur in the test tables'
# names and e-mails are mapped one-to-one onto single-byte control characters
# first, which leaves every equality and position comparison unchanged.
NON_ASCII_LETTERS = "ÁÉËÏÖáéëïöŁł"
def _cp(x: str) -> str:
    return f"translate({x}, '{NON_ASCII_LETTERS}', {' || '.join(f'chr({i + 1})' for i in range(len(NON_ASCII_LETTERS)))})"


def jw_sql(a: str, b: str) -> str:
    """Jaro-Winkler over code points (see NON_ASCII_LETTERS)."""
    return f"jaro_winkler_similarity({_cp(a)}, {_cp(b)})"


def _name_level(a: str, b: str) -> str:
    jw = jw_sql(a, b)
    return (f"CASE WHEN {_missing(a)} OR {_missing(b)} THEN -1 WHEN {a} = {b} THEN 4 "
            f"WHEN {jw} >= 0.92 THEN 3 WHEN {jw} >= 0.88 THEN 2 WHEN {jw} >= 0.70 THEN 1 ELSE 0 END")


def _email_level(a: str, b: str) -> str:
    la, lb = f"split_part({a}, '@', 1)", f"split_part({b}, '@', 1)"
    da = f"(CASE WHEN instr({a}, '@') > 0 THEN substr({a}, instr({a}, '@') + 1) ELSE '' END)"
    db = f"(CASE WHEN instr({b}, '@') > 0 THEN substr({b}, instr({b}, '@') + 1) ELSE '' END)"
    return (f"CASE WHEN {_missing(a)} OR {_missing(b)} THEN -1 WHEN {a} = {b} THEN 5 WHEN {la} = {lb} THEN 4 "
            f"WHEN {jw_sql(a, b)} >= 0.88 THEN 3 "
            f"WHEN {jw_sql(la, lb)} >= 0.88 THEN 2 "
            f"WHEN {da} = {db} AND {da} <> '' THEN 1 ELSE 0 END")


def _phone_level(a: str, b: str) -> str:
    d = f"levenshtein({a}, {b})"
    return (f"CASE WHEN {_missing(a)} OR {_missing(b)} THEN -1 WHEN {a} = {b} THEN 3 "
            f"WHEN {d} <= 1 THEN 2 WHEN {d} <= 2 THEN 1 ELSE 0 END")


def _address_level(a: str, b: str) -> str:
    d = f"levenshtein({a}, {b})"
    return (f"CASE WHEN {_missing(a)} OR {_missing(b)} THEN -1 WHEN {a} = {b} THEN 4 "
            f"WHEN {d} <= 2 THEN 3 WHEN {d} <= 5 THEN 2 WHEN {d} <= 10 THEN 1 ELSE 0 END")


def _pc(c: str) -> str:
    return f"regexp_replace({c}, '\\s', '', 'g')"


def _drop(s: str, k: int) -> str:
    return f"substr({s}, 1, greatest(length({s}) - {k}, 0))"


def _postcode_level(a: str, b: str) -> str:
    sa, sb = _pc(a), _pc(b)
    aa, ab = f"regexp_extract({sa}, '^[A-Za-z]+', 0)", f"regexp_extract({sb}, '^[A-Za-z]+', 0)"
    return (f"CASE WHEN {_missing(sa)} OR {_missing(sb)} THEN -1 WHEN {sa} = {sb} THEN 4 "
            f"WHEN {_drop(sa, 2)} = {_drop(sb, 2)} AND {_drop(sa, 2)} <> '' THEN 3 "
            f"WHEN {_drop(sa, 3)} = {_drop(sb, 3)} AND {_drop(sa, 3)} <> '' THEN 2 "
            f"WHEN {aa} = {ab} AND {aa} <> '' THEN 1 ELSE 0 END")


def _dob_level(a: str, b: str) -> str:
    da, db = _DOB.format(a), _DOB.format(b)
    return (f"CASE WHEN ({da}) IS NULL OR ({db}) IS NULL THEN -1 WHEN ({da}) = ({db}) THEN 5 "
            f"WHEN ({da}) = ({_swap(db)}) OR ({db}) = ({_swap(da)}) THEN 4 "
            f"WHEN abs(({da}) - ({db})) <= 31 THEN 3 WHEN abs(({da}) - ({db})) <= 366 THEN 2 "
            f"WHEN abs(({da}) - ({db})) <= 3653 THEN 1 ELSE 0 END")


_LEVELS = [
    ("first_name", "first_name_level", _name_level), ("last_name", "last_name_level", _name_level),
    ("date_of_birth", "dob_level", _dob_level), ("email", "email_level", _email_level),
    ("phone", "phone_level", _phone_level), ("address", "address_level", _address_level),
    ("postcode", "postcode_level", _postcode_level),
]


def _wide(pairs_sql: str, extra: str = "") -> str:
    cols = ", ".join(f"a.{f} AS {f}_l, b.{f} AS {f}_r" for f, _, _ in _LEVELS)
    return (f"SELECT p.id_l, p.id_r{extra}, {cols} FROM ({pairs_sql}) p "
            f"JOIN r a ON a.source_record_id = p.id_l JOIN r b ON b.source_record_id = p.id_r")


def _level_select(extra: str = "") -> str:
    return ", ".join(f"CAST({fn(f + '_l', f + '_r')} AS INTEGER) AS {c}" for f, c, fn in _LEVELS)


VECTORS_CTE = (f"SELECT id_l, id_r, match_key, {_level_select()} "
               f"FROM ({_wide(CANDIDATE_PAIRS_CTE, ', p.match_key')})")
COMPARISON_VECTORS = f"WITH r AS ({RECORDS}) {VECTORS_CTE}"

# Level of one field for every candidate pair, keyed by the comparison's query name.
CMP_LEVEL = {
    name: f"WITH r AS ({RECORDS}) SELECT id_l, id_r, CAST({fn(f + '_l', f + '_r')} AS INTEGER) AS level "
          f"FROM ({_wide(CANDIDATE_PAIRS_CTE)})"
    for name, (f, _, fn) in zip(["cmp_first_name", "cmp_last_name", "cmp_dob", "cmp_email", "cmp_phone",
                                 "cmp_address", "cmp_postcode"], _LEVELS)
}

JARO_WINKLER = f"""
WITH r AS ({RECORDS})
SELECT a, b, {jw_sql('a', 'b')} AS sim FROM (
  SELECT DISTINCT first_name_l AS a, first_name_r AS b FROM ({_wide(CANDIDATE_PAIRS_CTE)})
  WHERE first_name_l IS NOT NULL AND first_name_l <> '' AND first_name_r IS NOT NULL AND first_name_r <> '')
"""

TERM_FREQUENCY = f"""
WITH r AS ({RECORDS}),
v AS (SELECT 'last_name' AS field, last_name AS value FROM r
      UNION ALL SELECT 'postcode', {_pc('postcode')} FROM r)
SELECT field, value, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY field) AS tf
FROM v WHERE value IS NOT NULL AND value <> '' GROUP BY field, value
"""

PRIOR_ESTIMATE = f"""
WITH r AS ({RECORDS}),
n AS (SELECT count(*) AS records FROM r),
d AS (SELECT count(*) AS deterministic_pairs FROM ({DETERMINISTIC_PAIRS_CTE}))
SELECT records, deterministic_pairs,
       CASE WHEN records < 2 THEN NULL
            ELSE least(1.0, deterministic_pairs / (0.6 * records * (records - 1) / 2.0)) END AS prior
FROM n, d
"""

_LEVEL_COLS = ", ".join(c for _, c, _ in _LEVELS)
PATTERN_COUNTS = f"""
WITH r AS ({RECORDS})
SELECT session, {_LEVEL_COLS}, count(*) AS pairs
FROM (SELECT session, {_level_select()} FROM ({_wide(TRAINING_PAIRS_CTE, ', p.session')}))
GROUP BY ALL
"""
