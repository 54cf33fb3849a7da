"""Personal data in texts by weak supervision.

Patterns propose spans: e-mail and IP addresses, payment cards, phone numbers,
national numbers, bank accounts and secrets such as access tokens.  Three labelers
then vote on each span or abstain: its exact form, a gazetteer of known beginnings
and endings, and the words before it.  Expectation-maximisation estimates from the
agreement of the votes how far each labeler can be trusted with each kind, and its
verdicts train a classifier that decides about the spans.

Spans of the base kinds that pass their own check (number ranges, digit counts, check
digit) are always reported; the classifier decides only about the other kinds.
Positions count characters from 0, and an end is the first position after a span.

The texts are read once, in SQL expressions alone.  Training sees how often each
combination of votes and features comes, a table of bounded size.  Null and empty texts
have no spans.  Repeated rows are treated alike.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kinlink.session import cut_lineage

#: What is always reported, in the order of the result.  A match ends where the
#: next may begin, and no pattern reads a character more than a few times.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What the classifier decides about.
OTHER = {
    "local_phone": r"(?<!\+[0-9]{1,3} ?)\([0-9]{2,5}\) ?[0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9])",
    "national_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "bank_account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{20,}+",
}
#: A text without this character can't hold the kind.
NEEDS = {"email": "@", "phone": "+", "local_phone": "("}
KINDS = [*BASE, *OTHER]

#: The exact form that a span of a kind usually has.
FORMS = {
    "email": r"^[A-Za-z0-9][A-Za-z0-9._%+-]*@.*\.[A-Za-z]{2,}$", "ip": r"^(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*)){3}$",
    "card": r"^([0-9]{13,19}|[0-9]{4}([ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})$", "phone": r"^\+[0-9]{1,3}[ (-].*$",
    "local_phone": r"^\([0-9]{3}\) ?[0-9]{3}[ -][0-9]{4}$", "national_number": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
    "bank_account": r"^[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,26}$", "secret": r"^([0-9a-f]{32,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{24,})$",
}
#: Known beginnings or endings: mail domains, private networks, card issuers, calling
#: codes, area codes, countries with long account numbers, prefixes of access tokens.
GAZETTEER = {
    "email": r"\.(com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl)$", "ip": r"^(10|127|169\.254|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\.",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)", "phone": r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "local_phone": r"^\((0|[2-9][0-9]{2}\))", "national_number": r"^[0-8]",
    "bank_account": r"^(AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|HU|IE|IT|LU|NL|NO|PL|PT|RO|SE)",
    "secret": r"^(AKIA|ASIA|AIza|gh[pousr]_|glpat-|sk[_-]|pk[_-]|xox[abprs]-|eyJ)",
}
#: Words that announce a kind.
CONTEXT = {
    "email": "mail|contact|write|from|to", "ip": "ip|host|server|address|from|login", "card": "card|visa|mastercard|amex|pay|credit|debit",
    "phone": "phone|tel|call|fax|mobile|cell|contact", "local_phone": "phone|tel|call|fax|mobile|cell|contact",
    "national_number": "ssn|social|security|tax", "bank_account": "iban|account|bank|transfer",
    "secret": "token|key|secret|password|passwd|pwd|auth|bearer|credential|api",
}
LABELERS = ("form", "gazetteer", "context")
#: Characters before a span that the context labeler reads, and pairs that one step sums.
BEFORE, BLOCK = 40, 256
MARK = "\x01"


def _case(by_kind: dict[str, str]) -> str:
    """SQL text that picks a pattern by ``x.kind``."""
    quoted = {k: v.replace("\\", "\\\\").replace("'", "\\'") for k, v in by_kind.items()}
    return "case x.kind " + " ".join(f"when '{k}' then '{v}'" for k, v in quoted.items()) + " end"


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


#: The checks of the base kinds.  The card's check digit doubles every second digit from the right.
CHECKS = {
    "email": "true",
    "ip": "forall(split(x.value, '[.]'), p -> length(ltrim('0', p)) < 4 and cast(right(p, 4) as int) <= 255)",
    "card": f"exists(array({_digits('x.value')}), d -> length(d) between 13 and 19 and aggregate(sequence(1, length(d)), 0, "
            "(sum, i) -> sum + int(substring(d, -i, 1)) * if(i % 2 = 0, 2, 1) - "
            "if(i % 2 = 0 and substring(d, -i, 1) > '4', 9, 0)) % 10 = 0)",
    "phone": f"length({_digits('x.value')}) between 9 and 15",
}


def spans_of(texts: DataFrame, carry: Sequence[str]) -> DataFrame:
    """The columns ``carry`` and ``spans``: kind, start, end, value and the text before.

    ``texts`` has the text in ``_text``.  Marks around each match cut the text into gaps
    and matches; their lengths add up to positions, block by block, so that a text with very
    many matches takes no longer for each."""
    kept = [F.col(f"`{c}`") for c in carry]
    marked: list[Column] = []
    for kind, pattern in {**BASE, **OTHER}.items():
        cut = F.split(F.regexp_replace("_text", pattern, f"{MARK}$0{MARK}"), MARK, -1)
        if kind in NEEDS:
            cut = F.when(F.contains(F.col("_text"), F.lit(NEEDS[kind])), cut)
        marked.append(cut.alias(kind))
    parts = texts.select(*kept, *marked)
    pairs = parts.select(*kept, *[F.expr(
        f"if(size({k}) > 1, transform(sequence(0, size({k}) div 2 - 1), i -> struct(length({k}[2 * i]) as gap, "
        f"right({k}[2 * i], {BEFORE}) as before, {k}[2 * i + 1] as value)), array())").alias(k) for k in KINDS])
    blocks = pairs.select(*kept, *[F.expr(
        f"if(size({k}) > 0, transform(sequence(0, (size({k}) - 1) div {BLOCK}), b -> slice({k}, b * {BLOCK} + 1, {BLOCK})), "
        "array())").alias(k) for k in KINDS])
    one = "struct<kind: string, start: int, end: int, value: string, before: string>"
    found = []
    for k in KINDS:
        step = (f"(a, p) -> struct(a.at + p.gap + length(p.value) as at, array_append(a.out, struct('{k}' as kind, "
                "a.at + p.gap as start, a.at + p.gap + length(p.value) as end, p.value as value, p.before as before)) as out)")
        found.append(
            f"flatten(transform(aggregate({k}, array(struct(0 as at, cast(array() as array<{one}>) as out)), (all, block) -> "
            f"array_append(all, aggregate(block, struct(element_at(all, -1).at as at, cast(array() as array<{one}>) as out), {step}))), "
            "b -> b.out))")
    spans = blocks.select(*kept, F.expr(f"concat({', '.join(found)})").alias("spans"))
    checks = " ".join(f"when '{k}' then {check}" for k, check in CHECKS.items())
    return spans.withColumn("spans", F.expr(f"filter(spans, x -> case x.kind {checks} else true end)"))


def voted(spans: DataFrame) -> DataFrame:
    """Replace value and text before by the votes (1 yes, 0 no, -1 abstained) and features."""
    context = _case({k: rf"(?i)\b({words})[a-z]*\b[^a-z0-9]*([a-z]+[^a-z0-9]*){{0,2}}$" for k, words in CONTEXT.items()})
    return spans.withColumn("spans", F.expr(
        "transform(spans, x -> struct(x.kind as kind, x.start as start, x.end as end, "
        f"int(x.value rlike {_case(FORMS)}) as form, if(x.value rlike {_case(GAZETTEER)}, 1, -1) as gazetteer, "
        f"if(x.before rlike {context}, 1, if(trim(x.before) = '', -1, 0)) as context, "
        "int(least(5, floor(log2(x.end - x.start)))) as size, int(x.before rlike '[\"\\'=:]\\\\s*$') as assigned))"))


def reliabilities(counts: Sequence[Row], rounds: int = 50) -> dict[tuple, float]:
    """How likely each (kind, votes) is personal data, by expectation-maximisation.

    Labelers start out as right in four of five votes."""
    kinds = {r["kind"] for r in counts}
    share = dict.fromkeys(kinds, 0.5)
    trust = {(k, name, y, v): 0.8 if v == y else 0.2 for k in kinds for name in LABELERS for y in (0, 1) for v in (0, 1)}
    belief: dict[tuple, float] = {}
    for _ in range(rounds):
        for r in counts:
            odds = math.log(share[r["kind"]]) - math.log(1 - share[r["kind"]])
            for name in LABELERS:
                if r[name] >= 0:
                    odds += math.log(trust[r["kind"], name, 1, r[name]]) - math.log(trust[r["kind"], name, 0, r[name]])
            belief[(r["kind"], *(r[n] for n in LABELERS))] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        for k in kinds:
            own = [(r, r["n"], belief[(k, *(r[n] for n in LABELERS))]) for r in counts if r["kind"] == k]
            total = sum(n for _, n, _ in own)
            share[k] = (sum(n * p for _, n, p in own) + 2) / (total + 4)
            for name in LABELERS:
                for y in (0, 1):
                    # a few imagined votes keep a labeler from being turned round or taken as certain
                    got = {v: sum(n * (p if y else 1 - p) for r, n, p in own if r[name] == v) + (8 if v == y else 2) for v in (0, 1)}
                    for v in (0, 1):
                        trust[k, name, y, v] = got[v] / (got[0] + got[1])
    return belief


FEATURES = ("kind", *LABELERS, "size", "assigned")


def train(counts: Sequence[Row], belief: dict[tuple, float], steps: int = 300, rate: float = 0.5) -> dict[tuple, float]:
    """Weights of a logistic classifier over (feature, value), fitted to the beliefs."""
    total = sum(r["n"] for r in counts) or 1
    rows = [([(f, r[f]) for f in FEATURES], r["n"] / total, belief[(r["kind"], *(r[n] for n in LABELERS))]) for r in counts]
    weight = {key: 0.0 for keys, _, _ in rows for key in keys}
    squares = dict.fromkeys(weight, 1e-8)
    for _ in range(steps):
        slope = {key: 1e-4 * w for key, w in weight.items()}
        for keys, n, target in rows:
            error = 1 / (1 + math.exp(-sum(weight[k] for k in keys))) - target
            for k in keys:
                slope[k] += n * error
        for k, s in slope.items():
            squares[k] += s * s
            weight[k] -= rate * s / math.sqrt(squares[k])
    return weight


def find(docs: DataFrame, carry: Sequence[str], text_column: str = "text") -> DataFrame:
    """The columns ``carry`` of ``docs`` and ``spans``: (kind, start, end), by kind as
    listed in ``KINDS`` and then by start."""
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    kept = [c for c in carry if c != "spans"]
    # no pattern matches a control character, so another one may stand in for the mark
    texts = docs.select(*[F.col(f"`{c}`") for c in kept], F.translate(text, MARK, "\x02").alias("_text"))
    stored = cut_lineage(voted(spans_of(texts, kept)))
    counts = (stored.select(F.explode("spans").alias("s")).groupBy(*[F.col(f"s.{f}").alias(f) for f in FEATURES])
              .agg(F.count(F.lit(1)).alias("n")).collect())
    weights = train(counts, reliabilities(counts))
    base = ", ".join(f"'{k}'" for k in BASE)
    score = " + ".join(
        f"case x.{f} " + " ".join(f"when {v!r} then {w!r}D" for (g, v), w in sorted(weights.items(), key=str) if g == f) + " else 0D end"
        for f in FEATURES) if weights else "0D"
    return stored.select(*[F.col(f"`{c}`") for c in kept], F.expr(
        f"transform(filter(spans, x -> x.kind in ({base}) or {score} >= 0), x -> struct(x.kind, x.start, x.end))").alias("spans"))
