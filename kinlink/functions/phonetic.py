"""Double Metaphone: codes of how a name sounds, after Philips (2000).

A name has a primary and an alternate code of at most four characters; names that share
one sound alike, such as Smith (SM0, XMT) and Schmidt (XMT, SMT).  The published rules are
the table ``RULES``: the first rule that matches at a position consumes its match and adds
its codes.  Conditions on the whole name are lower-case marks behind it (see ``_marked``),
which a rule asks for with ``(?=.*mark)``.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

LENGTH = 4

#: (letters with their context, primary code[, alternate code if it differs]); "0" is the sound of th.
RULES = [
    ("^(?:[GKP](?=N)|P(?=S)|W(?=R))", ""), ("^X", "S"), ("^[AEIOUY]", "A"), ("[AEIOUY]", ""),
    ("BB?", "P"),
    ("(?<=[^AEIOUY]A)CH(?=[^IE])", "K"), ("(?<=[BM]A)CH(?=ER)", "K"), ("^CA(?=ESAR)", "S"), ("CH(?=IA)", "K"),
    ("(?<=.)CH(?=AE)", "K", "X"), ("^CH(?=ARAC|ARIS|OR(?!E)|YM|EM)", "K"), ("CH(?=.*h)", "K"),
    ("(?<=OR)CH(?=ES|ID)", "K"), ("(?<=AR)CH(?=IT)", "K"), ("CH(?=[TS])", "K"), ("(?:^|(?<=[AOUE]))CH(?=[LRNMBHFVW ])", "K"),
    ("(?<=.)CH(?=.*m)", "K"), ("(?<=.)CH", "X", "K"), ("CH", "X"),
    ("(?<!WI)CZ", "S", "X"), ("CCI(?=A)", "X"), ("(?<=^A)CC(?!HU)[IEH]", "KS"), ("(?<=U)CCE(?=[ES])", "KS"),
    ("(?<!^M)CC(?!HU)[IEH]", "X"), ("(?<!^M)CC", "K"), ("C[KGQ]", "K"), ("CI(?=[OEA])", "S", "X"), ("C[IEY]", "S"),
    ("C(?!C[EI])[CKQ]", "K"), ("C", "K"),
    ("DG[IEY]", "J"), ("DG", "TK"), ("D[TD]?", "T"),
    ("FF?", "F"),
    ("(?<=[^AEIOUY])GH", "K"), ("^GH(?=I)", "J"), ("^GH", "K"), ("(?:(?<=[BHD].)|(?<=[BHD]..)|(?<=[BH]...))GH", ""),
    ("(?<=[CGLRT].U)GH", "F"), ("(?<=[^I])GH", "K"), ("GH", ""),
    ("(?<=^[AEIOUY])GN(?!.*s)", "KN", "N"), ("GN(?!EY)(?!.*s)", "N", "KN"), ("GN", "KN"), ("GL(?=I)(?!.*s)", "KL", "L"),
    ("^G(?=Y|E[SPBLYIR]|I[BLNE]).", "K", "J"), ("(?<![EI])G(?:E(?=R)|(?<![RO]G)Y)(?!.*d)", "K", "J"),
    ("(?:G[EIY]|(?<=[AO])GG(?=I))(?=.*h)", "K"), ("GE(?=T)", "K"), ("GI(?=ER )", "J"), ("G[EIY]|(?<=[AO])GG(?=I)", "J", "K"), ("GG?", "K"),
    ("(?:^|(?<=[AEIOUY]))H[AEIOUY]", "H"), ("H", ""),
    ("^J(?=OSE )", "H"), ("J(?=OSE)", "J", "H"), ("^JJ?", "J", "A"), ("(?<=[AEIOUY])J(?=[AO])(?!.*s)", "J", "H"),
    ("J(?= )", "J", ""), ("(?<![SKL])J(?![LTKSNMBZ])J?", "J"), ("JJ?", ""),
    ("KK?", "K"),
    ("(?<=I)LL(?=[OA] )|(?<=A)LL(?=E )|(?<=A)LL(?=E.*a)", "L", ""), ("LL?", "L"),
    ("(?<=U)MB(?= |ER)", "M"), ("MM?", "M"),
    ("NN?", "N"),
    ("PH", "F"), ("P[PB]?", "P"),
    ("QQ?", "K"),
    ("(?<!M[EA]IE)(?<=IE)R(?= )(?!.*s)", "", "R"), ("RR?", "R"),
    ("(?<=[IY])S(?=L)", ""), ("^S(?=UGAR)", "X", "S"), ("SH(?=EIM|OEK|OLM|OLZ)", "S"), ("SH", "X"),
    ("SI[OA](?!.*s)", "S", "X"), ("SI[OA]", "S"), ("^S(?=[MNLW])|SZ", "S", "X"),
    ("SCH(?=ER|EN)", "X", "SK"), ("SCH(?=OO|UY|ED|EM)", "SK"), ("^SCH(?![AEIOUYW])", "X", "S"), ("SCH", "X"), ("SC[IEY]", "S"), ("SC.", "SK"),
    ("(?<=[AO]I)S(?= )", "", "S"), ("S[SZ]?", "S"),
    ("TIO(?=N)|TIA|TCH", "X"), ("TH(?=[OA]M)", "T"), ("T(?:H|T(?=H))(?=.*h)", "T"), ("T(?:H|T(?=H))", "0", "T"), ("T[TD]?", "T"),
    ("VV?", "F"),
    ("WR", "R"), ("^WI[CT]Z", "ATS", "FFX"), ("^W(?=[AEIOUY])", "A", "F"), ("^W(?=H)", "A"),
    ("(?<=[AEIOUY])W(?= )|(?<=[EO])W(?=SK[IY])|W(?=.*h)", "", "F"), ("WI[CT]Z", "TS", "FX"), ("W", ""),
    ("(?:(?<=[IE]AU)|(?<=[AO]U))X(?= )", ""), ("X[CX]?", "KS"),
    ("ZH", "J"), ("ZZ(?=[OIA])|(?<=[^T])ZZ?(?=.*s)", "S", "TS"), ("ZZ?", "S"),
]
_RULES = [(re.compile(pattern), codes[0], codes[-1]) for pattern, *codes in RULES]

#: Marks of whole names: Slavic or Germanic, Sch-, Mc-, names like Danger, and endings of Spanish names.
_MARKS = {"s": re.compile("W|K|CZ"), "h": re.compile("^SCH"), "m": re.compile("^MC"), "d": re.compile("^[DRM]ANGER"), "a": re.compile("[AO]S?$")}


def plain_letters(name: str) -> str:
    """A-Z of a name in upper case, accents taken off their letters."""
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    return re.sub("[^A-Z]", "", bare.upper())


def _marked(word: str) -> str:
    return f"{word} {''.join(mark for mark, found in _MARKS.items() if found.search(word))}"


@lru_cache(maxsize=100_000)
def double_metaphone(name: str) -> tuple[str, str]:
    """Primary and alternate code of a name; both empty if it has no letters that sound."""
    word = plain_letters(name)
    text, at, primary, alternate = _marked(word), 0, "", ""
    while at < len(word) and min(len(primary), len(alternate)) < LENGTH:
        found, first, second = next((m, a, b) for rule, a, b in _RULES if (m := rule.match(text, at)))
        primary, alternate, at = primary + first, alternate + second, found.end()
    return primary[:LENGTH], alternate[:LENGTH]


@pandas_udf(ArrayType(StringType()))
def sound_codes(names: pd.Series) -> pd.Series:
    """The distinct non-empty codes of each name; none for a null.

    Names repeat, so each Python worker remembers the codes of the last 100,000 names."""
    return names.map(lambda n: sorted({*double_metaphone(n)} - {""}) if isinstance(n, str) else [])
