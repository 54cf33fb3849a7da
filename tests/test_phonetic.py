"""Sound codes against published ones, and pairs against all pairs in plain Python."""

from __future__ import annotations

import random
from datetime import date
from itertools import combinations

import pytest

from kinlink.functions.phonetic import double_metaphone
from kinlink.operators import blocking
from kinlink.operators.phonetic import phonetic_pairs

CODES = {
    "Smith": "SM0 XMT", "Schmidt": "XMT SMT", "Snider": "SNTR XNTR", "Schneider": "XNTR SNTR", "Schwartz": "XRTS XFRT", "Thomas": "TMS TMS",
    "Michael": "MKL MXL", "Caesar": "SSR SSR", "Chianti": "KNT KNT", "Chemistry": "KMST KMST", "Chorus": "KRS KRS", "Orchestra": "ARKS ARKS",
    "Wachtler": "AKTL FKTL", "McHugh": "MK MK", "Czerny": "SRN XRN", "Focaccia": "FKX FKX", "Bellocchio": "PLX PLX", "Bacchus": "PKS PKS",
    "Accident": "AKST AKST", "Edge": "AJ AJ", "Edgar": "ATKR ATKR", "Ghislane": "JLN JLN", "Hugh": "H H", "Laugh": "LF LF", "Cagney": "KKN KKN",
    "Tagliaro": "TKLR TLR", "Biaggi": "PJ PK", "Jose": "HS HS", "Yankelovich": "ANKL ANKL", "Jankelowicz": "JNKL ANKL", "Cabrillo": "KPRL KPR",
    "Gallegos": "KLKS KKS", "Dumb": "TM TM", "Campbell": "KMPL KMPL", "Rogier": "RJ RJR", "Hochmeier": "HKMR HKMR", "Island": "ALNT ALNT",
    "Carlisle": "KRLL KRLL", "Sugar": "XKR SKR", "School": "SKL SKL", "Schenker": "XNKR SKNK", "Schlesinger": "XLSN SLSN", "Resnais": "RSN RSNS",
    "Artois": "ART ARTS", "Wasserman": "ASRM FSRM", "Vasserman": "FSRM FSRM", "Arnow": "ARN ARNF", "Arnoff": "ARNF ARNF", "Filipowicz": "FLPT FLPF",
    "Breaux": "PR PR", "Zhao": "J J", "Xavier": "SF SFR", "Knuth": "N0 NT", "Wright": "RT RT", "Psmith": "SM0 SMT", "Müller": "MLR MLR", "o'Brien": "APRN APRN", "": " ", "陈": " ",
}


@pytest.mark.parametrize("name", CODES)
def test_published_codes(name):
    assert " ".join(double_metaphone(name)) == CODES[name]


@pytest.mark.parametrize("hot", [2000, 5])
def test_pairs(spark, monkeypatch, hot):
    monkeypatch.setattr(blocking, "SALT_ROWS", hot)
    rng = random.Random(3)
    last = ["smith", "schmidt", "smyth", "müller", "muller", "jankelowicz", "yankelovich", "陈", None]
    first = ["jon", "john", "joan", "peter", "h", None]
    rows = [(f"R{k:03}", rng.choice(first), rng.choice(last), rng.choice([date(1980, 1, 2), date(1980, 2, 1), None])) for k in range(120)]
    codes = lambda name: {*double_metaphone(name or "")} - {""}
    want = []
    for a, b in combinations(rows, 2):
        if a[3] and a[3] == b[3] and codes(a[2]) & codes(b[2]):
            known = codes(a[1]) and codes(b[1])
            want.append((a[0], b[0], a[2] == b[2], bool(codes(a[1]) & codes(b[1])) if known else None))
    table = spark.createDataFrame(rows, "source_record_id string, first_name_std string, last_name_std string, dob_date date")
    assert sorted(map(tuple, phonetic_pairs(table).collect())) == want and len(want) > 100
    assert phonetic_pairs(table.limit(0)).count() == 0
