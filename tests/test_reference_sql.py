"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Run on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from kinlink.functions import reference_sql as fsql
from kinlink.operators import reference_sql as osql
from kinlink.plans import jobs
from kinlink.sources import reference_sql as ssql

from .conftest import assert_same_rows, duck, rows_of, sql_rows

CASES = {
    "ingest_records": ssql.INGEST_RECORDS,
    "linkage_pool": ssql.LINKAGE_POOL,
    "payroll_by_subsidiary": ssql.PAYROLL_BY_SUBSIDIARY,
    "products_by_subsidiary": ssql.PRODUCTS_BY_SUBSIDIARY,
    "full_bundle_people": ssql.FULL_BUNDLE_PEOPLE,
    "record_change_log": ssql.RECORD_CHANGE_LOG,
    "feed_validation_report": ssql.FEED_VALIDATION_REPORT,
    "candidate_pairs": osql.CANDIDATE_PAIRS,
    "deterministic_pairs": osql.DETERMINISTIC_PAIRS,
    "training_pairs": osql.TRAINING_PAIRS,
    "block_report": osql.BLOCK_REPORT,
    "comparison_vectors": osql.COMPARISON_VECTORS,
    "jaro_winkler": osql.JARO_WINKLER,
    "term_frequency": osql.TERM_FREQUENCY,
    "prior_estimate": osql.PRIOR_ESTIMATE,
    "pattern_counts": osql.PATTERN_COUNTS,
    "std_phone": fsql.STD_PHONE,
    "std_postcode": fsql.STD_POSTCODE,
    "std_address": fsql.STD_ADDRESS,
    "std_name": fsql.STD_NAME,
    "std_nickname": fsql.STD_NICKNAME,
    "std_dob": fsql.STD_DOB,
    "std_email": fsql.STD_EMAIL,
    "standardise_records": fsql.STANDARDISE_RECORDS,
    "null_profile": fsql.NULL_PROFILE,
}
CASES.update(osql.BLOCK_PAIRS)
CASES.update(osql.CMP_LEVEL)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    got = rows_of(getattr(jobs, name)(spark, folder))
    want = sql_rows(duck(folder), CASES[name])
    assert_same_rows(got, want)
