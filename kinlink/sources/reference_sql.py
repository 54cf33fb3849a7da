"""Reference SQL (DuckDB dialect) for the feed and records queries.

Each constant is a complete query over the feed tables registered as views
under their names.  Tests run it beside the Spark job and compare rows.
``RECORDS`` is the records table; the other constants embed it as ``r``.
"""

RECORD_COLUMN_LIST = (
    "source_record_id, person_index, subsidiary, record_type, employee_id, account_id, first_name, "
    "last_name, date_of_birth, email, phone, address, city, postcode, annual_salary, bonus, balance, "
    "currency, extracted_at")

# Both feeds in the records layout, record types normalised, nothing dropped.
UNIFIED_FEEDS = """
SELECT source_record_id, person_index, subsidiary, 'PAYROLL' AS record_type, employee_id,
       CAST(NULL AS VARCHAR) AS account_id, first_name, last_name, date_of_birth, email, phone, address,
       city, postcode, annual_salary, bonus, CAST(NULL AS DECIMAL(18,2)) AS balance, currency, extracted_at
FROM payroll_feed
UNION ALL
SELECT source_record_id, person_index, subsidiary, upper(trim(record_type)) AS record_type,
       CAST(NULL AS VARCHAR), account_id, first_name, last_name, date_of_birth, email, phone, address,
       city, postcode, CAST(NULL AS DECIMAL(18,2)), CAST(NULL AS DECIMAL(18,2)), balance, currency,
       extracted_at
FROM product_feed
"""

RECORDS = f"""
SELECT {RECORD_COLUMN_LIST}
FROM ({UNIFIED_FEEDS}) u
WHERE record_type IN ('PAYROLL', 'CURRENT_ACCOUNT', 'SAVINGS_ACCOUNT', 'INVESTMENT', 'MORTGAGE')
QUALIFY row_number() OVER (PARTITION BY source_record_id ORDER BY extracted_at DESC) = 1
"""

INGEST_RECORDS = RECORDS

LINKAGE_POOL = f"""
WITH r AS ({RECORDS})
SELECT source_record_id, subsidiary, first_name, last_name, date_of_birth, email, phone, address, city, postcode
FROM r
"""

PAYROLL_BY_SUBSIDIARY = f"""
WITH r AS ({RECORDS})
SELECT subsidiary, count(*) AS records FROM r WHERE record_type = 'PAYROLL' GROUP BY subsidiary
"""

PRODUCTS_BY_SUBSIDIARY = f"""
WITH r AS ({RECORDS})
SELECT subsidiary, count(*) AS records FROM r WHERE record_type <> 'PAYROLL' GROUP BY subsidiary
"""

FULL_BUNDLE_PEOPLE = f"""
WITH r AS ({RECORDS})
SELECT person_index, count(*) FILTER (WHERE record_type = 'PAYROLL') AS payroll_records,
       count(*) AS records, count(DISTINCT first_name) AS first_names
FROM r GROUP BY person_index
HAVING count(*) FILTER (WHERE record_type = 'PAYROLL') >= 3
   AND count(DISTINCT first_name) >= 2
   AND bool_or(record_type = 'CURRENT_ACCOUNT') AND bool_or(record_type = 'SAVINGS_ACCOUNT')
   AND bool_or(record_type = 'INVESTMENT') AND bool_or(record_type = 'MORTGAGE')
"""


def _change_log(feed: str, cols: list[str]) -> str:
    first = ", ".join(f"'{c}': {c}" for c in cols)
    checks = ", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in cols)
    return f"""
    SELECT source_record_id, versions, first_extracted_at, last_extracted_at,
           list_filter([{checks}], lambda x: x IS NOT NULL) AS changed_fields
    FROM (SELECT source_record_id, count(*) AS versions, min(extracted_at) AS first_extracted_at,
                 max(extracted_at) AS last_extracted_at,
                 arg_min({{{first}}}, extracted_at) AS f, arg_max({{{first}}}, extracted_at) AS l
          FROM (SELECT DISTINCT * FROM {feed}) d GROUP BY source_record_id HAVING count(*) >= 2) t
    """


_PAYROLL_COLS = ["person_index", "subsidiary", "employee_id", "first_name", "last_name", "date_of_birth",
                 "email", "phone", "address", "city", "postcode", "annual_salary", "bonus", "currency"]
_PRODUCT_COLS = ["person_index", "subsidiary", "record_type", "account_id", "first_name", "last_name",
                 "date_of_birth", "email", "phone", "address", "city", "postcode", "balance", "currency"]

RECORD_CHANGE_LOG = (_change_log("payroll_feed", _PAYROLL_COLS) + " UNION ALL "
                     + _change_log("product_feed", _PRODUCT_COLS))


def _validation(feed: str, name: str, amount: str, type_check: str | None) -> str:
    blank = "({0} IS NULL OR trim({0}) = '')"
    contact = " AND ".join(blank.format(c) for c in ["email", "phone", "address"])
    bad_dob = ("NOT coalesce(regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
               "AND try_strptime(date_of_birth, '%Y-%m-%d') IS NOT NULL, false)")
    checks = [
        ("repeated_row", "copies - 1"),
        ("superseded_version", "CASE WHEN extracted_at < latest THEN 1 ELSE 0 END"),
        ("unparsable_dob", f"CASE WHEN {bad_dob} THEN copies ELSE 0 END"),
        ("missing_amount", f"CASE WHEN {amount} IS NULL THEN copies ELSE 0 END"),
        ("missing_contact", f"CASE WHEN {contact} THEN copies ELSE 0 END"),
    ]
    if type_check:
        checks.append(("unknown_record_type", f"CASE WHEN {type_check} THEN copies ELSE 0 END"))
    unions = " UNION ALL ".join(
        f"SELECT '{name}' AS feed, subsidiary, '{c}' AS check_name, CAST(sum({e}) AS BIGINT) AS failing_rows "
        f"FROM g GROUP BY subsidiary" for c, e in checks)
    return f"""
    SELECT * FROM (
      WITH d AS (SELECT *, count(*) AS copies FROM {feed} GROUP BY ALL),
           g AS (SELECT *, max(extracted_at) OVER (PARTITION BY source_record_id) AS latest FROM d)
      {unions}) x WHERE failing_rows > 0
    """


FEED_VALIDATION_REPORT = (
    _validation("payroll_feed", "payroll", "annual_salary", None) + " UNION ALL " +
    _validation("product_feed", "product", "balance",
                "(record_type IS NULL OR upper(trim(record_type)) NOT IN "
                "('CURRENT_ACCOUNT', 'SAVINGS_ACCOUNT', 'INVESTMENT', 'MORTGAGE'))"))
