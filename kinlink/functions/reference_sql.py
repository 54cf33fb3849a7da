"""Reference SQL (DuckDB dialect) for the field standardisers."""

from kinlink.functions.standardise import STREET_TYPES
from kinlink.sources.reference_sql import RECORDS


def _address(c: str) -> str:
    out = c
    for long_form, short_form in STREET_TYPES:
        out = f"regexp_replace({out}, '(^|[^\\pL]){long_form}([^\\pL]|$)', '\\1{short_form}\\2', 'g')"
    return out


_NAME = "nullif(regexp_replace(lower(nfc_normalize({0})), '[^\\pL]', '', 'g'), '')"
_PHONE = ("nullif(CASE WHEN starts_with(translate(phone, ' ()-', ''), '+44') "
          "THEN '0' || substr(translate(phone, ' ()-', ''), 4) ELSE translate(phone, ' ()-', '') END, '')")
_POSTCODE = "nullif(upper(regexp_replace(postcode, '\\s', '', 'g')), '')"
_DOB = ("CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) END")
_EMAIL = "nullif(lower(trim(email)), '')"

STD_PHONE = f"WITH r AS ({RECORDS}) SELECT source_record_id, {_PHONE} AS phone_std FROM r"
STD_POSTCODE = f"WITH r AS ({RECORDS}) SELECT source_record_id, {_POSTCODE} AS postcode_std FROM r"
STD_ADDRESS = f"WITH r AS ({RECORDS}) SELECT source_record_id, {_address('address')} AS address_std FROM r"
STD_NAME = (f"WITH r AS ({RECORDS}) SELECT source_record_id, {_NAME.format('first_name')} AS first_name_std, "
            f"{_NAME.format('last_name')} AS last_name_std FROM r")
STD_NICKNAME = f"""
WITH r AS ({RECORDS}),
n AS (SELECT source_record_id, {_NAME.format('first_name')} AS n FROM r),
d AS (SELECT DISTINCT nickname, canonical_name FROM nicknames)
SELECT source_record_id, coalesce(d.canonical_name, n.n) AS first_name_canonical
FROM n LEFT JOIN d ON d.nickname = n.n
"""
STD_DOB = f"""
WITH r AS ({RECORDS}), p AS (SELECT source_record_id, {_DOB} AS dob_date FROM r)
SELECT source_record_id, dob_date,
       CASE WHEN dob_date IS NOT NULL AND day(dob_date) <= 12 AND day(dob_date) <> month(dob_date)
            THEN make_date(year(dob_date), day(dob_date), month(dob_date)) END AS dob_swapped
FROM p
"""
STD_EMAIL = f"""
WITH r AS ({RECORDS}), e AS (SELECT source_record_id, {_EMAIL} AS email_std FROM r)
SELECT source_record_id, email_std, split_part(email_std, '@', 1) AS email_local,
       CASE WHEN instr(email_std, '@') > 0 THEN substr(email_std, instr(email_std, '@') + 1) END AS email_domain
FROM e
"""
STANDARDISE_RECORDS = f"""
WITH r AS ({RECORDS})
SELECT source_record_id, subsidiary, record_type, {_NAME.format('first_name')} AS first_name_std,
       {_NAME.format('last_name')} AS last_name_std, {_DOB} AS dob_date, {_EMAIL} AS email_std,
       {_PHONE} AS phone_std, {_address('address')} AS address_std,
       nullif(trim(regexp_replace(city, '\\s+', ' ', 'g')), '') AS city, {_POSTCODE} AS postcode_std
FROM r
"""

_FIELDS = ["first_name", "last_name", "date_of_birth", "email", "phone", "address", "city", "postcode"]
NULL_PROFILE = f"WITH r AS ({RECORDS}) " + " UNION ALL ".join(
    f"SELECT subsidiary, '{f}' AS field, count(*) AS records, "
    f"CAST(count(*) FILTER (WHERE {f} IS NULL OR trim({f}) = '') AS BIGINT) AS missing, "
    f"count(*) FILTER (WHERE {f} IS NULL OR trim({f}) = '') / count(*) AS missing_share "
    f"FROM r GROUP BY subsidiary" for f in _FIELDS)
