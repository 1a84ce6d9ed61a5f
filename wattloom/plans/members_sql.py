"""DuckDB reference queries for the community member plans."""

from wattloom.plans.common_sql import strip

_ACCOUNTS = f"""
cleaned AS (
    SELECT member_id, community, updated_at, lower({strip("email")}) AS email, {strip("full_name")} AS full_name,
           {strip("phone")} AS phone, {strip("street")} AS street, {strip("zip")} AS zip
    FROM community_members
),
accounts AS (SELECT * FROM cleaned WHERE email IS NOT NULL),
users AS (SELECT email, list_sort(list(DISTINCT community)) AS names, count(*) AS accounts FROM accounts GROUP BY ALL),
communities AS (SELECT DISTINCT community FROM accounts)"""


def _latest_non_null_sql(detail: str) -> str:
    order_by_latest = "ORDER BY updated_at DESC NULLS LAST, member_id DESC"
    return (
        f"first({detail} {order_by_latest}) FILTER ({detail} IS NOT NULL) AS {detail}"
    )


MEMBER_OVERLAP_REPORT = f"""
WITH {_ACCOUNTS},
memberships AS (
    SELECT 'all' AS section, 'all' AS label, len(names) = (SELECT count(*) FROM communities) AS in_each
    FROM users
    UNION ALL
    SELECT 'pair', a.community || '+' || b.community, list_has_all(names, [a.community, b.community])
    FROM communities a JOIN communities b ON a.community < b.community
    JOIN users ON list_has_any(names, [a.community, b.community])
),
zips AS (SELECT zip, count(DISTINCT email) AS users FROM accounts WHERE zip IS NOT NULL GROUP BY ALL)
SELECT section, label, count(*) FILTER (in_each) AS users, 100 * avg(in_each::INT) AS percent, NULL::INT AS position
FROM memberships GROUP BY ALL
UNION ALL
SELECT 'zip', zip, users, NULL, (row_number() OVER (ORDER BY users DESC, zip))::INT AS position
FROM zips QUALIFY position <= 10
"""

OVERLAP_VENN_REGIONS = f"""
WITH {_ACCOUNTS}
SELECT array_to_string(names, '+') AS communities, count(*) AS users, sum(accounts)::BIGINT AS accounts,
       100 * count(*) / (SELECT count(*) FROM users) AS percent
FROM users GROUP BY names
"""

OVERLAP_BY_ZIP = f"""
WITH {_ACCOUNTS}
SELECT zip, count(*) AS users, count(*) FILTER (len(names) > 1) AS in_several,
       count(*) FILTER (len(names) = (SELECT count(*) FROM communities)) AS in_all,
       100 * avg((len(names) > 1)::INT) AS percent_several
FROM (SELECT DISTINCT zip, email FROM accounts WHERE zip IS NOT NULL) JOIN users USING (email) GROUP BY zip
"""

MEMBER_IDENTITY_GROUPS = f"""
WITH RECURSIVE {_ACCOUNTS},
phones AS (
    SELECT member_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM cleaned WHERE regexp_matches(phone, '[1-9]')
),
links AS (
    SELECT a.member_id AS source, b.member_id AS target FROM accounts a JOIN accounts b USING (email)
    UNION
    SELECT a.member_id, b.member_id FROM phones a JOIN phones b USING (digits)
),
reached AS (
    SELECT member_id, member_id AS other FROM cleaned
    UNION
    SELECT member_id, target FROM reached JOIN links ON other = source
)
SELECT reached.member_id, min(other) AS person_id, count(*) AS accounts, count(DISTINCT community) AS communities
FROM reached JOIN cleaned ON other = cleaned.member_id GROUP BY ALL
"""

UNIFIED_USER_MERGE = f"""
WITH {_ACCOUNTS}
SELECT email, {", ".join(map(_latest_non_null_sql, ["full_name", "phone", "street", "zip"]))},
       count(*) AS accounts, string_agg(DISTINCT community, '+' ORDER BY community) AS communities
FROM accounts GROUP BY email
"""

# DuckDB's levenshtein counts bytes, so check for a single edit by removing a character from one or both names.
MEMBER_NEAR_MATCHES = f"""
WITH {_ACCOUNTS},
pairs AS (
    SELECT a.member_id AS member_a, b.member_id AS member_b, zip, lower(a.full_name) AS x, lower(b.full_name) AS y
    FROM cleaned a JOIN cleaned b USING (zip)
    WHERE a.member_id < b.member_id AND a.community != b.community AND (a.email = b.email) IS NOT TRUE
      AND levenshtein(lower(a.full_name), lower(b.full_name)) <= 4
)
SELECT member_a, member_b, zip, (x != y)::INT AS distance FROM pairs
WHERE list_bool_or([
    x[:i - 1] || x[i + 1:] IN (y, y[:i - 1] || y[i + 1:]) OR x = y[:i - 1] || y[i + 1:]
    FOR i IN generate_series(1, greatest(length(x), length(y)))
])
"""
