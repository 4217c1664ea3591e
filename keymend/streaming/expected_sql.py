"""DuckDB batch queries that define each stream's expected result once all input is processed."""

from keymend.plans.addresses.expected_sql import WITH_KEYS
from keymend.plans.directory.expected_sql import WITH_EMPLOYEES
from keymend.plans.groups.expected_sql import WITH_MEMBERSHIPS
from keymend.plans.ledger.expected_sql import WITH_MAPPING
from keymend.plans.logins.expected_sql import WITH_CHECKED_USERS

STREAM_LEDGER_REMAP = f"""{WITH_MAPPING}
SELECT line_id, doc_id, account_index AS old_index, result AS account_index, amount FROM moved
"""

STREAM_LEDGER_MERGE = f"""{WITH_MAPPING}
SELECT doc_id, result AS account_index,
    CASE WHEN count(amount) = count(*) THEN sum(amount) END AS amount,
    count(*) AS line_count, max(loaded_at) AS last_loaded_at
FROM moved WHERE doc_id IS NOT NULL GROUP BY doc_id, result HAVING bool_or(mapped)
"""

STREAM_RETIRED_POSTINGS = f"""{WITH_MAPPING}
SELECT CAST(posted_at AS DATE) AS day, account_index AS old_index, result AS new_index,
    count(*) AS line_count, coalesce(sum(abs(amount)), 0) AS gross_amount,
    count(*) FILTER (loaded_at > posted_at + INTERVAL 24 HOUR) AS late_lines
FROM moved WHERE mapped AND posted_at IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_ADDRESS_LINKS = f"""{WITH_KEYS}
SELECT address_id, coalesce(min(object_id), civic.gis_object_id) AS gis_object_id,
    count(object_id) > 0 AS matched
FROM civic LEFT JOIN gis USING (k) GROUP BY address_id, civic.gis_object_id
"""

STREAM_POSITION_DIRECTORY = f"""{WITH_EMPLOYEES}
SELECT emp_no, login_name, position_code, effective_at,
    (SELECT min(dn) FROM entries WHERE is_user AND entries.login = employees.login) AS dn
FROM employees
"""

STREAM_ORPHAN_USERS = f"""{WITH_CHECKED_USERS}
SELECT server_name, db AS db_name, count(*) AS users, count(*) FILTER (orphan) AS orphans,
    count(repair) FILTER (orphan) AS repairable
FROM (SELECT DISTINCT server_name, db, name, sid, orphan, repair FROM checked WHERE NOT in_system_db)
GROUP BY server_name, db
"""

STREAM_GROUP_MEMBERSHIPS = f"""{WITH_MEMBERSHIPS}
SELECT id AS user_dn, count(*) FILTER (depth = 1) AS direct_groups, count(grp) AS effective_groups
FROM entries LEFT JOIN closure ON member = id WHERE is_user GROUP BY id
"""
