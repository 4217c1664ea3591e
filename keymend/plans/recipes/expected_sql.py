"""Expected results for the recipes, implemented independently in DuckDB SQL over the extracts."""

from keymend.plans.addresses.expected_sql import LINK_ROADS, WITH_KEYS
from keymend.plans.directory.expected_sql import (
    DN_COMPONENTS,
    WITH_ENTRIES,
    WITH_PEOPLE,
)
from keymend.plans.groups.expected_sql import WITH_MEMBERSHIPS
from keymend.plans.ledger.expected_sql import (
    LEDGER_REMAP,
    LEDGER_REMAP_HEADERS,
    REMAP_COLLISIONS,
    WITH_MAPPING,
)
from keymend.plans.logins.expected_sql import (
    ORPHAN_USERS,
    FORMATTED_CAPTURE_TIME,
    WITH_CATALOG,
)

DOCUMENT_HEADERS = "SELECT * FROM ledger_headers"

UNIT_HEADCOUNTS = f"""{WITH_PEOPLE}
SELECT lower(org_unit) AS unit, count(*) AS people, max(logon_at) AS last_logon_at
FROM listed GROUP BY 1
"""

POST_ASSIGNMENTS = """
SELECT position_code AS post, emp_no AS employee, locn_desc AS site, emp_no IS NULL AS vacant
FROM positions
"""

LINES_TO_INSPECT = """
SELECT line_id, doc_id, amount FROM ledger_lines
WHERE amount > 100000 OR (amount <> 0 AND loaded_at >= posted_at + INTERVAL 31 DAY)
"""

UNASSIGNED_MONEY = """
SELECT line_id, doc_id, account_index, amount FROM ledger_lines
WHERE amount IS NOT NULL AND (doc_id IS NULL OR account_index IS NULL)
"""

WINDOWS_LOGINS_WITH_OWN_DATABASE = f"""{WITH_CATALOG}
SELECT server_name, login_name, default_database FROM principals
WHERE login_type IN ('U', 'G')
  AND lower(rtrim(default_database, ' ')) NOT IN ('master', 'model', 'msdb', 'tempdb')
"""

PRINCIPALS_NAMED = f"""{WITH_CATALOG}
SELECT server_name, login_name, login_type FROM principals WHERE name <> 'sa'
"""

FLAGGED_LEGACY_LOGINS = """
SELECT server_name, login_name, xstatus FROM login_catalog
WHERE catalog_view = 'legacy' AND (xstatus & 5 = 5 OR xstatus & 2048 = 2048)
"""

ACCESS_STATES = f"""{WITH_CATALOG}
SELECT server_name, login_name,
    CASE WHEN deny_login = 1 THEN 'denied'
         ELSE CASE has_access WHEN 0 THEN 'revoked' WHEN 1 THEN 'granted' ELSE 'unknown' END
    END AS state
FROM access
"""

PHONE_BOOK = f"""{WITH_ENTRIES}
SELECT dn, mail, telephone FROM entries
WHERE in_base AND is_user AND telephone IS NOT NULL AND mail ILIKE '%@example.org'
"""

MATCHING_PRINCIPAL_NAMES = """
SELECT dn, mail, rtrim(mail, ' ') = rtrim(principal_name, ' ') AS same_case FROM directory_entries
WHERE rtrim(mail, ' ') COLLATE NOCASE = rtrim(principal_name, ' ')
"""

UNEXPLAINED_LARGE_LINES = """
SELECT line_id, amount
FROM (FROM ledger_lines ORDER BY abs(amount) DESC, line_id LIMIT 901) WHERE memo IS NULL
"""

DATED_ASSET_LINES = """
SELECT asset_id, doc_id, amount, posted_at FROM asset_lines JOIN ledger_headers USING (doc_id)
"""

PRINCIPALS_WITH_ACCESS = f"""{WITH_CATALOG}
SELECT server_name, name AS login_name, a.has_access, a.deny_login FROM principals
LEFT JOIN (SELECT DISTINCT server_name, name, has_access, deny_login FROM access) a
USING (server_name, name)
"""

SQL_LOGINS_WITH_POLICY = f"""{WITH_CATALOG}
SELECT server_name, name AS login_name, y.is_policy_checked, y.is_expiration_checked FROM principals
LEFT JOIN (SELECT DISTINCT server_name, name, is_policy_checked, is_expiration_checked FROM policy) y
USING (server_name, name) WHERE login_type = 'S'
"""

POINTS_ON_LISTED_ROADS = f"""{WITH_KEYS}
SELECT object_id, road, row_id FROM gis JOIN road_list r ON r.k = road_key WHERE road_key <> ''
"""

ADDRESSES_ON_THE_MAP = f"""{WITH_KEYS}
SELECT address_id, min(object_id) AS object_id FROM civic JOIN gis USING (k) WHERE k <> '' GROUP BY 1
"""

CAPITAL_LINES = """
SELECT line_id, doc_id, amount FROM ledger_lines WHERE doc_id IN (SELECT doc_id FROM asset_lines)
"""

LINES_WITHOUT_HEADER = """
SELECT line_id, doc_id, amount FROM ledger_lines
WHERE doc_id NOT IN (SELECT doc_id FROM ledger_headers)
"""

LINES_POSTED_APART = """
SELECT line_id, posted_at,
    (SELECT h.posted_at FROM ledger_headers h WHERE h.doc_id = l.doc_id) AS header_posted_at
FROM ledger_lines l WHERE posted_at <> header_posted_at
"""

RELINK_CHECKLIST = f"""{WITH_CATALOG}
SELECT server_name, name AS login_name, db_name
FROM (SELECT DISTINCT server_name, name FROM logins WHERE is_sql AND name IS NOT NULL)
JOIN (SELECT DISTINCT server_name, unnest(dbs) AS db_name FROM fleet) USING (server_name)
WHERE db_name NOT IN ('master', 'model', 'msdb', 'tempdb')
"""

NESTED_GROUPS = f"""{WITH_MEMBERSHIPS}
SELECT member AS group_dn, grp AS ancestor_dn, depth FROM closure JOIN entries ON id = member
WHERE is_group
"""

SHARED_ACCOUNTS = """
SELECT lower(rtrim(account, ' ')) AS login, count(account) AS entries FROM directory_entries
GROUP BY 1 HAVING count(account) > 1
"""

RESPELL_ROADS = f"""{WITH_KEYS}
SELECT object_id,
    coalesce((SELECT min(trim(road_name, ' ')) FROM roads
              WHERE replace(lower(road_name), ' ', '') = road_key), road) AS road,
    address, road_row_id
FROM gis
"""

MOVE_LINE_ACCOUNTS = f"""{WITH_MAPPING}
SELECT line_id, doc_id, result AS account_index, amount FROM moved
"""

HEADERS_THAT_CANCEL = f"""
SELECT doc_id, debit_index FROM ({LEDGER_REMAP_HEADERS}) WHERE debit_index = credit_index
"""

LABEL_CAPITAL_LINES = """
SELECT line_id,
    coalesce(memo, CASE WHEN doc_id IN (SELECT doc_id FROM asset_lines) THEN 'Capital work' END)
        AS memo
FROM ledger_lines
"""

DROP_RETIRED_ASSET_CREDITS = """
FROM asset_lines EXCEPT ALL
FROM asset_lines WHERE amount < 0 AND account_index IN (SELECT old_index FROM account_map)
"""

MOVE_COLLISION_FREE_DOCUMENTS = f"""{WITH_MAPPING}
SELECT line_id, doc_id,
    CASE WHEN doc_id NOT IN (SELECT doc_id FROM ({REMAP_COLLISIONS})) THEN result
         ELSE account_index END AS account_index,
    amount
FROM moved
"""

MERGED_LINES = f"SELECT line_id, doc_id, account_index, amount FROM ({LEDGER_REMAP})"

ROAD_LINK_CHANGES = f"""
SELECT object_id, 'update' AS change, g.road_row_id AS old_link, l.road_row_id AS new_link
FROM gis_addresses g JOIN ({LINK_ROADS}) l USING (object_id) WHERE old_link IS DISTINCT FROM new_link
"""

PUBLISH_TRIMMED_ROADS = "SELECT row_id, trim(road_name, ' ') AS road_name FROM roads"

PUBLISH_RELINK_SCRIPT = f"""
SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY line) AS line_no
FROM (
    SELECT DISTINCT server_name, format('USE [{{0}}]; ALTER USER [{{1}}] WITH LOGIN = [{{1}}]',
        replace(db_name, ']', ']]'), replace(user_name, ']', ']]')) AS line
    FROM ({ORPHAN_USERS}) WHERE action = 'relink'
)
"""

DISPLAY_NAMES = (
    "SELECT dn, coalesce(display_name, cn, '(unnamed)') AS name FROM directory_entries"
)

UNSPACED_ADDRESSES = (
    "SELECT object_id, replace(address, ' ', '') AS address FROM gis_addresses"
)

TRIMMED_PARTS = """
SELECT address_id, trim(part1, ' ') AS part1, trim(part2, ' ') AS part2, trim(part3, ' ') AS part3
FROM civic_addresses
"""

ADDRESS_LINES = """
SELECT address_id, rtrim(part1, ' ') || rtrim(part2, ' ') || ' ' || rtrim(part3, ' ') AS line
FROM civic_addresses
"""

MAILBOXES = """
SELECT dn, CASE WHEN contains(mail, '@') THEN split_part(mail, '@', 1) END AS mailbox
FROM directory_entries
"""

FIRST_UNIT_POSITIONS = """
SELECT dn, CAST(strpos(lower(dn), ',ou=') AS INT) AS unit_at FROM directory_entries
"""

ROAD_NAME_LENGTHS = (
    "SELECT row_id, CAST(length(rtrim(road_name, ' ')) AS INT) AS used FROM roads"
)

VERSION_POSITIONS = r"""
SELECT server_name, CAST(if(found = '', 0, strpos(version_banner, found)) AS INT) AS version_at
FROM (SELECT *, regexp_extract(version_banner, '\d\.\d') AS found FROM servers)
"""

SERVER_VERSIONS = f"{WITH_CATALOG} SELECT server_name, version FROM fleet"

QUOTED_USER_NAMES = """
SELECT server_name,
    CASE WHEN length(user_name) <= 128 THEN '[' || replace(user_name, ']', ']]') || ']' END
        AS identifier,
    '''' || replace(user_name, '''', '''''') || '''' AS literal
FROM db_users
"""

SID_SHAPES = """
SELECT CAST(octet_length(sid) AS INT) AS byte_length,
    TRY_CAST('0x' || left(hex(sid), 2) AS INT) AS first_byte, count(*) AS users
FROM db_users GROUP BY 1, 2
"""

SID_LITERALS = "SELECT * REPLACE (concat('0x', hex(sid)) AS sid) FROM db_users"

AMOUNTS_IN_CENTS = """
SELECT line_id, CAST(floor(abs(amount)) AS BIGINT) AS units,
    CAST(floor(abs(amount) * 100) AS BIGINT) % 100 AS cents
FROM ledger_lines
"""

UNREADABLE_LOGONS = r"""
SELECT dn, last_logon FROM directory_entries
WHERE last_logon NOT SIMILAR TO '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d)?\s*'
"""

POSTING_WEEKS = """
SELECT doc_id, CAST(CAST(posted_at AS DATE) - DATE '1900-01-01' AS INT) AS day_number,
    CAST(date_trunc('week', posted_at) AS TIMESTAMP) AS week_start
FROM ledger_headers
"""

LOGON_TIMES = f"{WITH_ENTRIES} SELECT dn, logon_at FROM entries"

PRINTED_CAPTURE_TIMES = (
    f"SELECT server_name, {FORMATTED_CAPTURE_TIME} AS printed FROM servers"
)

PARENT_NAMES = f"""
SELECT dn, rtrim(regexp_replace(dn, '^[^,]*,', ''), ' ') AS plain_parent, parent_dn
FROM ({DN_COMPONENTS})
"""

MANAGER_NAMES = """
SELECT dn, CASE WHEN p >= 4 THEN substr(manager, strpos(manager, '=') + 1, p - 4) END AS manager_name
FROM (SELECT *, strpos(lower(manager), ',ou') AS p FROM directory_entries)
"""
