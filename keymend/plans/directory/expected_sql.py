"""Independent DuckDB SQL that computes the expected directory query results from the extracts."""

WITH_ENTRIES = """
WITH RECURSIVE entries AS (
    SELECT *, lower(dn) AS id, nullif(lower(rtrim(account, ' ')), '') AS login,
        list_contains([lower(c) FOR c IN object_class], 'user') AS is_user,
        list_contains([lower(c) FOR c IN object_class], 'group') AS is_group,
        lower(object_category) = 'person' AS is_person,
        coalesce(account_control & 2, 0) = 2 AS is_off,
        id = 'dc=example,dc=org' OR ends_with(id, ',dc=example,dc=org') AS in_base,
        CASE WHEN last_logon SIMILAR TO '[0-9]+'
              AND TRY_CAST(last_logon AS HUGEINT) BETWEEN 1 AND 2650467743999999999
             THEN make_timestamp(TRY_CAST(last_logon AS BIGINT) // 10 - 11644473600000000)
        END AS logon_at
    FROM directory_entries
)"""

WITH_PEOPLE = f"""{WITH_ENTRIES}
, candidates AS (
    SELECT *, length(rtrim(title, ' ')) > 3 AND coalesce(last_logon, telephone) IS NOT NULL AS in_use
    FROM entries
    WHERE in_base AND is_user AND is_person AND ends_with(lower(mail), '@example.org')
      AND coalesce(given_name, surname) IS NOT NULL
), listed AS (
    SELECT *, rtrim(substr(dn, strpos(dn, ',') + 1), ' ') AS org_unit FROM candidates WHERE in_use
)"""

WITH_EMPLOYEES = f"""{WITH_ENTRIES}
, employees AS (
    SELECT *, nullif(lower(rtrim(login_name, ' ')), '') AS login
    FROM positions WHERE emp_no IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY emp_no
        ORDER BY effective_at DESC, login_name DESC, position_code DESC, position_desc DESC,
            job_code DESC, locn DESC, locn_desc DESC, reports_to_position DESC,
            reports_to_position_desc DESC)
)"""

DIRECTORY_USERS = f"""{WITH_PEOPLE}
SELECT account AS Account, coalesce(given_name, '''') AS FirstName,
    coalesce(surname, '''') AS LastName, coalesce(display_name, '''') AS DisplayName,
    title AS Title, coalesce(department, '''') AS Department, mail AS EMail, telephone AS Telephone,
    principal_name AS userPrincipalName, create_timestamp AS createTimeStamp,
    when_created AS whenCreated, when_changed AS whenChanged, office AS Location,
    dn AS DistinguishedName, last_logon AS LastLogOn, logon_at AS LastLogOnDate,
    home_drive AS HomeDir, home_directory AS HomeDirectory, org_unit AS OrgUnit,
    script_path AS ScriptPath, manager AS Manager,
    CASE WHEN strpos(lower(manager), ',ou') >= 4
         THEN substr(manager, strpos(manager, '=') + 1, strpos(lower(manager), ',ou') - 4)
    END AS ReportsToCN
FROM listed
"""

DIRECTORY_USERS_CAPPED = f"""{WITH_PEOPLE}
SELECT dn, account, title
FROM (SELECT * FROM candidates ORDER BY account NULLS LAST, dn LIMIT 901) WHERE in_use
"""

DIRECTORY_EXCLUSIONS = f"""{WITH_PEOPLE}
SELECT dn, account,
    CASE WHEN NOT in_base THEN 'outside_base' WHEN NOT is_user THEN 'not_user'
         WHEN NOT is_person THEN 'not_person'
         WHEN ends_with(lower(mail), '@example.org') IS NOT TRUE THEN 'mail'
         WHEN given_name IS NULL AND surname IS NULL THEN 'no_name'
         WHEN title IS NULL OR length(rtrim(title, ' ')) <= 3 THEN 'title'
         ELSE 'no_logon_or_phone' END AS reason
FROM entries ANTI JOIN listed USING (dn)
"""

DIRECTORY_SEARCH = f"""{WITH_ENTRIES}
SELECT 'mail_groups' AS search, dn, cn, account FROM entries
WHERE in_base AND is_group AND mail IS NOT NULL
UNION ALL SELECT 'north_users', dn, cn, account FROM entries
WHERE ends_with(',' || id, ',dc=north,dc=example,dc=org') AND is_user
UNION ALL SELECT 'non_personal', dn, cn, account FROM entries
WHERE in_base AND (starts_with(lower(account), 'svc_') OR ends_with(account, '$'))
UNION ALL SELECT 'team_groups', dn, cn, account FROM entries
WHERE in_base AND contains(lower(cn), ' team ') AND list_count(members) > 0
"""

DORMANT_ACCOUNTS = f"""{WITH_ENTRIES}
SELECT dn, account, logon_at AS last_logon_at,
    CAST(DATE '2025-01-01' - CAST(logon_at AS DATE) AS INT) AS idle_days,
    CASE WHEN is_off THEN 'disabled' WHEN logon_at IS NULL THEN 'never'
         WHEN idle_days > 90 THEN 'dormant' ELSE 'active' END AS state
FROM entries WHERE is_user
"""

DANGLING_REFERENCES = f"""{WITH_ENTRIES}
SELECT id AS dn, attribute, lower(target) AS target_dn, count(*) AS occurrences
FROM (
    SELECT id, 'manager' AS attribute, manager AS target FROM entries
    UNION ALL SELECT id, 'members', unnest(members) FROM entries
) WHERE lower(target) NOT IN (SELECT id FROM entries) GROUP BY 1, 2, 3
"""

IDENTITY_CLUSTERS = f"""{WITH_ENTRIES}
, held AS (
    SELECT id, unnest([1, 2, 3]) AS attribute,
        lower(rtrim(unnest([account, mail, employee_id]), ' ')) AS v
    FROM entries WHERE is_person
), ties AS (
    SELECT DISTINCT x.id AS a, y.id AS b FROM held x JOIN held y USING (attribute, v) WHERE v <> ''
), reach AS (
    SELECT id, id AS other FROM entries WHERE is_person
    UNION SELECT id, b FROM reach JOIN ties ON a = other
)
SELECT id AS dn, min(other) AS identity_dn, count(*) AS entries FROM reach GROUP BY id
"""

# Mask each escape sequence with two placeholder characters to preserve the delimiter comma offsets.
_WITH_COMMA_POSITIONS = rf"""{WITH_ENTRIES}
, masked AS (
    SELECT *, regexp_replace(dn, '\\.', '__', 'gs') AS mask FROM entries
), cut AS (
    SELECT *, [i FOR i IN range(1, length(dn) + 1) IF mask[i] = ','] AS commas FROM masked
)"""

DN_COMPONENTS = rf"""{_WITH_COMMA_POSITIONS}
, bounds AS (
    SELECT dn, commas, unnest([0] || commas) AS a, unnest(commas || [length(dn) + 1]) AS b FROM cut
), pieces AS (
    SELECT dn, commas, a, substr(dn, a + 1, b - a - 1) AS piece, nullif(strpos(piece, '='), 0) AS eq,
        lower(left(piece, eq - 1)) AS kind,
        regexp_replace(substr(piece, eq + 1), '\\(.)', '\1', 'gs') AS val
    FROM bounds
)
SELECT dn, min(val) FILTER (a = 0) AS name, rtrim(substr(dn, commas[1] + 1), ' ') AS parent_dn,
    CAST(count(*) AS INT) AS depth,
    string_agg(val, '/' ORDER BY a DESC) FILTER (kind = 'ou') AS ou_path,
    string_agg(lower(val), '.' ORDER BY a) FILTER (kind = 'dc') AS domain
FROM pieces GROUP BY dn, commas
"""

ORG_UNIT_ROLLUP = f"""{_WITH_COMMA_POSITIONS}
SELECT lower(substr(dn, comma + 1)) AS container_dn,
    count(*) FILTER (comma = commas[1]) AS direct_entries, count(*) AS subtree_entries,
    count(*) FILTER (is_user AND is_person) AS subtree_people,
    count(*) FILTER (is_group) AS subtree_groups
FROM (SELECT *, unnest(commas) AS comma FROM cut) GROUP BY 1
"""

MANAGEMENT_CHAIN = f"""{WITH_ENTRIES}
, walk AS (
    SELECT id AS start, id, manager, [id] AS visited FROM entries WHERE is_user
    UNION ALL
    SELECT start, e.id, e.manager, list_append(visited, e.id)
    FROM walk w JOIN entries e ON e.id = lower(w.manager) WHERE NOT list_contains(visited, e.id)
), ends AS (
    SELECT * FROM walk WHERE manager IS NULL OR lower(manager) NOT IN (SELECT id FROM entries)
)
SELECT u.id AS dn,
    CASE WHEN e.id IS NULL THEN 'cycle' WHEN e.manager IS NULL THEN 'top' ELSE 'dangling' END
        AS status,
    e.id AS top_dn, CAST(len(visited) - 1 AS INT) AS depth,
    (SELECT count(*) FROM walk w WHERE w.id = u.id AND w.start <> u.id) AS total_reports
FROM entries u LEFT JOIN ends e ON e.start = u.id WHERE u.is_user
"""

POSITION_DIRECTORY = f"""{WITH_PEOPLE}
SELECT login_name AS LoginName, emp_no AS EmpNo, home_drive AS HomeDir,
    create_timestamp AS createTimeStamp, org_unit AS OrgUnit,
    rtrim(regexp_replace(manager, '^[^,]*,', ''), ' ') AS ReportsToOU,
    position_code AS PositionCode, position_desc AS PositionDesc, job_code AS JobCode, locn AS Locn,
    locn_desc AS LocnDesc, reports_to_position AS ReportsToPosition,
    reports_to_position_desc AS ReportsToPositionDesc
FROM positions JOIN listed ON lower(rtrim(login_name, ' ')) = lower(rtrim(account, ' '))
"""

POSITION_DIRECTORY_GAPS = f"""{WITH_PEOPLE}
, fed AS (
    SELECT lower(rtrim(login_name, ' ')) AS login FROM positions
), counted AS (
    SELECT login,
        (SELECT count(*) FROM fed WHERE fed.login = l.login) AS position_rows,
        (SELECT count(*) FROM entries e WHERE e.login = l.login) AS entries,
        (SELECT count(*) FROM listed e WHERE e.login = l.login) AS listed
    FROM (SELECT login FROM fed UNION SELECT login FROM entries) l WHERE login <> ''
)
SELECT *, CASE WHEN position_rows = 0 THEN 'no_position' WHEN entries = 0 THEN 'no_account'
               ELSE 'filtered_out' END AS gap
FROM counted WHERE (position_rows = 0) <> (listed = 0)
"""

DIRECTORY_UPDATE_FROM_POSITIONS = f"""{WITH_ENTRIES}
SELECT dn, CASE WHEN login_name IS NULL THEN title ELSE position_desc END AS title,
    CASE WHEN login_name IS NULL THEN office ELSE locn_desc END AS office,
    login_name IS NOT NULL AS matched
FROM entries LEFT JOIN positions ON lower(rtrim(login_name, ' ')) = login
QUALIFY 1 = row_number() OVER (
    PARTITION BY dn ORDER BY effective_at DESC, position_desc DESC, locn_desc DESC)
"""

POSITION_HISTORY = """
WITH moments AS (
    SELECT emp_no, effective_at, max(position_code) AS code FROM positions
    WHERE emp_no IS NOT NULL AND effective_at IS NOT NULL AND position_code IS NOT NULL
    GROUP BY emp_no, effective_at
), starts AS (
    SELECT * FROM moments
    QUALIFY code IS DISTINCT FROM lag(code) OVER (PARTITION BY emp_no ORDER BY effective_at)
)
SELECT emp_no, effective_at AS valid_from,
    lead(effective_at) OVER (PARTITION BY emp_no ORDER BY effective_at) AS valid_to,
    code AS position_code
FROM starts
"""

REPORTING_LINE_CHECK = f"""{WITH_EMPLOYEES}
, supervisors AS (
    SELECT e.emp_no, s.login FROM employees e
    JOIN employees s ON s.position_code = e.reports_to_position WHERE s.login IS NOT NULL
), managers AS (
    SELECT emp_no, m.login FROM employees e JOIN entries own ON own.login = e.login
    JOIN entries m ON m.id = lower(own.manager) WHERE m.login IS NOT NULL
)
SELECT emp_no, position_code,
    CASE WHEN NOT EXISTS (FROM entries own WHERE own.login = e.login) THEN 'no_account'
         WHEN emp_no NOT IN (SELECT emp_no FROM supervisors) THEN 'no_supervisor'
         WHEN emp_no NOT IN (SELECT emp_no FROM managers) THEN 'no_manager'
         WHEN emp_no IN (SELECT emp_no FROM (FROM supervisors INTERSECT FROM managers)) THEN 'agree'
         ELSE 'differ' END AS status
FROM employees e
"""
