"""Independent DuckDB SQL that computes the login queries' expected results from the extracts."""

from keymend.plans.directory.expected_sql import DORMANT_ACCOUNTS
from keymend.plans.groups.expected_sql import WITH_MEMBERSHIPS

_CATALOG_CTES = r"""
folded AS (
    SELECT *, lower(rtrim(login_name, ' ')) AS name, coalesce(xstatus, 0) AS bits FROM login_catalog
), principals AS (FROM folded WHERE catalog_view = 'principals'
), access AS (FROM folded WHERE catalog_view = 'access'
), policy AS (FROM folded WHERE catalog_view = 'policy'
), legacy AS (FROM folded WHERE catalog_view = 'legacy' AND remote_server_id IS NULL
), logins AS (
    SELECT *, login_type = 'S' AS is_sql, login_type IN ('U', 'G') AS is_win FROM principals
    UNION ALL SELECT *, bits & 4 = 0, bits & 4 = 4 FROM legacy
), users AS (
    SELECT *, lower(rtrim(db_name, ' ')) AS db, lower(rtrim(user_name, ' ')) AS name,
        db IN ('master', 'model', 'msdb', 'tempdb') AS in_system_db
    FROM db_users
), fleet AS (
    SELECT *, [lower(rtrim(d, ' ')) FOR d IN db_names] AS dbs,
        TRY_CAST(regexp_extract(version_banner, '\d{1,2}\.\d') AS DECIMAL(4,2)) AS version
    FROM servers
)"""

WITH_CATALOG = f"WITH {_CATALOG_CTES}"

# CTEs that generate the script statements for every login, including the admin login.
_WITH_STATEMENTS = f"""{WITH_CATALOG}
, clauses AS (
    SELECT p.server_name, p.login_name, p.name, p.login_type,
        '[' || replace(p.login_name, ']', ']]') || ']' AS n,
        concat('0x', hex(y.password_hash)) AS h, concat('0x', hex(p.sid)) AS x,
        'DEFAULT_DATABASE = [' || replace(p.default_database, ']', ']]') || ']' AS home,
        concat(', CHECK_POLICY = ' || MAP([0, 1], ['OFF', 'ON'])[y.is_policy_checked],
               ', CHECK_EXPIRATION = ' || MAP([0, 1], ['OFF', 'ON'])[y.is_expiration_checked]) AS checks,
        concat(CASE WHEN a.deny_login = 1 THEN '; DENY CONNECT SQL TO ' || n
                    WHEN a.has_access = 0 THEN '; REVOKE CONNECT SQL TO ' || n END,
               CASE WHEN p.is_disabled = 1 THEN printf('; ALTER LOGIN %s DISABLE', n) END) AS suffix
    FROM principals p LEFT JOIN access a USING (server_name, name)
    LEFT JOIN policy y USING (server_name, name) WHERE p.login_type IN ('S', 'G', 'U')
), literals AS (
    SELECT *, replace(login_name, '''', '''''') AS n, '0x' || hex(password_hash) AS h,
        concat('0x', hex(sid)) AS x, if(password_hash IS NULL, 'NULL', '@pwd') AS pwd,
        if(bits & 2048 = 0, 'skip_encryption', 'skip_encryption_old') AS encryption
    FROM legacy
), statements AS (
    SELECT server_name, 'modern' AS form, login_name, name, CAST(NULL AS VARCHAR) AS hash_line,
        CASE WHEN login_type = 'S'
             THEN concat(printf('CREATE LOGIN %s WITH PASSWORD = %s HASHED, SID = %s', n, h, x),
                         ', ' || home, checks, suffix)
             ELSE concat(printf('CREATE LOGIN %s FROM WINDOWS', n), ' WITH ' || home, suffix)
        END AS statement
    FROM clauses
    UNION
    SELECT server_name, 'legacy', login_name, name,
        CASE bits & (4 + 2048) WHEN 0 THEN printf('SET @pwd = CONVERT (varbinary(256), %s)', h)
                               WHEN 2048 THEN printf('SET @pwd = CONVERT (varchar(256), %s)', h) END,
        CASE bits & (4 + 1)
            WHEN 5 THEN printf('EXEC master..sp_denylogin ''%s''', n)
            WHEN 4 THEN printf('EXEC master..sp_grantlogin ''%s''', n)
            ELSE printf('EXEC master..sp_addlogin ''%s'', %s, @sid = %s, @encryptopt = ''%s''',
                        n, pwd, x, encryption) END
    FROM literals
)"""

LOGIN_SCRIPT = f"""{_WITH_STATEMENTS}
SELECT server_name, login_name, statement FROM statements WHERE form = 'modern' AND name <> 'sa'
"""

LOGIN_SCRIPT_LEGACY = f"""{_WITH_STATEMENTS}
SELECT server_name, login_name, hash_line, statement
FROM statements WHERE form = 'legacy' AND name <> 'sa'
"""

LOGIN_SCRIPT_NAMED = f"""{_WITH_STATEMENTS}
SELECT server_name, form, login_name, hash_line, statement FROM statements WHERE name = 'sa'
"""

FORMATTED_CAPTURE_TIME = """strftime(captured_at, '%b ') || lpad(strftime(captured_at, '%-d %Y '), 8, ' ')
    || lpad(strftime(captured_at, '%-I:%M%p'), 7, ' ')"""

LOGIN_SCRIPT_DISPATCH = f"""{_WITH_STATEMENTS}
, bodies AS (
    SELECT server_name, form, flatten(list(
        [l FOR l IN ['', '-- Login: ' || login_name, hash_line, statement] IF l IS NOT NULL]
        ORDER BY login_name, statement, hash_line)) AS body
    FROM statements WHERE name <> 'sa' GROUP BY server_name, form
), scripts AS (
    SELECT f.server_name, CASE WHEN body IS NULL THEN ['No login(s) found.'] ELSE
        ['/* sp_help_revlogin script ',
         '** Generated ' || {FORMATTED_CAPTURE_TIME} || ' on ' || f.server_name || ' */', '']
        || if(form = 'legacy', ['DECLARE @pwd sysname'], []) || body END AS lines
    FROM fleet f LEFT JOIN bodies b
    ON b.server_name = f.server_name AND form = if(version >= 9, 'modern', 'legacy')
)
SELECT server_name, CAST(generate_subscripts(lines, 1) AS INT) AS line_no, unnest(lines) AS line
FROM scripts
"""

WITH_CHECKED_USERS = f"""{WITH_CATALOG}
, checked AS (
    SELECT *,
        NOT EXISTS (FROM logins l WHERE l.server_name = u.server_name AND l.sid = u.sid) AS orphan,
        EXISTS (FROM logins l WHERE l.server_name = u.server_name AND l.name = u.name) AS named,
        (SELECT min(hex(l.sid)) FROM logins l
         WHERE l.server_name = u.server_name AND l.name = u.name AND is_sql) AS repair
    FROM users u
)"""

ORPHAN_USERS = f"""{WITH_CHECKED_USERS}
SELECT server_name, db_name, user_name, if(action = 'relink', repair, hex(sid)) AS sid_hex, action
FROM (
    SELECT *, CASE WHEN in_system_db THEN 'skipped' WHEN NOT orphan THEN 'ok'
                   WHEN NOT named THEN 'no_login' WHEN repair IS NULL THEN 'skipped'
                   ELSE 'relink' END AS action
    FROM checked
)
"""

SERVER_MIGRATION = f"""{WITH_CHECKED_USERS}
, routes AS (
    SELECT server_name, target_server AS target FROM servers
    WHERE target_server <> server_name AND target_server IN (SELECT server_name FROM servers)
), offered AS (
    SELECT target, name, sid, is_sql FROM logins JOIN routes USING (server_name)
    WHERE (is_sql OR is_win) AND name <> 'sa' AND sid IS NOT NULL
), resulting AS (
    SELECT server_name AS target, name, sid, is_sql FROM logins
    UNION ALL
    FROM offered o
    WHERE NOT EXISTS (FROM logins l WHERE l.server_name = o.target AND (l.name = o.name OR l.sid = o.sid))
      AND NOT EXISTS (FROM offered r WHERE r.target = o.target AND (r.name = o.name) <> (r.sid = o.sid))
), moved AS (
    SELECT u.*, routes.target,
        (SELECT min(hex(l.sid)) FROM resulting l
         WHERE l.target = routes.target AND l.name = u.name AND is_sql) AS new_sid,
        CASE WHEN EXISTS (FROM resulting l WHERE l.target = routes.target AND l.sid = u.sid) THEN 'ok'
             WHEN NOT EXISTS (FROM resulting l WHERE l.target = routes.target AND l.name = u.name)
             THEN 'no_login' END AS settled
    FROM checked u JOIN routes USING (server_name) WHERE NOT in_system_db
)
SELECT server_name, target AS target_server, db_name, user_name,
    if(action = 'relink', new_sid, hex(sid)) AS sid_hex, action,
    NOT orphan AND action NOT IN ('ok', 'relink') AS broken
FROM (SELECT *, coalesce(settled, if(new_sid IS NULL, 'skipped', 'relink')) AS action FROM moved)
"""

LOGIN_DATABASE_MATRIX = f"""{WITH_CATALOG}
, cells AS (
    SELECT DISTINCT server_name, name, unnest(dbs) AS db FROM fleet JOIN logins USING (server_name)
)
SELECT server_name, name AS login_name, db AS db_name,
    CASE WHEN EXISTS (FROM users u JOIN logins l USING (server_name, sid)
                      WHERE u.server_name = c.server_name AND u.db = c.db AND l.name = c.name)
         THEN 'mapped'
         WHEN EXISTS (FROM users u
                      WHERE u.server_name = c.server_name AND u.db = c.db AND u.name = c.name)
         THEN 'name_only' ELSE 'absent' END AS state
FROM cells c WHERE name IS NOT NULL AND db NOT IN ('master', 'model', 'msdb', 'tempdb')
"""

LOGIN_INVENTORY = f"""{WITH_CATALOG}
, modern AS (
    SELECT server_name, name, 'principals' AS source, bool_or(p.login_type <> 'S') AS is_windows,
        CASE WHEN bool_or(a.deny_login = 1) THEN 'denied'
             WHEN bool_or(a.has_access = 0) THEN 'revoked'
             WHEN bool_or(p.is_disabled = 1) THEN 'disabled' ELSE 'active' END AS state
    FROM principals p LEFT JOIN access a USING (server_name, name)
    WHERE p.login_type IN ('S', 'G', 'U') GROUP BY server_name, name
), older AS (
    SELECT server_name, name, 'legacy', bool_or(bits & 4 = 4),
        if(bool_or(bits & 5 = 5), 'denied', 'active')
    FROM legacy ANTI JOIN modern USING (server_name, name) GROUP BY server_name, name
)
SELECT server_name, name AS login_name, source, is_windows, state
FROM (FROM modern UNION ALL FROM older) WHERE name IS NOT NULL
"""

LOGIN_SID_DECODE = """
WITH sids AS (
    SELECT hex(sid) AS h, CAST(octet_length(sid) AS INT) AS n, count(DISTINCT server_name) AS servers
    FROM login_catalog WHERE sid IS NOT NULL GROUP BY sid
), split AS (
    SELECT *, [CAST('0x' || pair AS BIGINT) FOR pair IN regexp_extract_all(h, '..')] AS b FROM sids
), decoded AS (
    SELECT *, CASE WHEN b[1] = 1 AND b[2] >= 1 AND n = 8 + 4 * b[2] THEN
        [CAST('0x' || substr(h, 5, 12) AS BIGINT)] || [
            b[i] + (b[i + 1] << 8) + (b[i + 2] << 16) + (b[i + 3] << 24) FOR i IN range(9, n, 4)]
        END AS numbers
    FROM split
)
SELECT '0x' || h AS sid_hex, n AS byte_length, servers,
    'S-1-' || array_to_string(numbers, '-') AS sid_text, numbers[-1] AS relative_id
FROM decoded
"""

SERVER_LOGIN_AUDIT = f"""{WITH_CATALOG}
, people AS (
    SELECT l.*,
        EXISTS (FROM policy y WHERE y.server_name = l.server_name AND y.name = l.name
                AND y.is_policy_checked = 0) AS lax,
        EXISTS (FROM users u WHERE u.server_name = l.server_name AND u.sid = l.sid) AS used
    FROM logins l WHERE is_sql OR is_win
)
SELECT server_name, version, count(DISTINCT name) AS logins,
    count(DISTINCT name) FILTER (lax) AS policy_off,
    count(DISTINCT name) FILTER (catalog_view = 'principals'
        AND NOT list_contains(coalesce(dbs, []), lower(rtrim(default_database, ' '))))
        AS missing_default_db,
    count(DISTINCT name) - count(DISTINCT name) FILTER (used) AS unused
FROM fleet LEFT JOIN people USING (server_name) GROUP BY server_name, version
"""

LOGIN_SID_DRIFT = f"""{WITH_CATALOG}
, held AS (
    SELECT DISTINCT name, server_name, hex(sid) AS h FROM logins WHERE is_sql AND sid IS NOT NULL
), commonest AS (
    SELECT name, h AS common FROM held GROUP BY name, h
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, h) = 1
)
SELECT name AS login_name, count(DISTINCT server_name) AS server_count,
    count(DISTINCT h) AS sid_count, common AS common_sid_hex,
    count(DISTINCT server_name) FILTER (h <> common) AS deviating_servers
FROM held JOIN commonest USING (name) GROUP BY name, common HAVING sid_count > 1
"""

LOGIN_MIGRATION_PREFLIGHT = f"""{WITH_CATALOG}
, movers AS (
    SELECT DISTINCT server_name, name, sid, target_server AS target
    FROM logins JOIN servers USING (server_name)
    WHERE is_sql AND name <> 'sa' AND sid IS NOT NULL AND target_server IS NOT NULL
)
SELECT server_name, name AS login_name, hex(sid) AS sid_hex, target AS target_server,
    CASE WHEN target NOT IN (SELECT server_name FROM servers) THEN 'unknown_target'
         WHEN EXISTS (FROM logins l WHERE l.server_name = target AND l.name = m.name
                      AND l.sid = m.sid) THEN 'present'
         WHEN EXISTS (FROM logins l WHERE l.server_name = target AND l.name = m.name)
         THEN 'name_taken'
         WHEN EXISTS (FROM logins l WHERE l.server_name = target AND l.sid = m.sid)
         THEN 'sid_taken'
         WHEN EXISTS (FROM movers o WHERE o.target = m.target
                      AND (o.name = m.name) <> (o.sid = m.sid)) THEN 'contested'
         ELSE 'create' END AS verdict
FROM movers m
"""

WINDOWS_LOGIN_CHECK = rf"""{WITH_CATALOG}
SELECT server_name, name AS login_name, count(dn) AS matches,
    CASE WHEN NOT starts_with(name, 'example\') THEN 'foreign' WHEN matches = 0 THEN 'missing'
         WHEN count(*) FILTER (account_control & 2 = 2) = matches THEN 'disabled'
         ELSE 'ok' END AS status
FROM (SELECT DISTINCT server_name, name FROM logins WHERE is_win AND name IS NOT NULL)
LEFT JOIN directory_entries ON name = 'example\' || lower(rtrim(account, ' '))
GROUP BY server_name, name
"""

EFFECTIVE_SERVER_ACCESS = rf"""{WITH_MEMBERSHIPS}, {_CATALOG_CTES}
, covers AS (
    SELECT account, id AS user_dn, true AS own FROM entries WHERE is_user
    UNION ALL SELECT account, member, false FROM user_closure JOIN entries ON id = grp
)
SELECT server_name, user_dn, count(DISTINCT name) AS logins, bool_or(own) AS own_login,
    coalesce(bool_or(a.deny_login = 1), false) AS denied
FROM principals p LEFT JOIN access a USING (server_name, name)
JOIN covers ON name = 'example\' || lower(rtrim(account, ' '))
WHERE p.login_type IN ('U', 'G') GROUP BY server_name, user_dn
"""

STALE_SERVER_ACCESS = f"""
SELECT user_dn, state, idle_days, count(*) AS servers, count(*) FILTER (own_login) AS own_logins
FROM ({EFFECTIVE_SERVER_ACCESS}) JOIN ({DORMANT_ACCOUNTS}) ON lower(dn) = user_dn
WHERE NOT denied AND state IN ('dormant', 'never') GROUP BY user_dn, state, idle_days
"""
