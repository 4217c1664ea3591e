"""Independent DuckDB SQL over the extracts that gives the expected results of the group queries."""

from keymend.plans.directory.expected_sql import WITH_EMPLOYEES

WITH_MEMBERSHIPS = f"""{WITH_EMPLOYEES}
, lists AS (
    SELECT DISTINCT id AS grp, lower(unnest(members)) AS member FROM entries WHERE is_group
), edges AS (
    SELECT member, grp FROM lists WHERE member IN (SELECT id FROM entries)
), closure(member, grp, depth) USING KEY (member, grp) AS (
    SELECT member, grp, 1 FROM edges
    UNION ALL
    SELECT DISTINCT c.member, e.grp, c.depth + 1 FROM closure c JOIN edges e ON e.member = c.grp
    WHERE NOT EXISTS (FROM recurring.closure r WHERE r.member = c.member AND r.grp = e.grp)
), user_closure AS (
    SELECT c.* FROM closure c JOIN entries u ON u.id = member WHERE is_user
)"""

GROUP_CLOSURE = f"""{WITH_MEMBERSHIPS}
SELECT member AS member_dn, grp AS group_dn, depth FROM closure
"""

GROUPS_FOR_ALL_USERS = f"""{WITH_MEMBERSHIPS}
SELECT u.dn AS user_dn, u.account, g.cn, 'LDAP://' || g.dn AS AdsPath
FROM user_closure JOIN entries u ON u.id = member JOIN entries g ON g.id = grp
WHERE u.in_base AND g.in_base
"""

GROUPS_FOR_USER = f"""
SELECT DISTINCT cn, AdsPath FROM ({GROUPS_FOR_ALL_USERS}) WHERE lower(account) = 'svc_audit'
"""

GROUP_CYCLES = f"""{WITH_MEMBERSHIPS}
SELECT there.member AS group_dn, min(there.grp) AS cycle_dn, count(*) AS cycle_size
FROM closure there JOIN closure back ON back.member = there.grp AND back.grp = there.member
GROUP BY there.member
"""

GROUP_MEMBER_COUNTS = f"""{WITH_MEMBERSHIPS}
SELECT g.id AS group_dn, count(*) FILTER (m.is_user AND depth = 1) AS direct_users,
    count(*) FILTER (m.is_user) AS effective_users,
    count(*) FILTER (m.is_user AND m.is_off) AS disabled_users,
    count(*) FILTER (m.is_group AND m.id <> g.id) AS nested_groups
FROM entries g LEFT JOIN closure ON grp = g.id LEFT JOIN entries m ON m.id = member
WHERE g.is_group GROUP BY g.id
"""

SIMILAR_GROUPS = f"""{WITH_MEMBERSHIPS}
, sized AS (
    SELECT *, count(*) OVER (PARTITION BY grp) AS n FROM lists WHERE member IS NOT NULL
    QUALIFY n >= 5
)
SELECT a.grp AS group_a, b.grp AS group_b, count(*) AS shared,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.member = b.member AND a.grp < b.grp
GROUP BY a.grp, b.grp, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
"""

REDUNDANT_MEMBERSHIPS = f"""{WITH_MEMBERSHIPS}
SELECT g.member AS user_dn, g.grp AS group_dn, min(h.grp) AS via_dn
FROM user_closure g JOIN edges h ON h.member = g.member
WHERE g.depth = 1
  AND EXISTS (FROM closure c WHERE c.member = h.grp AND c.grp = g.grp)
  AND NOT EXISTS (FROM closure c WHERE c.member = g.grp AND c.grp = h.grp)
GROUP BY g.member, g.grp
"""

ADMIN_MEMBERSHIP_PATHS = f"""{WITH_MEMBERSHIPS}
, admins AS MATERIALIZED (
    SELECT c.* FROM closure c JOIN entries ON id = grp WHERE ends_with(lower(cn), ' admins')
), steps AS MATERIALIZED (
    SELECT a.member, e.grp AS via, a.grp, a.depth FROM admins a JOIN edges e USING (member)
), ways AS (
    SELECT member, grp, depth, [grp] AS way FROM admins WHERE depth = 1
    UNION ALL
    SELECT s.member, s.grp, s.depth, [via] || way
    FROM ways w JOIN steps s ON via = w.member AND s.grp = w.grp AND s.depth = w.depth + 1
)
SELECT member AS user_dn, grp AS group_dn, CAST(len(min(way)) AS INT) AS depth,
    array_to_string(min(way), ' > ') AS path
FROM ways JOIN entries ON id = member WHERE is_user GROUP BY member, grp
"""

MEMBERSHIP_REMOVAL_IMPACT = f"""{WITH_MEMBERSHIPS}
, doomed AS (
    SELECT id FROM entries
    WHERE is_group AND (ends_with(lower(cn), ' old') OR ends_with(lower(cn), ' service desk'))
), kept AS (
    SELECT * FROM edges WHERE grp NOT IN (FROM doomed)
), afterwards AS (
    SELECT member, grp FROM kept
    UNION SELECT a.member, k.grp FROM afterwards a JOIN kept k ON k.member = a.grp
)
SELECT member AS user_dn, grp AS group_dn, depth AS old_depth
FROM user_closure ANTI JOIN afterwards USING (member, grp) WHERE grp NOT IN (FROM doomed)
"""

PEER_ACCESS_OUTLIERS = f"""{WITH_MEMBERSHIPS}
, staff AS (
    SELECT *, count(*) OVER (PARTITION BY locn, job_code) AS peers FROM employees
    WHERE locn IS NOT NULL AND job_code IS NOT NULL AND login IN (SELECT login FROM entries)
), held AS (
    SELECT DISTINCT emp_no, locn, job_code, peers, grp
    FROM staff JOIN entries USING (login) JOIN edges ON member = id
)
SELECT emp_no, grp AS group_dn, peers, count(*) OVER (PARTITION BY locn, job_code, grp) AS holders
FROM held QUALIFY peers >= 10 AND holders * 10 <= peers
"""
