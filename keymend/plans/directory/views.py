"""SQL definitions of the people and position views, which reference their sources by name.

Source names are resolved on every query, so the views reflect all changes to the tables, and the
position view picks up a replaced people view. A view with a qualified name is persisted in the
catalog and visible to other sessions. An unqualified name creates a session-scoped temporary view.
"""

from pyspark.sql import DataFrame, SparkSession

from keymend.functions.times import MAX_FILETIME_TICKS
from keymend.sources.catalog import define_view, sql_table_reference, sql_string_literal

PEOPLE_VIEW = "directory_users"
POSITION_VIEW = "position_directory"

# Maximum number of salt buckets per login. Salting spreads a skewed login across join tasks.
LOGIN_SALTS = 1024

_PEOPLE_VIEW_SQL = r"""
SELECT account AS Account,
       coalesce(given_name, '\'') AS FirstName,
       coalesce(surname, '\'') AS LastName,
       coalesce(display_name, '\'') AS DisplayName,
       title AS Title,
       coalesce(department, '\'') AS Department,
       mail AS EMail,
       telephone AS Telephone,
       principal_name AS userPrincipalName,
       create_timestamp AS createTimeStamp,
       when_created AS whenCreated,
       when_changed AS whenChanged,
       office AS Location,
       dn AS DistinguishedName,
       last_logon AS LastLogOn,
       CASE WHEN last_logon RLIKE r'\A[0-9]+\z' AND try_cast(last_logon AS bigint) BETWEEN 1 AND {last_tick}
            THEN timestampadd(MICROSECOND, try_cast(last_logon AS bigint) div 10, TIMESTAMP_NTZ '1601-01-01')
       END AS LastLogOnDate,
       home_drive AS HomeDir,
       home_directory AS HomeDirectory,
       rtrim(substr(dn, instr(dn, ',') + 1)) AS OrgUnit,
       script_path AS ScriptPath,
       manager AS Manager,
       CASE WHEN instr(lower(manager), ',ou') >= 4
            THEN substr(manager, instr(manager, '=') + 1, instr(lower(manager), ',ou') - 4)
       END AS ReportsToCN
FROM {entries}
WHERE endswith(',' || lower(dn), {base})
  AND exists(object_class, class -> lower(class) = 'user')
  AND lower(object_category) = 'person'
  AND endswith(lower(mail), {domain})
  AND coalesce(given_name, surname) IS NOT NULL
  AND length(rtrim(title)) > 3
  AND coalesce(last_logon, telephone) IS NOT NULL
"""

# Each position is replicated once per salt of its login; most logins have only one. As in
# ``skew_join``, the ``route`` key forces a separate shuffle for that join so skewed logins can be split.
_POSITION_VIEW_SQL = """
WITH holders AS (
    SELECT *, lower(rtrim(Account)) AS login, pmod(xxhash64(DistinguishedName), {salts}) AS salt FROM {people}
), salts AS (
    SELECT login, hash(login) AS route, collect_set(salt) AS salts FROM holders GROUP BY login
), posts AS (
    SELECT struct(post.*) AS post, salts.login, explode(salts.salts) AS salt
    FROM {positions} AS post
    JOIN salts ON lower(rtrim(login_name)) = salts.login AND hash(lower(rtrim(login_name))) = salts.route
)
SELECT /*+ MERGE(posts) */
       post.login_name AS LoginName,
       post.emp_no AS EmpNo,
       HomeDir,
       createTimeStamp,
       OrgUnit,
       rtrim(substr(Manager, instr(Manager, ',') + 1)) AS ReportsToOU,
       post.position_code AS PositionCode,
       post.position_desc AS PositionDesc,
       post.job_code AS JobCode,
       post.locn AS Locn,
       post.locn_desc AS LocnDesc,
       post.reports_to_position AS ReportsToPosition,
       post.reports_to_position_desc AS ReportsToPositionDesc
FROM posts JOIN holders USING (login, salt)
"""


def define_people_view(
    spark: SparkSession,
    entries_table: str,
    base_dn: str,
    mail_domain: str,
    name: str = PEOPLE_VIEW,
) -> DataFrame:
    """Create or replace a view equivalent to ``directory_users`` over a table name or Parquet path."""
    base = sql_string_literal("," + base_dn.lower())
    domain = sql_string_literal("@" + mail_domain.lower())
    query = _PEOPLE_VIEW_SQL.format(
        entries=sql_table_reference(spark, entries_table),
        base=base,
        domain=domain,
        last_tick=MAX_FILETIME_TICKS,
    )
    return define_view(spark, name, query)


def define_position_view(
    spark: SparkSession,
    positions_table: str,
    people_view: str = PEOPLE_VIEW,
    name: str = POSITION_VIEW,
) -> DataFrame:
    """Create or replace a view that joins each position to every people view row with the same login."""
    sources = {
        "positions": sql_table_reference(spark, positions_table),
        "people": sql_table_reference(spark, people_view),
    }
    return define_view(
        spark, name, _POSITION_VIEW_SQL.format(**sources, salts=LOGIN_SALTS)
    )
