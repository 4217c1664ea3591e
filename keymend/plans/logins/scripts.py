"""Generate scripts that recreate logins on another server. The generated SQL is never executed here."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from keymend.functions.binary import hex_literal
from keymend.functions.predicates import has_flag, name_filter
from keymend.functions.text import (
    fill_template,
    normalize_name,
    quote_literal,
    quote_name,
    extract_version_number,
)
from keymend.functions.times import format_default_timestamp
from keymend.operators.joins import enrich, skew_join
from keymend.plans.logins.catalog import (
    ADMIN_LOGIN,
    DENIED_MASK,
    OLD_HASH_FORMAT_MASK,
    SQL_TYPE,
    WINDOWS_MASK,
    WINDOWS_TYPES,
    is_local_legacy,
    view,
)
from keymend.session import apply_defaults
from keymend.sources.jobs import Job
from keymend.sources.schemas import SCHEMAS
from keymend.sources.scripts import ScriptWriter
from keymend.sources.tables import read_table
from keymend.sources.workspace import materialize

FIRST_MODERN_VERSION = 9

# Statement and clause templates for modern scripts, in the exact syntax the target server expects.
_WINDOWS_LOGIN = "CREATE LOGIN {} FROM WINDOWS"
_SQL_LOGIN = "CREATE LOGIN {} WITH PASSWORD = {} HASHED, SID = {}"
_DEFAULT_DATABASE = "DEFAULT_DATABASE = {}"
_CHECK_POLICY = "CHECK_POLICY = {}"
_CHECK_EXPIRATION = "CHECK_EXPIRATION = {}"
_DENY = "DENY CONNECT SQL TO {}"
_REVOKE = "REVOKE CONNECT SQL TO {}"
_DISABLE = "ALTER LOGIN {} DISABLE"

# Statement templates for legacy scripts.
_LEGACY_DECLARATION = "DECLARE @pwd sysname"
_LEGACY_DENY = "EXEC master..sp_denylogin {}"
_LEGACY_GRANT = "EXEC master..sp_grantlogin {}"
_LEGACY_HASH = "SET @pwd = CONVERT (varbinary(256), {})"
_LEGACY_OLD_HASH = "SET @pwd = CONVERT (varchar(256), {})"
_LEGACY_ADD = (
    "EXEC master..sp_addlogin {}, {}, @sid = {}, @encryptopt = 'skip_encryption'"
)
_LEGACY_OLD_ADD = (
    "EXEC master..sp_addlogin {}, {}, @sid = {}, @encryptopt = 'skip_encryption_old'"
)

# Header, comment and placeholder lines shared by both script formats.
_TITLE = "/* sp_help_revlogin script "
_GENERATED = "** Generated {} on {} */"
_COMMENT = "-- Login: {}"
_NOTHING_FOUND = "No login(s) found."


def build_modern_statements(
    catalog: DataFrame, login_name: str | None = None
) -> DataFrame:
    """Build a ``statement`` for each modern login except the administrator, or only for ``login_name``."""
    catalog = _filter_logins(catalog, login_name).withColumn(
        "login", normalize_name("login_name")
    )
    join_keys = ["server_name", "login"]
    policy_cols = ["password_hash", "is_policy_checked", "is_expiration_checked"]
    logins = (
        view(catalog, "principals")
        .filter(col("login_type").isin(SQL_TYPE, *WINDOWS_TYPES))
        .select(
            *join_keys,
            "login_name",
            "login_type",
            "sid",
            "default_database",
            "is_disabled",
        )
        .distinct()
    )
    logins = enrich(
        logins, view(catalog, "access"), join_keys, ["deny_login", "has_access"]
    )
    # Only SQL logins have a password policy, so null out the join key for other types to prevent matches.
    logins = logins.withColumn(
        "login", when(col("login_type") == SQL_TYPE, col("login"))
    )
    logins = enrich(logins, view(catalog, "policy"), join_keys, policy_cols)
    return logins.select(
        "server_name", "login_name", _format_modern_statement().alias("statement")
    ).distinct()


def build_legacy_statements(
    catalog: DataFrame, login_name: str | None = None
) -> DataFrame:
    """Build a ``statement`` for each local legacy login, with the ``hash_line`` that must precede it."""
    quoted_name = quote_literal("login_name")
    is_windows = has_flag("xstatus", WINDOWS_MASK)
    is_old_hash = has_flag("xstatus", OLD_HASH_FORMAT_MASK)
    has_hash = ~is_windows & isnotnull("password_hash")
    add_login_args = (
        quoted_name,
        when(has_hash, "@pwd").otherwise("NULL"),
        hex_literal("sid"),
    )
    statement = (
        when(
            is_windows & has_flag("xstatus", DENIED_MASK),
            fill_template(_LEGACY_DENY, quoted_name),
        )
        .when(is_windows, fill_template(_LEGACY_GRANT, quoted_name))
        .when(is_old_hash, fill_template(_LEGACY_OLD_ADD, *add_login_args))
        .otherwise(fill_template(_LEGACY_ADD, *add_login_args))
    )
    hash_hex = hex_literal("password_hash")
    assignment = when(is_old_hash, fill_template(_LEGACY_OLD_HASH, hash_hex)).otherwise(
        fill_template(_LEGACY_HASH, hash_hex)
    )
    hash_line = when(has_hash, assignment)
    return (
        _filter_logins(catalog, login_name)
        .filter(is_local_legacy())
        .select(
            "server_name",
            "login_name",
            hash_line.alias("hash_line"),
            statement.alias("statement"),
        )
        .distinct()
    )


def build_statements(catalog: DataFrame, login_name: str | None = None) -> DataFrame:
    """Union the modern and legacy statements, tagging each row with its ``form``."""
    modern = build_modern_statements(catalog, login_name).withColumn(
        "form", lit("modern")
    )
    legacy = build_legacy_statements(catalog, login_name).withColumn(
        "form", lit("legacy")
    )
    combined = modern.unionByName(legacy, allowMissingColumns=True)
    return combined.select(
        "server_name", "form", "login_name", "hash_line", "statement"
    )


def build_script_lines(
    servers: DataFrame, catalog: DataFrame, login_name: str | None = None
) -> DataFrame:
    """Return each server's full script as numbered lines, in the format its version requires."""
    return _build_scripts(servers, catalog, login_name).numbered()


def export_scripts(
    spark: SparkSession,
    servers_location: str,
    catalog_location: str,
    output: str | None,
    login_name: str | None = None,
) -> DataFrame:
    """Publish one text script per server to ``output`` and return the script lines."""
    apply_defaults(spark)
    job = Job(
        spark,
        "login_scripts",
        output,
        [servers_location, catalog_location],
        parameters={"login": login_name},
    )
    servers = read_table(spark, servers_location, SCHEMAS["servers"])
    catalog = read_table(spark, catalog_location, SCHEMAS["login_catalog"])
    writer = _build_scripts(servers, catalog, login_name)
    writer.write(job.path, job.origin)
    return writer.numbered()


def _build_scripts(
    servers: DataFrame, catalog: DataFrame, login_name: str | None
) -> ScriptWriter:
    is_modern = extract_version_number("version_banner") >= FIRST_MODERN_VERSION
    servers = servers.withColumn("form", when(is_modern, "modern").otherwise("legacy"))
    statements = materialize(
        skew_join(
            build_statements(catalog, login_name),
            servers,
            ["server_name", "form"],
            "left_semi",
        )
    )

    # Header rows have a null `entry`, so they sort first.
    entry_lines = array(
        lit(""), fill_template(_COMMENT, "login_name"), "hash_line", "statement"
    )
    body = statements.select(
        "server_name",
        struct("login_name", "statement", "hash_line").alias("entry"),
        posexplode(entry_lines).alias("place", "line"),
    )
    lines = body.unionByName(
        _build_headers(servers, statements), allowMissingColumns=True
    )
    return ScriptWriter(
        lines.filter("line IS NOT NULL"), "server_name", ["entry", "place"]
    )


def _filter_logins(catalog: DataFrame, login_name: str | None) -> DataFrame:
    return catalog.filter(name_filter("login_name", login_name, exclude=[ADMIN_LOGIN]))


def _format_modern_statement() -> Column:
    """Build the SQL for a modern login. ``concat_ws`` skips null clauses and their separators."""
    quoted_name = quote_name("login_name")
    database_clause = fill_template(_DEFAULT_DATABASE, quote_name("default_database"))
    sql_login_ddl = concat_ws(
        ", ",
        fill_template(
            _SQL_LOGIN, quoted_name, hex_literal("password_hash"), hex_literal("sid")
        ),
        database_clause,
        fill_template(_CHECK_POLICY, _on_or_off("is_policy_checked")),
        fill_template(_CHECK_EXPIRATION, _on_or_off("is_expiration_checked")),
    )
    windows_login_ddl = concat_ws(
        " WITH ", fill_template(_WINDOWS_LOGIN, quoted_name), database_clause
    )
    is_denied = col("deny_login") == 1
    is_revoked = col("has_access") == 0
    return concat_ws(
        "; ",
        when(col("login_type") == SQL_TYPE, sql_login_ddl).otherwise(windows_login_ddl),
        when(is_denied, fill_template(_DENY, quoted_name)).when(
            is_revoked, fill_template(_REVOKE, quoted_name)
        ),
        when(col("is_disabled") == 1, fill_template(_DISABLE, quoted_name)),
    )


def _on_or_off(flag_col: str) -> Column:
    return expr(f"CASE {flag_col} WHEN 1 THEN 'ON' WHEN 0 THEN 'OFF' END")


def _build_headers(servers: DataFrame, statements: DataFrame) -> DataFrame:
    header = array(
        lit(_TITLE),
        fill_template(
            _GENERATED, format_default_timestamp("captured_at"), "server_name"
        ),
        lit(""),
        when(col("form") == "legacy", _LEGACY_DECLARATION),
    )
    lines = when(isnull("count"), array(lit(_NOTHING_FOUND))).otherwise(header)
    servers_with_counts = servers.join(
        statements.groupBy("server_name").count(), "server_name", "left"
    )
    return servers_with_counts.select(
        "server_name", posexplode(lines).alias("place", "line")
    )
