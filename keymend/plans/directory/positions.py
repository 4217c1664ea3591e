"""Employee positions from the personnel feed, reconciled with the directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from keymend.functions.columns import ColumnOrName
from keymend.functions.text import normalize_name, null_if_empty
from keymend.operators.joins import force_shuffle_join, semi_join, skew_join
from keymend.operators.mutate import update_from
from keymend.operators.ordering import to_periods
from keymend.plans.directory.people import ListingRules
from keymend.sources.workspace import materialize, materialize_with_metrics


def login_key(name: ColumnOrName) -> Column:
    """Normalize a login or account name into the ``login`` join key; null if the name is blank."""
    return null_if_empty(normalize_name(name)).alias("login")


def current_positions(positions: DataFrame) -> DataFrame:
    """Return the latest row per employee, breaking ties on the remaining columns, descending.

    Uses an aggregate rather than a window to allow partial aggregation and streaming input.
    """
    other_cols = [
        name for name in positions.columns if name not in ("emp_no", "effective_at")
    ]
    latest = F.max(struct("effective_at", *other_cols)).alias("latest")
    valid_positions = positions.filter("emp_no IS NOT NULL")
    return valid_positions.groupBy("emp_no").agg(latest).select("emp_no", "latest.*")


def update_entries(entries: DataFrame, positions: DataFrame) -> DataFrame:
    """Update each entry's title and office from its latest positions row and add a ``matched`` flag."""
    return update_from(
        entries,
        positions,
        on=(null_if_empty(normalize_name("account")), normalize_name("login_name")),
        assign={"title": "position_desc", "office": "locn_desc"},
        on_many="max",
        order_by=["effective_at"],
        matched="matched",
    )


def find_login_gaps(
    entries: DataFrame, positions: DataFrame, rules: ListingRules
) -> DataFrame:
    """Return logins that are in the personnel feed or the people view but not both, with the reason."""
    is_listed = rules.is_candidate() & rules.is_in_use()
    logins = positions.select(
        normalize_name("login_name").alias("login"), lit("position").alias("kind")
    ).union(
        entries.select(
            normalize_name("account"), when(is_listed, "listed").otherwise("unlisted")
        )
    )
    gap_expr = "if(position_rows = 0, 'no_position', if(entries = 0, 'no_account', 'filtered_out'))"
    return (
        logins.filter("login <> ''")
        .groupBy("login")
        .agg(
            expr("count_if(kind = 'position') AS position_rows"),
            expr("count_if(kind <> 'position') AS entries"),
            expr("count_if(kind = 'listed') AS listed"),
        )
        .filter("(position_rows = 0) <> (listed = 0)")
        .withColumn("gap", expr(gap_expr))
    )


def build_position_periods(positions: DataFrame) -> DataFrame:
    """Build the validity periods of each employee's positions, regardless of input order."""
    deduplicated = (
        positions.dropna(subset=["emp_no", "position_code", "effective_at"])
        .groupBy("emp_no", "effective_at")
        .agg(F.max("position_code").alias("position_code"))
    )
    effective_date = col("effective_at").cast("date")
    return to_periods(
        deduplicated,
        "emp_no",
        "effective_at",
        "position_code",
        time_slice=effective_date,
    )


def compare_reporting_lines(entries: DataFrame, positions: DataFrame) -> DataFrame:
    """Check whether any of each employee's directory managers is also their supervisor in the feed.

    Supervisors are the logins of the current holders of the position that the employee reports to.
    A first pass compares only the min and max of each list, which fully covers lists of up to two
    logins. The full lists are compared only for employees that this leaves unresolved.
    """
    employees = materialize(
        current_positions(positions).select(
            "emp_no",
            "position_code",
            login_key("login_name"),
            col("reports_to_position").alias("post"),
        )
    )
    managers = materialize(_managers_by_login(entries))
    supervisors = employees.selectExpr(
        "position_code AS post", "login AS boss"
    ).dropna()
    for key, lookup, role in (
        ("login", managers, "manager"),
        ("post", supervisors, "supervisor"),
    ):
        employees = skew_join(
            employees, _summarize_managers(lookup, key, role), key, "left"
        )

    status = """CASE WHEN managers IS NULL THEN 'no_account'
                     WHEN supervisors IS NULL THEN 'no_supervisor'
                     WHEN managers = 0 THEN 'no_manager'
                     WHEN first_manager IN (first_supervisor, last_supervisor)
                       OR last_manager IN (first_supervisor, last_supervisor) THEN 'agree'
                     WHEN managers <= 2 AND supervisors <= 2 THEN 'differ' END AS status"""
    classified, metrics = materialize_with_metrics(
        employees.selectExpr(
            "emp_no",
            "position_code",
            "login",
            "post",
            "managers",
            "supervisors",
            status,
        ),
        unsettled=count_if(isnull("status")),
    )
    resolved = classified.filter("status IS NOT NULL").select(
        "emp_no", "position_code", "status"
    )
    if not metrics["unsettled"]:
        return resolved
    unresolved = materialize(classified.filter("status IS NULL"))
    return resolved.unionByName(
        _compare_manager_lists(unresolved, managers, supervisors)
    )


def _summarize_managers(managers: DataFrame, key: str, role: str) -> DataFrame:
    """Return each key's min ``boss``, its max if different, and an upper bound on the distinct count."""
    min_login = F.min("boss")
    max_login = F.max("boss")
    return managers.groupBy(key).agg(
        min_login.alias(f"first_{role}"),
        when(min_login != max_login, max_login).alias(f"last_{role}"),
        when(min_login == max_login, 1).otherwise(count("boss")).alias(f"{role}s"),
    )


def _compare_manager_lists(
    employees: DataFrame, managers: DataFrame, supervisors: DataFrame
) -> DataFrame:
    """Compute ``status`` for employees with both managers and supervisors, comparing only their lists."""
    managers = materialize(semi_join(managers, employees, "login").distinct())
    supervisors = materialize(semi_join(supervisors, employees, "post").distinct())
    matches = _with_common_boss(employees, managers, supervisors).withColumn(
        "agrees", lit(True)
    )
    joined = skew_join(employees, matches, ["login", "post"], "left")
    return joined.selectExpr(
        "emp_no", "position_code", "if(agrees, 'agree', 'differ') AS status"
    )


def _with_common_boss(
    employees: DataFrame, managers: DataFrame, supervisors: DataFrame
) -> DataFrame:
    """Return the (``login``, ``post``) pairs where one of the login's managers holds that position.

    Either list may be very large, so expand the shorter one and semi-join it against the longer.
    """
    pairs = employees.select(
        "login", "post", expr("managers <= supervisors AS few_managers")
    ).distinct()
    with_managers = skew_join(pairs.filter("few_managers"), managers, "login")
    with_supervisors = skew_join(pairs.filter("NOT few_managers"), supervisors, "post")
    matches = skew_join(
        with_managers, supervisors, ["post", "boss"], "left_semi"
    ).unionByName(skew_join(with_supervisors, managers, ["login", "boss"], "left_semi"))
    return matches.select("login", "post").distinct()


def _managers_by_login(entries: DataFrame) -> DataFrame:
    """Return each entry's ``login`` with its manager's login as ``boss``, or null if it has none."""
    manager_refs = entries.select(login_key("account"), lower("manager").alias("dn"))
    accounts = entries.select(lower("dn"), login_key("account")).toDF("dn", "boss")
    # Force a shuffle join: DNs are long and compress well, so the optimizer badly underestimates this side.
    return skew_join(
        manager_refs.dropna(subset=["login"]),
        force_shuffle_join(accounts),
        "dn",
        "left",
    ).drop("dn")
