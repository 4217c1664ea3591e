"""Example-based tests for the people view, nested groups, login scripts and orphaned users."""

from datetime import datetime

import pytest

from keymend.plans.directory import queries as directory
from keymend.plans.directory.people import directory_users, find_excluded_entries
from keymend.plans.groups.membership import get_groups_for_user
from keymend.plans.logins.database_users import reconcile_users
from keymend.plans.logins.moving import migrate_servers
from keymend.plans.logins.queries import stale_server_access
from keymend.plans.logins.scripts import export_scripts
from keymend.sources.tables import extract_path, read_extract, read_extracts
from tests.support import row_multiset


def person(account, **attributes):
    return {
        "dn": f"CN={account},OU=IT,DC=x",
        "object_class": ["user"],
        "object_category": "Person",
        "account": account,
        "surname": "Doe",
        "title": "Clerk",
        "mail": f"{account}@x.test",
        "last_logon": "0",
    } | attributes


def group(name, *members, base="DC=x"):
    return {
        "dn": f"CN={name},{base}",
        "cn": name,
        "object_class": ["group"],
        "members": members,
    }


def test_people_view_fills_missing_values_and_keeps_zero_last_logon(table):
    entries = table("directory_entries", [person("a"), person("b", last_logon=None)])
    columns = "Account", "FirstName", "LastLogOnDate", "OrgUnit"
    for options, fill_value in (({}, "'"), ({"missing": ""}, "")):
        people = directory_users(entries, "dc=X", "X.test", **options).select(*columns)
        assert row_multiset(people) == row_multiset(
            [("a", fill_value, None, "OU=IT,DC=x")]
        )


def test_limit_is_applied_before_title_filter(table):
    entries = table(
        "directory_entries", [person("c"), person("b"), person("a", title="CEO")]
    )
    assert row_multiset(
        directory_users(entries, "DC=x", "x.test", limit=2).select("Account")
    ) == row_multiset(["b"])


def test_every_entry_is_included_or_reported_as_excluded(spark, odd_folder):
    entries = read_extract(spark, odd_folder, "directory_entries")
    scope = "DC=example,DC=org", "example.org"
    included = directory_users(entries, *scope).select("DistinguishedName")
    assert row_multiset(included) + row_multiset(
        find_excluded_entries(entries, *scope).select("dn")
    ) == row_multiset(entries.select("dn"))


def test_position_view_reflects_replaced_people_view(spark, odd_folder):
    assert directory.position_directory(spark, odd_folder).count() > 0
    directory.directory_users(spark, odd_folder, mail_domain="nowhere.test")
    assert spark.table("position_directory").count() == 0


def test_people_view_matches_dataframe_function(spark, odd_folder):
    expected = directory_users(
        read_extract(spark, odd_folder, "directory_entries"),
        "DC=example,DC=org",
        "example.org",
    )
    view = directory.directory_users(spark, odd_folder)
    assert (view.dtypes, row_multiset(view)) == (
        expected.dtypes,
        row_multiset(expected),
    )


def principal_row(server, name, sid, login_type="S"):
    return (server, "principals", name, sid, login_type)


def test_reports_inactive_accounts_with_server_access(spark, extracts):
    # Windows FILETIME values for 2024-01-01 and 2024-12-31.
    people = [
        person("idle", last_logon="133485408000000000"),
        person("busy", last_logon="133800768000000000"),
    ]
    people += [
        person("never"),
        person("barred"),
        person("off", account_control=2),
        person("outside"),
    ]
    team = group("Team", *(entry["dn"] for entry in people[:5])) | {"account": "team"}
    logins = [
        principal_row("A", "EXAMPLE\\team", b"t", "G"),
        principal_row("B", "EXAMPLE\\idle", b"i", "U"),
    ]
    deny_row = {
        "server_name": "A",
        "catalog_view": "access",
        "login_name": "EXAMPLE\\barred",
        "deny_login": 1,
    }
    logins += [principal_row("A", "EXAMPLE\\barred", b"b", "U"), deny_row]
    stale_access = stale_server_access(
        spark, extracts(directory_entries=[*people, team], login_catalog=logins)
    )
    expected = [
        ("cn=idle,ou=it,dc=x", "dormant", 366, 2, 1),
        ("cn=never,ou=it,dc=x", "never", None, 1, 0),
    ]
    assert row_multiset(stale_access) == row_multiset(expected)


def test_migrates_two_servers_to_one_target(table):
    server_targets = {"A": "T", "B": "T", "C": "C", "D": "unknown", "T": None}
    logins = [principal_row("T", "jo", b"1"), principal_row("T", "same", b"2")]
    logins += [
        principal_row("A", "Jo ", b"3"),
        principal_row("A", "same", b"2"),
        principal_row("A", "twin", b"1"),
    ]
    logins += [
        principal_row("A", "new", b"4", "U"),
        principal_row("B", "NEW", b"4"),
        principal_row("A", "sa", b"5"),
    ]
    logins += [
        principal_row("A", "rival", b"6"),
        principal_row("B", "rival", b"7"),
        principal_row("C", "stays", b"8"),
    ]
    users = [
        ("A", "app", "jo", b"3"),
        ("A", "app", "new", b"4"),
        ("B", "app", "new", None),
    ]
    users += [
        ("B", "app", "rival", b"7"),
        ("B", "app", "lost", b"9"),
        ("A", "Master", "jo"),
        ("C", "app", "stays"),
    ]
    migration = migrate_servers(
        table(
            "servers",
            [
                {"server_name": name, "target_server": target}
                for name, target in server_targets.items()
            ],
        ),
        table("login_catalog", logins),
        table("db_users", users),
    )
    assert row_multiset(migration.logins) == row_multiset(
        [
            ("T", "jo", b"1", True, False),
            ("T", "same", b"2", True, False),
            ("T", "new", b"4", True, True),
        ]
    )
    assert row_multiset(
        migration.not_created.select("server_name", "login_name", "reason")
    ) == row_multiset(
        [
            ("A", "jo", "name_taken"),
            ("A", "same", "present"),
            ("A", "twin", "sid_taken"),
        ]
        + [("A", "rival", "contested"), ("B", "rival", "contested")]
    )
    assert row_multiset(
        migration.users.select("user_name", "sid", "action", "broken")
    ) == row_multiset(
        [
            ("jo", b"1", "relink", False),
            ("new", b"4", "ok", False),
            ("new", b"4", "relink", False),
        ]
        + [("rival", b"7", "no_login", True), ("lost", b"9", "no_login", False)]
    )


@pytest.mark.parametrize(
    "account, names", [("U", "ABCE"), ("*", ""), ("u' OR ''='", "")]
)
def test_resolves_nested_groups_with_diamond_cycle_and_cross_domain_paths(
    table, account, names
):
    entries = [
        person("u"),
        group("A", "cn=U,ou=it,dc=x", "CN=C,DC=x"),
        group("B", "CN=u,OU=IT,DC=x", None),
        group("C", "CN=A,DC=x", "CN=B,DC=x"),
        group("D", "CN=C,DC=x", base="DC=y"),
        group("E", "CN=D,DC=y"),
        group("F", "CN=gone,DC=x"),
    ]
    user_groups = get_groups_for_user(
        table("directory_entries", entries), "DC=x", account
    )
    assert row_multiset(user_groups) == row_multiset(
        (name, f"LDAP://CN={name},DC=x") for name in names
    )


def catalog_row(server, view, name, **columns):
    return {"server_name": server, "catalog_view": view, "login_name": name} | columns


def run_export(spark, folder, output_dir, name=None):
    input_paths = extract_path(folder, "servers"), extract_path(folder, "login_catalog")
    return export_scripts(spark, *input_paths, str(output_dir), name)


def read_script_lines(output_dir, server):
    part_files = sorted((output_dir / f"server_name={server}").glob("part-*"))
    return "".join(part_file.read_text() for part_file in part_files).splitlines()


def test_exports_version_specific_script_per_server(spark, extracts, tmp_path):
    captured_at = datetime(2024, 1, 5, 9, 7, 30)
    # The password hashes and SIDs are synthetic test data.
    catalog = [
        catalog_row("new", "principals", "sa", login_type="S"),
        catalog_row(
            "new", "principals", "X\\jo", login_type="U", default_database="d]b"
        ),
        catalog_row(
            "new", "principals", "a]b", login_type="S", sid=b"\x01", is_disabled=1
        ),
        catalog_row("new", "access", "A]B ", deny_login=1, has_access=0),
        catalog_row(
            "new", "policy", "a]b", password_hash=b"\xab", is_expiration_checked=0
        ),
        catalog_row("new", "legacy", "left over"),
        catalog_row(
            "old", "legacy", "o'x", xstatus=2050, password_hash=b"\x0f", sid=b"\x02"
        ),
        catalog_row("old", "legacy", "X\\jo", xstatus=5),
    ]
    servers = [
        ("new", "v9.0", captured_at),
        ("old", "v8.9", captured_at),
        ("bare", "v10.0", captured_at),
    ]
    folder = extracts(servers=servers, login_catalog=catalog)
    for _ in range(2):
        run_export(spark, folder, tmp_path / "out")

    assert read_script_lines(tmp_path / "out", "bare") == ["No login(s) found."]
    assert read_script_lines(tmp_path / "out", "new") == [
        "/* sp_help_revlogin script ",
        "** Generated Jan  5 2024  9:07AM on new */",
        "",
        "",
        "-- Login: X\\jo",
        "CREATE LOGIN [X\\jo] FROM WINDOWS WITH DEFAULT_DATABASE = [d]]b]",
        "",
        "-- Login: a]b",
        "CREATE LOGIN [a]]b] WITH PASSWORD = 0xAB HASHED, SID = 0x01, CHECK_EXPIRATION = OFF;"
        " DENY CONNECT SQL TO [a]]b]; ALTER LOGIN [a]]b] DISABLE",
    ]
    assert read_script_lines(tmp_path / "out", "old")[3:] == [
        "DECLARE @pwd sysname",
        "",
        "-- Login: X\\jo",
        "EXEC master..sp_denylogin 'X\\jo'",
        "",
        "-- Login: o'x",
        "SET @pwd = CONVERT (varchar(256), 0x0F)",
        "EXEC master..sp_addlogin 'o''x', @pwd, @sid = 0x02, @encryptopt = 'skip_encryption_old'",
    ]


def test_long_script_preserves_line_order_across_part_files(spark, extracts, tmp_path):
    catalog = [catalog_row("big", "legacy", f"login{n}") for n in range(2000)]
    folder = extracts(
        servers=[("big", None, datetime(2024, 1, 1))], login_catalog=catalog
    )
    lines = run_export(spark, folder, tmp_path / "out")
    assert len(list(tmp_path.glob("out/*/part-*"))) > 1
    assert read_script_lines(tmp_path / "out", "big") == [
        row.line for row in sorted(lines.collect())
    ]


def test_edge_case_server_names_get_distinct_partition_directories(
    spark, extracts, tmp_path
):
    names = ["", "..", "a/b", "a\\b", "É", "Ö", "L" * 300]
    run_export(
        spark,
        extracts(servers=[(name, None, datetime.min) for name in names]),
        tmp_path / "out",
    )
    assert len(list(tmp_path.glob("out/server_name=*"))) == len(names)


def test_user_relinking_is_idempotent(spark, odd_folder):
    users, catalog = read_extracts(spark, odd_folder, "db_users", "login_catalog")
    first_run = reconcile_users(users, catalog)
    second_run = reconcile_users(first_run.drop("action"), catalog)
    assert first_run.filter("action = 'relink'").count() > 0
    assert second_run.filter("action = 'relink'").count() == 0
