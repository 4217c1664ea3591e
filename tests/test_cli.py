"""End-to-end CLI tests, from argument parsing to published output."""

import pytest

from keymend.cli import main
from keymend.plans.directory.expected_sql import DIRECTORY_USERS, POSITION_DIRECTORY
from keymend.plans.ledger.expected_sql import LEDGER_REMAP
from keymend.session import apply_defaults
from keymend.streaming.expected_sql import STREAM_LEDGER_MERGE
from tests.support import add_file, assert_matches_sql, row_multiset


@pytest.fixture
def run(spark, odd_folder, tmp_path):
    """Provide a CLI runner that expands ``@name`` to that extract's path and returns the output folder."""

    def run_command(line):
        args = [
            f"{odd_folder}/{arg[1:]}.parquet" if arg[0] == "@" else arg
            for arg in line.split()
        ]
        main([*args, "--output", str(tmp_path / "out")])
        return tmp_path / "out"

    return run_command


def test_list(capsys):
    main(["list"])
    assert "ledger_remap " in capsys.readouterr().out


def test_run_with_parameters(spark, run, odd_folder):
    options = "--set today=2024-01-11 --set limit_days=9"
    output = run(f"run dormant_accounts --extracts {odd_folder} {options}")
    idle_df = spark.read.parquet(str(output)).filter(
        "idle_days = 10 AND state <> 'disabled'"
    )
    assert set(row_multiset(idle_df.select("state"))) == {("dormant",)}


@pytest.mark.parametrize(
    "setting, complaint",
    [
        ("colour=red", "no parameter colour"),
        ("today=soon", "bad value"),
        ("today", "name=value"),
    ],
)
def test_run_rejects_invalid_setting(run, odd_folder, setting, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(f"run dormant_accounts --extracts {odd_folder} --set {setting}")


def test_run_publishes_all_job_tables_and_is_idempotent(run, odd_folder):
    for _ in range(2):
        output = run(f"run ledger_remap_rollback --extracts {odd_folder}")
    output_names = {entry.stem for entry in output.glob("[!.]*")}
    assert output_names == {
        "applied_account_map",
        "ledger_lines",
        "undo_log",
        "_JOB",
        "_PUBLISHED",
    }


@pytest.mark.parametrize(
    "line, other",
    [
        ("export-logins --servers @servers --catalog @login_catalog", "--login sa"),
        ("run dormant_accounts --extracts {}", "--set limit_days=9"),
    ],
)
def test_rejects_existing_output_when_parameters_change(run, odd_folder, line, other):
    for _ in range(2):
        run(f"{line.format(odd_folder)} {other}")
    with pytest.raises(SystemExit, match="give a new output"):
        run(line.format(odd_folder))


@pytest.mark.parametrize("query", ["orphan_users", "server_migration"])
def test_rejects_existing_output_when_input_data_changes(run, extracts, query):
    folder = extracts(db_users=[("A", "billing", "jo")])
    for _ in range(2):
        run(f"run {query} --extracts {folder}")
    add_file(folder, "db_users", [("A", "billing", "al")])
    with pytest.raises(SystemExit, match="give a new output"):
        run(f"run {query} --extracts {folder}")


def test_recommendations_without_holdout_use_all_memberships(spark, run, extracts):
    members_by_group = {
        "a": ["jo", "al"],
        "b": ["jo", "al"],
        "c": ["jo", "al"],
        "d": ["jo"],
        "e": ["jo"],
    }
    entries = [
        {"dn": dn, "object_class": ["group"], "members": members}
        for dn, members in members_by_group.items()
    ]
    folder = extracts(
        directory_entries=entries
        + [{"dn": dn, "object_class": ["user"]} for dn in ("jo", "al")]
    )
    output = run(
        f"run group_recommendations --extracts {folder} --set hold_out=false --set per_user=1"
    )
    assert row_multiset(spark.read.parquet(str(output))) == row_multiset(
        [("al", 1, "d", 0.25)]
    )


def test_rejects_existing_folder_that_is_not_a_published_output(run, tmp_path):
    (tmp_path / "out").mkdir()
    with pytest.raises(SystemExit, match="exists already"):
        run("relink-users --users @db_users --catalog @login_catalog")


def test_stream(spark, run, odd_folder, tmp_path):
    run(
        f"stream stream_ledger_merge --extracts {odd_folder} --snapshot {tmp_path}/totals"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/totals"), odd_folder, STREAM_LEDGER_MERGE
    )


def test_correct_ledger(spark, run, odd_folder):
    table_args = "--headers @ledger_headers --lines @ledger_lines --assets @asset_lines"
    output = run(f"correct-ledger --crosswalk @account_map {table_args}")
    lines_df = spark.read.parquet(f"{output}/ledger_lines.parquet")
    assert_matches_sql(lines_df.drop("loaded_at"), odd_folder, LEDGER_REMAP)


def test_undo_correction(spark, run, odd_folder, tmp_path):
    main(
        [
            "run",
            "ledger_remap_rollback",
            "--extracts",
            odd_folder,
            "--output",
            f"{tmp_path}/corrected",
        ]
    )
    output = run(f"undo-correction --correction {tmp_path}/corrected")
    assert_matches_sql(
        spark.read.parquet(str(output)), odd_folder, "SELECT * FROM ledger_lines"
    )


def test_load_crosswalk(spark, run, tmp_path):
    csv_path = tmp_path / "typed.csv"
    csv_path.write_text(
        'old_index,old_account,new_account,new_index\n"1",a,b,"2"\n?,c,d,4\n'
    )
    run(f"load-crosswalk --csv {csv_path} --table typed.crosswalk")
    assert row_multiset(spark.table("typed.crosswalk")) == row_multiset(
        [(1, "a", "b", 2)]
    )


def test_user_groups(spark, run):
    output = run("user-groups --entries @directory_entries --account SVC_AUDIT")
    assert set(
        row_multiset(spark.read.parquet(str(output)).selectExpr("lower(account)"))
    ) == {("svc_audit",)}


def test_export_logins(run):
    output = run("export-logins --servers @servers --catalog @login_catalog --login sa")
    lines = [
        line
        for part in output.glob("*/part-*")
        for line in part.read_text().splitlines()
    ]
    assert {line.lower().rstrip() for line in lines if line.startswith("--")} == {
        "-- login: sa"
    }


def test_published_views_are_replaceable_and_visible_to_other_sessions(
    spark, odd_folder
):
    table_args = f"--entries {odd_folder}/directory_entries.parquet --positions {odd_folder}/positions.parquet"
    line = f"publish-views {table_args} --people-view hr.people --position-view lookup.positions"
    main([*line.split(), "--mail-domain", "it's.nowhere"])
    assert spark.table("lookup.positions").count() == 0
    main(line.split())
    other_session = apply_defaults(spark.newSession())
    assert_matches_sql(other_session.table("hr.people"), odd_folder, DIRECTORY_USERS)
    assert_matches_sql(
        other_session.table("lookup.positions"), odd_folder, POSITION_DIRECTORY
    )


def test_migrate_servers(run):
    output = run(
        "migrate-servers --servers @servers --catalog @login_catalog --users @db_users"
    )
    assert {table.stem for table in output.glob("*.parquet")} == {
        "logins",
        "not_created",
        "users",
    }


def test_relink_users(spark, run):
    output = run("relink-users --users @db_users --catalog @login_catalog --skip GIS")
    users_df = spark.read.parquet(str(output))
    assert set(row_multiset(users_df.filter("db_name = 'gis'").select("action"))) == {
        ("skipped",)
    }
    assert users_df.filter("db_name = 'master' AND action = 'ok'").count() > 0
