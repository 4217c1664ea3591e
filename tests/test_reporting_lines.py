"""Tests for reconciling short and long lists of supervisors and managers. All logins are synthetic."""

import pytest

from keymend.plans.directory import positions
from keymend.plans.directory.expected_sql import REPORTING_LINE_CHECK
from keymend.plans.directory.queries import reporting_line_check
from tests.support import assert_matches_sql, row_multiset, executed_plan


@pytest.fixture
def staffed(extracts):
    """Return a factory that writes extracts from each login's managers and supervisors (one letter each)."""

    def write_staff_extracts(**reporting_lines):
        entries = [{"dn": f"CN={manager}", "account": manager} for manager in "abcde"]
        entries += [
            {"dn": "CN=blank", "account": " ", "manager": "CN=a"},
            {"dn": "CN=?"},
        ]
        position_rows = [{"emp_no": "nameless"}, {"login_name": "a"}]
        for login, (managers, supervisors) in reporting_lines.items():
            position_rows.append(
                {"emp_no": login, "login_name": login, "reports_to_position": login}
            )
            position_rows += [
                (supervisor, f"{login}{n}", login)
                for n, supervisor in enumerate([*supervisors, None])
            ]
            entries += [
                {"dn": f"CN={login}{n}", "account": login, "manager": f"cn={manager}"}
                for n, manager in enumerate(managers)
            ]
        return extracts(directory_entries=entries, positions=position_rows * 2)

    return write_staff_extracts


def get_statuses_by_employee(rows, logins):
    return {
        emp_no: status for emp_no, _, status in row_multiset(rows) if emp_no in logins
    }


def test_short_lists_with_nulls_and_duplicates_need_no_extra_join(spark, staffed):
    reporting_lines = {
        "agree": ("ab?", "bc"),
        "differ": ("aaa", "bc"),
        "no_manager": ("?z", "abc"),
        "no_supervisor": ("abc", ""),
        "no_account": ("", "a"),
    }
    folder = staffed(**reporting_lines)
    result = reporting_line_check(spark, folder)
    assert_matches_sql(result, folder, REPORTING_LINE_CHECK)
    assert get_statuses_by_employee(result, reporting_lines) == {
        status: status for status in reporting_lines
    }
    assert "Join" not in executed_plan(result)


def test_full_lists_are_compared_only_for_unresolved_employees(
    spark, staffed, monkeypatch
):
    captured_args = []
    original_compare = positions._with_common_boss
    monkeypatch.setattr(
        positions,
        "_with_common_boss",
        lambda *args: captured_args.extend(args) or original_compare(*args),
    )
    reporting_lines = {
        "ann": ("abbc?", "b"),
        "bo": ("c", "accd"),
        "cy": ("ace", "bd"),
        "di": ("abc", "cde"),
    }
    folder = staffed(**reporting_lines)
    rows = reporting_line_check(spark, folder).toArrow()
    assert_matches_sql(rows, folder, REPORTING_LINE_CHECK)
    assert get_statuses_by_employee(rows, reporting_lines) == {
        "ann": "agree",
        "bo": "agree",
        "cy": "differ",
        "di": "agree",
    }
    assert row_multiset(captured_args[0].select("emp_no")) == row_multiset(
        zip(["ann", "bo", "cy"])
    )
