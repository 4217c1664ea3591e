"""Tests for ledger merge rules and job behavior on interruption, rerun and invalid input."""

from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from keymend.plans.ledger import correction, incremental, stepwise
from keymend.plans.ledger.correction import (
    LedgerCheckError,
    LedgerLocations,
    correct_ledger,
)
from keymend.plans.ledger.crosswalk import load_crosswalk, read_with_mapping
from keymend.plans.ledger.expected_sql import LEDGER_REMAP_INCREMENTAL
from keymend.sources.folders import Folder
from keymend.sources.snapshots import StaleOutputError
from keymend.sources.stored_table import StoredTable
from keymend.sources.tables import read_extracts
from tests.support import add_file, assert_matches_sql, row_multiset, make_table

ACCOUNT_PAIRS = [(1, 10), (2, 10), (3, 30)]

# Each entry holds one document's (account, amount) rows: input, after merge, after stepwise replay.
DOCUMENTS = [
    ([(1, 5), (2, 7), (3, 1)], [(10, 12), (30, 1)], [(10, 12), (30, 1)]),
    (
        [(2, 7), (9, 4), (None, 2)],
        [(10, 7), (9, 4), (None, 2)],
        [(10, 7), (9, 4), (None, 2)],
    ),
    ([(1, 5), (2, -5)], [(10, 0)], [(10, 0)]),
    ([(1, 5), (1, 6), (3, 1)], [(10, 11), (30, 1)], [(1, None), (1, None), (3, 1)]),
    ([(2, 7), (2, 8), (3, 1)], [(10, 15), (30, 1)], [(30, 1)]),
    ([(1, 5), (1, 6), (2, 7)], [(10, 18)], [(1, 12), (1, 13)]),
    ([(1, 5), (2, 7), (2, 8)], [(10, 20)], [(1, 5), (2, 7), (2, 8)]),
    ([(1, 5), (10, 1)], [(10, 6)], [(10, 5), (10, 1)]),
    ([(10, 1), (10, 2)], [(10, 1), (10, 2)], [(10, 1), (10, 2)]),
    ([(1, 5), (2, None)], [(10, None)], [(10, None)]),
]


def postings_at_stage(stage):
    return [
        (doc_id, *line)
        for doc_id, stages in enumerate(DOCUMENTS)
        for line in stages[stage]
    ]


def numbered(rows):
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def line_multiset_without_ids(lines):
    return row_multiset(lines.select("doc_id", "account_index", "amount"))


@pytest.fixture
def mapping(table):
    return table("old_index bigint, new_index bigint", ACCOUNT_PAIRS)


@pytest.fixture
def folder(extracts):
    return extracts(
        account_map=[
            (old, "", "", new)
            for old, new in [*ACCOUNT_PAIRS, (4, 4), (5, None), (6, 7), (6, 8)]
        ],
        ledger_headers=[(0, 1, 2, 6)],
        ledger_lines=numbered(postings_at_stage(0)),
        asset_lines=[(1, 0, 1, 5), (1, 0, 2, 5)],
    )


def test_remap_applies_merge_rules_and_is_idempotent(table, mapping):
    merged = correction.remap_lines(
        table("ledger_lines", numbered(postings_at_stage(0))), mapping
    )
    assert line_multiset_without_ids(merged) == row_multiset(postings_at_stage(1))
    assert row_multiset(correction.remap_lines(merged, mapping)) == row_multiset(merged)


ACCOUNTS = st.integers(0, 7)
POSTINGS = st.tuples(
    st.sampled_from([None, *range(5)]),
    ACCOUNTS,
    st.decimals(-(10**12), 10**12, places=5),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(ACCOUNTS, ACCOUNTS, min_size=3),
    st.lists(POSTINGS, min_size=30),
    st.integers(1, 5),
)
def test_merge_matches_python_reference_for_any_partitioning(
    spark, targets, rows, num_partitions
):
    lines_by_key = defaultdict(list)
    for line_id, doc_id, account, amount in numbered(rows):
        lines_by_key[doc_id, targets.get(account, account)].append(
            (account, line_id, amount)
        )
    expected = []
    for (doc_id, account), group_lines in lines_by_key.items():
        if doc_id is not None and any(
            old_account in targets for old_account, _, _ in group_lines
        ):
            expected.append(
                (
                    min(group_lines)[1],
                    doc_id,
                    account,
                    sum(line[2] for line in group_lines),
                )
            )
        else:
            expected += [
                (line_id, doc_id, account, amount) for _, line_id, amount in group_lines
            ]

    lines = make_table(spark, "ledger_lines", numbered(rows)).repartition(
        num_partitions
    )
    mapping = make_table(spark, "old_index bigint, new_index bigint", targets.items())
    assert row_multiset(
        correction.remap_lines(lines, mapping).select(lines.columns[:4])
    ) == row_multiset(expected)


def test_merge_keeps_lowest_original_account_then_lowest_line_id(table, mapping):
    rows = [
        (1, 7, 2, 1, "a"),
        (3, 7, 1, 1, "b"),
        (2, 7, 1, 1, None),
        (4, None, 1, 1),
        (5, None, 2, 1),
    ]
    merged = correction.remap_lines(table("ledger_lines", rows), mapping)
    actual = merged.select("line_id", "account_index", "amount", "memo")
    assert row_multiset(actual) == row_multiset(
        [(2, 10, 3, None), (4, 10, 1, None), (5, 10, 1, None)]
    )


def test_merge_raises_on_amount_overflow(table, mapping):
    lines = table("ledger_lines", [(n, 1, n, Decimal(9 * 10**13)) for n in (1, 2)])
    with pytest.raises(PySparkException, match="overflows"):
        correction.remap_lines(lines, mapping).collect()


def test_replay_rules_and_reports(table, mapping, tmp_path):
    lines = table("ledger_lines", numbered(postings_at_stage(0)))
    replay = stepwise.publish_replay(lines, mapping, str(tmp_path))
    assert line_multiset_without_ids(replay.ledger_lines) == row_multiset(
        postings_at_stage(2)
    )
    assert row_multiset(replay.ambiguous_collisions) == row_multiset([(6, 10, 1, 2)])
    assert row_multiset(replay.unmapped_documents) == row_multiset(
        [(3, 3), (5, 2), (6, 3)]
    )


@pytest.mark.parametrize(
    "before, after",
    [
        ([(None, 3, 1), (1, 3, 1)], [(None, 30, 1), (1, 30, 1)]),
        (
            [(None, 1, 1), (None, 2, 1), (1, 3, 1)],
            [(None, 1, 1), (None, 2, 1), (1, 3, 1)],
        ),
        (
            [(None, 3, 1), (1, 3, 1), (2, 1, 1), (2, 1, 1)],
            [(None, 3, 1), (1, 30, 1), (2, 1, None), (2, 1, None)],
        ),
    ],
)
def test_replay_handles_null_doc_ids(table, mapping, before, after):
    replay = stepwise.replay_correction(
        table("ledger_lines", numbered(before)), mapping
    )
    assert line_multiset_without_ids(replay.ledger_lines) == row_multiset(after)


def test_job_publishes_all_tables_and_quarantines_invalid_mappings(
    spark, folder, tmp_path
):
    result = correct_ledger(spark, LedgerLocations.in_folder(folder), f"{tmp_path}/out")
    assert line_multiset_without_ids(result.lines) == row_multiset(postings_at_stage(1))
    assert "loaded_at" in result.lines.columns
    assert row_multiset(result.headers) == row_multiset([(0, 10, 10, 6, None)])
    assert row_multiset(result.assets) == row_multiset([(1, 0, 10, 5)] * 2)
    expected_reasons = [
        (4, "self"),
        (5, "incomplete"),
        (6, "conflict"),
        (6, "conflict"),
    ]
    assert row_multiset(
        result.quarantine.select("old_index", "reason")
    ) == row_multiset(expected_reasons)


def test_failed_validation_blocks_publish_and_restart_completes(
    spark, folder, tmp_path, monkeypatch
):
    inputs = LedgerLocations.in_folder(folder)
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(LedgerCheckError):
        patch.setattr(
            correction, "remap_lines", lambda lines, _: lines.filter("line_id > 0")
        )
        correct_ledger(spark, inputs, str(output_dir))
    assert {entry.name for entry in output_dir.glob("[!.]*")} == {
        "_JOB",
        "applied_account_map.parquet",
    }

    add_file(folder, "account_map", [(9, "", "", 99)])
    assert line_multiset_without_ids(
        correct_ledger(spark, inputs, str(output_dir)).lines
    ) == row_multiset(postings_at_stage(1))
    assert (output_dir / "_PUBLISHED").exists()


def test_job_resumes_partial_publish_and_rejects_changed_lines(
    spark, folder, tmp_path, monkeypatch
):
    inputs = LedgerLocations.in_folder(folder)
    output_dir = tmp_path / "out"
    original_rename = Folder.rename_to

    def fail_on_lines_rename(source, target):
        if target.uri.endswith("ledger_lines.parquet"):
            raise InterruptedError
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename_to", fail_on_lines_rename)
        correct_ledger(spark, inputs, str(output_dir))
    assert not (output_dir / "_PUBLISHED").exists()
    header_files = set((output_dir / "ledger_headers.parquet").iterdir())
    assert line_multiset_without_ids(
        correct_ledger(spark, inputs, str(output_dir)).lines
    ) == row_multiset(postings_at_stage(1))
    assert set((output_dir / "ledger_headers.parquet").iterdir()) == header_files

    add_file(folder, "ledger_lines", [(999, 1, 1, 1)])
    with pytest.raises(StaleOutputError):
        correct_ledger(spark, inputs, str(output_dir))


def test_merge_scans_input_twice(spark, table, mapping):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    lines = table("ledger_lines", numbered(postings_at_stage(0))).coalesce(1)
    merged = correction.remap_lines(lines.mapInArrow(count_rows, lines.schema), mapping)
    assert line_multiset_without_ids(merged) == row_multiset(postings_at_stage(1))
    assert rows_read.value == 2 * len(postings_at_stage(0))


def test_replay_discrepancies_are_reported_per_document(table, mapping):
    discrepancies = stepwise.compute_replay_discrepancies(
        table("ledger_lines", numbered(postings_at_stage(0))), mapping
    )
    # Doc 3 has amounts 5 and 6 nulled, doc 4 drops 7 and 8, doc 5 double-counts 7, doc 9 adds null to 5.
    assert row_multiset(discrepancies) == row_multiset(
        [(3, 12, -11, 2), (4, 16, -15, 0), (5, 18, 7, 0), (9, 5, -5, 0)]
    )


@pytest.mark.parametrize(
    "after",
    [[(1, 4), (2, 0), (3, None)], [(1, 5), (3, None)], [(1, 5), (2, 0), (3, 0)]],
)
def test_totals_check_detects_changed_missing_and_unexpected_amounts(table, after):
    schema = "doc_id bigint, amount decimal(19,5)"
    before = table(schema, [(1, 2), (1, 3), (2, 0), (3, None)])
    with pytest.raises(LedgerCheckError, match="1 document"):
        correction.check_document_totals(before, table(schema, after))


def test_job_rejects_output_path_overlapping_inputs(spark, folder):
    with pytest.raises(ValueError, match="overlaps"):
        correct_ledger(spark, LedgerLocations.in_folder(folder), folder)


def test_job_rejects_catalog_input_stored_in_output_path(spark, folder, tmp_path):
    (lines,) = read_extracts(spark, folder, "ledger_lines")
    lines.write.saveAsTable("stored_lines", path=f"{tmp_path}/out/ledger_lines.parquet")
    inputs = replace(LedgerLocations.in_folder(folder), ledger_lines="stored_lines")
    with pytest.raises(FileExistsError):
        correct_ledger(spark, inputs, f"{tmp_path}/out")


def test_resumed_job_reuses_crosswalk_snapshot(spark, folder, tmp_path):
    (initial_mapping,) = read_with_mapping(spark, folder, resume_in=f"{tmp_path}/out")
    add_file(folder, "account_map", [(9, "", "", 99)])
    (resumed_mapping,) = read_with_mapping(spark, folder, resume_in=f"{tmp_path}/out")
    assert (
        row_multiset(initial_mapping)
        == row_multiset(resumed_mapping)
        == row_multiset(ACCOUNT_PAIRS)
    )


def test_transitive_correction_reports_cycles_and_is_idempotent(
    spark, odd_folder, tmp_path
):
    lines, account_map = read_extracts(spark, odd_folder, "ledger_lines", "account_map")
    first_run = correction.correct_lines_transitively(
        lines, account_map, f"{tmp_path}/once"
    )
    second_run = correction.correct_lines_transitively(
        first_run, account_map, f"{tmp_path}/twice"
    )
    assert row_multiset(second_run) == row_multiset(first_run)
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/once/cycles.parquet")
    ) == row_multiset(zip([14, 15, 16]))


def test_incremental_load_resumes_and_applies_each_batch_once(
    spark, odd_folder, tmp_path
):
    lines, mapping = read_with_mapping(spark, odd_folder, "ledger_lines")
    cutoff = date(2024, 10, 1)
    ledger = incremental.open_corrected_ledger(spark, str(tmp_path))
    first_batch, second_batch, *_ = incremental.split_monthly_batches(
        incremental.prepare_incoming_lines(lines, mapping), cutoff
    )
    for batch_id, batch_lines in (first_batch, second_batch, second_batch):
        incremental.merge_batch(ledger, batch_id, batch_lines)
    result = incremental.load_incrementally(lines, mapping, str(tmp_path), cutoff)
    assert_matches_sql(result, odd_folder, LEDGER_REMAP_INCREMENTAL)


def test_loaded_month_can_be_omitted_but_not_modified(spark, table, mapping, tmp_path):
    rows = [
        (1, 1, 5, None, None, datetime(2024, month, 1)) for month in (9, 10, 10, 11)
    ]
    lines = table("ledger_lines", numbered(rows))

    def load_lines(*line_ids):
        input_lines = lines.filter(lines.line_id.isin(*line_ids))
        return incremental.load_incrementally(
            input_lines, mapping, str(tmp_path), date(2024, 10, 1)
        )

    load_lines(0, 1)
    for changed_ids in ([1, 2, 3], [2, 3]):
        with pytest.raises(LedgerCheckError, match="20241031 has changed"):
            load_lines(*changed_ids)
    with pytest.raises(LedgerCheckError, match="another cutoff"):
        incremental.load_incrementally(lines, mapping, str(tmp_path), date(2024, 9, 1))
    assert not incremental.open_corrected_ledger(spark, str(tmp_path)).has(20241130)
    assert row_multiset(load_lines(3)) == row_multiset([(0, 1, 10, 15, 3)])


def with_load_month(month, *posting):
    return (*posting, None, None, month and datetime(2024, month, 1))


def test_incremental_load_scans_input_twice_per_run(spark, table, mapping, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    rows = [
        with_load_month(month, 1, account, 5)
        for month in (9, 10)
        for account in (1, 9, 10)
    ]
    lines = table("ledger_lines", numbered(rows)).coalesce(1)
    instrumented_lines = lines.mapInArrow(count_rows, lines.schema)
    for run_number in (1, 2):
        result = incremental.load_incrementally(
            instrumented_lines, mapping, str(tmp_path), date(2024, 10, 1)
        )
        assert row_multiset(result) == row_multiset(
            [(0, 1, 10, 20, 4), (1, 1, 9, 5, 1), (4, 1, 9, 5, 1)]
        )
        assert rows_read.value == run_number * 2 * len(rows)


def test_monthly_batches_do_not_rescan_initial_load(
    table, mapping, tmp_path, monkeypatch
):
    scanned_files = []
    original_read = StoredTable.read

    def spy_read(ledger, **options):
        df = original_read(ledger, **options)
        scanned_files.extend(df.inputFiles() if "matching" in options else [])
        return df

    monkeypatch.setattr(StoredTable, "read", spy_read)
    lines = table(
        "ledger_lines",
        numbered(with_load_month(month, 1, 1, 5) for month in (9, 10, 11)),
    )
    result = incremental.load_incrementally(
        lines, mapping, str(tmp_path), date(2024, 10, 1)
    )
    assert row_multiset(result) == row_multiset([(0, 1, 10, 15, 3)])
    assert scanned_files and not any("20240930" in file for file in scanned_files)


def test_incremental_load_handles_nulls_and_duplicates(table, mapping, tmp_path):
    rows = [with_load_month(9, 1, 1, 10, 5)] * 2 + [with_load_month(11, 2, 1, 1, 1)]
    rows += [with_load_month(9, 3, 2, 9, 5)] * 2 + [with_load_month(None, 4, 1, 1, 7)]
    rows += [
        with_load_month(9, 5, None, 1, 5),
        with_load_month(10, 6, None, 1, 5),
        with_load_month(10, 7, 1, None, 5),
    ]
    rows += [with_load_month(10, 9, 3, 1, None), with_load_month(11, 8, 3, 2, 5)]
    lines = table("ledger_lines", rows)
    result = incremental.load_incrementally(
        lines, mapping, str(tmp_path), date(2024, 10, 1)
    )
    unmerged_rows = [(3, 2, 9, 5, 1)] * 2 + [
        (5, None, 10, 5, 1),
        (6, None, 10, 5, 1),
        (7, 1, None, 5, 1),
    ]
    assert row_multiset(result) == row_multiset(
        [(1, 1, 10, 11, 3), (8, 3, 10, None, 2), *unmerged_rows]
    )


def test_running_total_can_exceed_amount_precision_between_batches(
    table, mapping, tmp_path
):
    large_amount = Decimal(9 * 10**13)
    monthly_amounts = [(large_amount, 9), (large_amount, 9), (-large_amount, 10)]
    rows = [
        (1, 1, amount, None, None, datetime(2024, month, 1))
        for amount, month in monthly_amounts
    ]
    lines = table("ledger_lines", numbered(rows))
    result = incremental.load_incrementally(
        lines, mapping, str(tmp_path), date(2024, 10, 1)
    )
    assert row_multiset(result) == row_multiset([(0, 1, 10, large_amount, 3)])


def test_load_crosswalk_splits_valid_and_rejected_rows(spark, table, tmp_path):
    valid_rows = [
        ("1", "a  ", None, "2"),
        ("1", "a  ", None, "2"),
        (" -3", "  ", " b", "-3"),
    ]
    invalid_rows = [
        ("n/a", "", "", "2"),
        ("1.5", "", "", "2"),
        ("1", "", "", None),
        ("9" * 20, "", "", "2"),
    ]
    schema = (
        "old_index string, old_account string, new_account string, new_index string"
    )
    for _ in range(2):
        load_crosswalk(
            table(schema, valid_rows + invalid_rows),
            "accounts.crosswalk",
            f"{tmp_path}/o'dd",
        )
    loaded = spark.table("spark_catalog.accounts.crosswalk")
    assert row_multiset(loaded) == row_multiset(
        [(1, "a", None, 2), (1, "a", None, 2), (-3, "", " b", -3)]
    )
    assert row_multiset(spark.table("accounts.crosswalk_rejected")) == row_multiset(
        invalid_rows
    )
