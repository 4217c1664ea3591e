"""Tests for streaming queries with chunked, randomly ordered input and a crash before checkpoint commit."""

import random
import shutil

import pytest
from pyspark.errors import AnalysisException

from keymend.plans.groups.expected_sql import WITH_MEMBERSHIPS
from keymend.streaming import queries
from keymend.streaming.groups import MembershipTables
from keymend.streaming.runner import Target
from tests.odd_rows import generate_edge_case_extracts
from tests.support import (
    add_file,
    assert_matches_sql,
    row_multiset,
    expected_sql,
    write_extracts,
)

STREAMED_EXTRACTS = {
    queries.stream_ledger_remap: ["ledger_lines"],
    queries.stream_ledger_merge: ["ledger_lines"],
    queries.stream_retired_postings: ["ledger_lines"],
    queries.stream_address_links: ["civic_addresses", "gis_addresses"],
    queries.stream_position_directory: ["positions"],
    queries.stream_orphan_users: ["db_users"],
    queries.stream_group_memberships: ["directory_entries"],
}
NUM_CHUNKS = 3


def delete_checkpoint_commit(output_dir, batch_id):
    """Delete a batch's commit files to simulate a crash between the sink write and the checkpoint commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (output_dir / "checkpoint" / "commits" / name).unlink()


@pytest.mark.parametrize("query", STREAMED_EXTRACTS, ids=lambda query: query.__name__)
def test_chunked_input_with_restarts_matches_batch_result(spark, tmp_path, query):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    tables = generate_edge_case_extracts(seed=2)
    for name, rows in tables.items():
        random.Random(0).shuffle(rows)
        if name not in STREAMED_EXTRACTS[query]:
            add_file(input_dir, name, rows)

    for chunk_index in range(NUM_CHUNKS):
        for name in STREAMED_EXTRACTS[query]:
            add_file(input_dir, name, tables[name][chunk_index::NUM_CHUNKS])
        result = query(spark, str(input_dir), Target(str(output_dir)))
        if chunk_index == 1:
            delete_checkpoint_commit(output_dir, chunk_index)
    assert_matches_sql(result, str(input_dir), expected_sql(query))


def test_restart_with_missing_checkpoint_raises(spark, odd_folder, tmp_path):
    queries.stream_ledger_remap(spark, odd_folder, Target(f"{tmp_path}/out"))
    shutil.copytree(
        tmp_path / "out",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        queries.stream_ledger_remap(spark, odd_folder, Target(f"{tmp_path}/restored"))


def test_missing_extract_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.stream_group_memberships(spark, str(tmp_path))


def test_stream_reads_partitioned_extract(spark, table, tmp_path):
    add_file(tmp_path, "login_catalog", [])
    users_df = table("db_users", [("A", "billing", "jo")])
    users_df.write.parquet(f"{tmp_path}/db_users.parquet", partitionBy="server_name")
    assert row_multiset(
        queries.stream_orphan_users(spark, str(tmp_path))
    ) == row_multiset([("A", "billing", 1, 1, 0)])


def test_stored_memberships_are_current_after_each_batch(spark, table, tmp_path):
    entries = generate_edge_case_extracts(seed=3)["directory_entries"]
    membership_tables = MembershipTables(spark, Target(f"{tmp_path}/out"))
    memberships_sql = f"""{WITH_MEMBERSHIPS}
        SELECT member AS user_dn, grp AS group_dn, depth = 1 AS direct FROM user_closure"""
    for batch_id in range(NUM_CHUNKS):
        input_dir = write_extracts(
            tmp_path / "in", {"directory_entries": entries[batch_id::NUM_CHUNKS]}
        )
        membership_tables.add(
            table("directory_entries", entries[batch_id::NUM_CHUNKS]), batch_id
        )
        assert_matches_sql(
            membership_tables.memberships.read(), input_dir, memberships_sql
        )
