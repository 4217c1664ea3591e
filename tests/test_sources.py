"""Tests for table reads, snapshot writes, the workspace and stored tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from keymend.concurrency import run_concurrently
from keymend.session import apply_defaults
from keymend.sources import stored_table, workspace
from keymend.sources.snapshots import ensure_snapshot, write_snapshot
from keymend.sources.stored_table import StoredTable
from keymend.sources.tables import inline_table, read_table
from tests.support import row_multiset, executed_plan, settings


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_read_table_by_name_casts_to_declared_schema(spark, table):
    table("extra string, k int", [("x", 1)]).createOrReplaceTempView("named")
    assert read_table(spark, "named", "k bigint").dtypes == [("k", "bigint")]


def test_inline_table_casts_strings_and_validates_row_length(spark):
    df = inline_table(spark, [("17", "a"), (4, None)], "k int, v string")
    assert row_multiset(df) == row_multiset([(17, "a"), (4, None)])
    with pytest.raises(ValueError, match="2 values"):
        inline_table(spark, [("17",)], "k int, v string")


def test_snapshot_is_never_overwritten(spark, tmp_path):
    path = f"{tmp_path}/deep/snapshot"
    write_snapshot(spark.range(3), path)
    with pytest.raises(FileExistsError):
        write_snapshot(spark.range(5), path)
    assert ensure_snapshot(spark.range(5), path).count() == 3


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(10).selectExpr(
        "if(id = 9, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        write_snapshot(failing_df.coalesce(1), f"{tmp_path}/snapshot")
    assert not list(tmp_path.iterdir())


def test_temporary_tables_cleans_up_only_tables_created_in_scope(spark):
    retained_files = get_input_files(workspace.materialize(spark.range(3)))
    with workspace.temporary_tables(spark):
        (temp_files,) = run_concurrently(
            spark, lambda: get_input_files(workspace.materialize(spark.range(3)))
        )
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in retained_files + temp_files
    )
    assert all(file.exists() for file in retained_files)
    assert temp_files and not any(file.exists() for file in temp_files)


def test_workspace_falls_back_to_local_directory_only_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert workspace.new_folder(spark, "x").startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_folder(spark, "x")


def test_defaults_do_not_override_session_settings(spark):
    key = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    with settings(spark, {key: "false"}):
        assert apply_defaults(spark).conf.get(key) == "false"


def test_stored_table_matches_dict_model_across_compactions(spark, table, tmp_path):
    store = StoredTable(spark, str(tmp_path), "k int, v int", "k", compact_after=2)
    expected_states = [{}]
    for batch_id in range(6):
        changes = [
            (k, batch_id, (k + batch_id) % 3 == 0)
            for k in range(batch_id, batch_id + 4)
        ]
        for attempt_rows in (changes, [(99, 99, False)]):
            store.apply(
                batch_id,
                table("k int, v int, gone boolean", attempt_rows),
                deleted="gone",
            )
        merged = expected_states[-1] | {
            k: None if is_deleted else v for k, v, is_deleted in changes
        }
        expected_states.append({k: v for k, v in merged.items() if v is not None})
    assert (tmp_path / "full").exists()
    assert [row_multiset(store.read(before_batch)) for before_batch in range(7)] == [
        row_multiset(s.items()) for s in expected_states
    ]


def test_small_batches_do_not_trigger_full_compaction_of_large_table(spark, tmp_path):
    store = StoredTable(spark, str(tmp_path), "id bigint", "id", compact_after=2)
    for batch_id, num_rows in enumerate([100_000, 1, 1, 1]):
        store.apply(batch_id, spark.range(num_rows))
    assert not (tmp_path / "full").exists()
    assert store.read().count() == 100_000


def test_lookup_prunes_buckets_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "BUCKET_BYTES", 20_000)
    store = StoredTable(
        spark, str(tmp_path), "id bigint, road bigint, v int", "id", lookup_by="road"
    )
    for batch_id, num_rows in enumerate([60_000, 12_000, 3]):
        store.apply(
            batch_id,
            spark.range(num_rows).selectExpr(
                "id", "id % 10000 AS road", f"{batch_id} AS v"
            ),
        )
    matches_df = store.read(matching=spark.range(1).selectExpr("2 AS road"))
    assert row_multiset(matches_df) == row_multiset(
        [(2, 2, 2), (10_002, 2, 1), *[(n, 2, 0) for n in range(20_002, 60_000, 10_000)]]
    )
    bytes_read, bytes_stored = (
        sum(file.stat().st_size for file in get_input_files(df))
        for df in (matches_df, store.read())
    )
    assert bytes_read < bytes_stored / 10
    assert (store.read().count(), store.upserted_by(1).count()) == (60_000, 12_000)
    assert store.read(2, matching=spark.range(0).toDF("road")).count() == 0


def test_lookup_matches_full_scan_for_null_and_duplicate_keys(spark, table, tmp_path):
    schema = "id int, road int, v int"
    store = StoredTable(spark, str(tmp_path), schema, "id")
    for batch_id, ids in enumerate(
        [[None, 1, 1, 2, 2, 3], [None, 2, 3, 4, 4], [None, 3]]
    ):
        changes = [(key, 7, batch_id, (key, batch_id) == (3, 2)) for key in ids]
        store.apply(batch_id, table(f"{schema}, gone boolean", changes), deleted="gone")
    expected = [(None, 7, 0), (None, 7, 2), (1, 7, 0), (1, 7, 0), (2, 7, 1), (4, 7, 1)]
    assert (
        row_multiset(store.read(matching=table("road int", [(7,)])))
        == row_multiset(store.read())
        == row_multiset(expected)
    )


def test_excerpt_serves_lookups_across_later_batches_and_compactions(spark, tmp_path):
    store = StoredTable(spark, str(tmp_path), "id bigint, v int", "id", compact_after=2)
    store.apply(0, spark.range(6).selectExpr("id", "0 AS v"))
    excerpt = store.excerpt(spark.range(5))
    for batch_id in range(1, 4):
        store.apply(
            batch_id, spark.range(batch_id, 6).selectExpr("id", f"{batch_id} AS v")
        )
        matches_df = store.read(matching=spark.range(4), excerpt=excerpt)
        assert executed_plan(matches_df).count("FileScan") == 1
        assert row_multiset(matches_df) == row_multiset(
            (key, min(key, batch_id)) for key in range(4)
        )
    assert (tmp_path / "full").exists()


def test_stored_table_rejects_out_of_order_batch(spark, tmp_path):
    store = StoredTable(spark, str(tmp_path), "id bigint")
    store.apply(5, spark.range(2))
    with pytest.raises(ValueError, match="older"):
        store.apply(4, spark.range(2))
