"""Tests for scratch storage, journals, the catalog and CSV files."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, raise_error

from innledger.plans.ingest.files import import_request_files
from innledger.schema import PAYMENTS
from innledger.sources.catalog import Database
from innledger.sources.csv_files import write_csv
from innledger.sources.journal import Journal, KeyedTable
from innledger.sources.tables import conform_columns, open_tables, write_tables
from innledger.sources.workspace import (
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from tests.support import assert_same_rows, create_df, read_table, collect_tuples


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_path.exists()
        )
    assert not scoped_path.exists() and unscoped_df.count() == 3


def get_first_input_file(df):
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_retained_table_survives_until_outer_scope_exits(spark):
    with scratch_scope(spark):
        with scratch_scope(spark) as retain:
            intermediate_df = materialize(spark.range(3))
            retained_df = retain(intermediate_df)
        assert (
            not get_first_input_file(intermediate_df).exists()
            and retained_df.count() == 3
        )
    assert not get_first_input_file(retained_df).exists()


def test_release_deletes_only_materialized_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    scratch_df = materialize(source_df)
    release(source_df)
    release(scratch_df.select("id"))
    assert source_df.count() == scratch_df.count() == 3
    release(scratch_df)
    assert (
        get_first_input_file(source_df).exists()
        and not get_first_input_file(scratch_df).exists()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_checkpoint_dir_is_optional_in_local_mode():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert Path(
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    ).is_dir()


def test_write_tables_does_not_overwrite_existing_table(spark, tmp_path):
    write_tables(spark, str(tmp_path), {"numbers": spark.range(3)})
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tables(spark, str(tmp_path), {"numbers": spark.range(5)})
    assert len(read_table(tmp_path, "numbers")) == 3


def test_columns_are_matched_by_name(spark):
    batch_df = create_df(spark, [(3, 2)], "Reservation_ID int, customer_id int")
    assert collect_tuples(conform_columns(batch_df, PAYMENTS)) == [
        (None, 2, 3, None, None, None)
    ]
    with pytest.raises(ValueError, match="no column tip"):
        conform_columns(batch_df.withColumn("tip", lit(1)), PAYMENTS)


def test_batch_commit_is_atomic_and_idempotent(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "with space"))
    df = spark.range(3)
    failing_df = df.select(raise_error("disk full").cast("long").alias("id"))
    with pytest.raises(Exception, match="disk full"):
        journal.apply_once("first", lambda: {"left": df, "right": failing_df})
    assert journal.batches() == [] and journal.read("left", df.schema).isEmpty()

    for batch_id in ("first", "first", "second"):
        journal.apply_once(batch_id, lambda: {"left": df, "right": df})
    assert journal.batches() == ["first", "second"]
    assert journal.read("left", df.schema).count() == 6
    assert journal.read("left", df.schema, "first").count() == 3


def test_journal_compaction_limits_directories_read(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), merge_every=3)
    schema = spark.range(0).schema
    for i in range(29):
        assert journal.read("ids", schema).count() == i
        journal.commit(f"b{i}", {"ids": spark.range(i, i + 1, 1, 1)})
    reopened = Journal(spark, str(tmp_path))
    assert_same_rows(reopened.read("ids", schema), spark.range(29))
    assert (
        len({Path(file).parent for file in reopened.read("ids", schema).inputFiles()})
        == 3
    )
    assert collect_tuples(reopened.read("ids", schema, "b4")) == [(4,)]


def test_keyed_table_compaction_preserves_upserts_and_deletes(spark):
    journal = Journal(spark)
    schema = "key int, value string"
    table = KeyedTable(journal, "things", schema, ["key"], compact_every=2)
    expected = {}
    batches = [
        ({1: "a", 2: "b"}, []),
        ({2: "c", 3: None}, [1]),
        ({4: "d"}, [3]),
        ({1: "e"}, [2]),
    ]
    for batch_id, (upserts, deletes) in enumerate(batches):
        changes = create_df(spark, upserts.items(), schema), create_df(
            spark, zip(deletes), "key int"
        )
        journal.commit(str(batch_id), table.changed(*changes))
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert_same_rows(table.read(), expected.items())
    assert len(journal.commits("things")) == 1


def test_create_tables_preserves_rows_and_reset_drops_tables_and_views(spark, odd):
    database = Database(spark, "kept_or_dropped")
    database.reset()
    database.create_tables()
    database.insert_rows("rooms", open_tables(spark, odd)["rooms"])
    database.create_view("a_view", "SELECT 1")
    database.create_tables()
    assert database["rooms"].count() == len(read_table(odd, "rooms"))

    database.reset()
    assert (
        spark.sql("SHOW TABLES IN kept_or_dropped").filter("NOT isTemporary").isEmpty()
    )
    database.create_tables()
    assert database["rooms"].isEmpty()


def test_csv_round_trip_is_lossless_in_any_column_order(spark, odd, tmp_path):
    requests_df = open_tables(spark, odd)["reservation_requests"]
    csv_dir = str(tmp_path / "100% text")
    write_csv(requests_df.filter("seq % 2 = 0"), csv_dir)
    write_csv(
        requests_df.filter("seq % 2 <> 0").select(requests_df.columns[::-1]), csv_dir
    )
    assert_same_rows(import_request_files(spark, csv_dir), requests_df)


def test_malformed_csv_rows_are_quarantined_with_raw_text(spark, tmp_path):
    # Synthetic files; rows 2 to 5 are intentionally malformed.
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "checkin_date,SEQ,room_id\n"
        "2026-02-03,1,7\n2026-02-30 12:00:00,2,7\n2026-02-03,3,seven\n2026-02-03,4\n,5,7,extra\n"
    )
    (input_dir / "b.csv").write_bytes(
        "\ufeffseq,room_id,checkin_date\r\n6,8,\r\n".encode()
    )
    loaded_df = import_request_files(spark, str(input_dir), str(tmp_path / "out"))
    expected = [(1, 7, datetime(2026, 2, 3)), (6, 8, None)]
    assert_same_rows(loaded_df.select("seq", "room_id", "checkin_date"), expected)
    quarantined_rows = read_table(tmp_path / "out", "reservation_requests_malformed")
    malformed_by_seq = {row["seq"]: row for row in quarantined_rows}
    assert sorted(malformed_by_seq) == ["2", "3", "4", "5"]
    assert malformed_by_seq["2"]["checkin_date"] == "2026-02-30 12:00:00"
    assert malformed_by_seq["3"]["reason"] == "bad room_id"
    assert ",5,7,extra" in malformed_by_seq["5"]["reason"]
