import os
from types import SimpleNamespace

import pytest

from playledger.plans.layouts import LOSSLESS_CSV
from playledger.schemas import DATE, STRING, record, string_schema
from playledger.sources.scratch import new_scratch_path
from playledger.sources.tables import MANAGE_PARTITIONS_KEY, TableLayout
from playledger.sources.warehouse import Warehouse
from tests.builders import (
    row_multiset,
    data_files,
    inject_task_failure,
    make_df,
    jan,
    session_settings,
)

NOTES_LAYOUT = TableLayout("notes", record(day=DATE, note=STRING), ("day",))
STORED_ROWS = {(jan(1), "one"): 1, (jan(2), "two"): 1, (None, "undated"): 1}


def make_notes(spark, *rows):
    return make_df(spark, NOTES_LAYOUT.schema, list(rows))


@pytest.fixture
def table(spark, warehouse):
    return warehouse.replace(NOTES_LAYOUT, make_notes(spark, *STORED_ROWS))


def test_missing_table_is_created_empty(warehouse):
    table = warehouse.table(NOTES_LAYOUT)
    assert table.read().schema == NOTES_LAYOUT.schema
    assert table.days() == [] and table.read_day(jan(1)).isEmpty()


def test_schema_mismatch_is_rejected(warehouse, table):
    with pytest.raises(ValueError, match="another schema"):
        warehouse.table(TableLayout("notes", record(day=DATE, other=STRING), ("day",)))


def test_replace_day_is_idempotent_and_preserves_other_partitions(spark, table):
    other_partition_files = data_files(table) - data_files(table, "day=2024-01-02")
    for _ in range(2):
        table.replace_day(make_notes(spark, (jan(2), "new")), jan(2))
    assert row_multiset(table.read(), "note") == {
        ("one",): 1,
        ("new",): 1,
        ("undated",): 1,
    }
    assert other_partition_files < data_files(table)


def test_replace_days_drops_target_partitions_with_no_new_rows(spark, table):
    table.replace_days(
        make_notes(spark, (jan(3), "three")), [jan(2), jan(3), jan(4), None]
    )
    assert row_multiset(table.read(), "note") == {("one",): 1, ("three",): 1}
    assert table.days() == [jan(1), jan(3)] and len(data_files(table)) == 2
    assert table.has_day(jan(3)) and not table.has_day(jan(2))


def test_replace_all_drops_stale_partitions(spark, table):
    table.replace_all(make_notes(spark, (jan(2), "only")))
    assert row_multiset(table.read()) == {(jan(2), "only"): 1}


def test_replace_days_clears_partition_of_cached_table(spark, table):
    spark.catalog.cacheTable(table.name)
    assert row_multiset(table.read()) == STORED_ROWS
    table.replace_days(make_notes(spark, (jan(1), "new")), [jan(1), jan(2)])
    assert row_multiset(table.read(), "note") == {("new",): 1, ("undated",): 1}
    spark.catalog.uncacheTable(table.name)
    assert row_multiset(table.read(), "note") == {("new",): 1, ("undated",): 1}


def test_replace_days_clears_partitions_when_query_returns_no_rows(table):
    table.replace_days(
        table.read().filter("note = 'absent'").distinct(), [jan(1), jan(2)]
    )
    assert row_multiset(table.read(), "note") == {("undated",): 1}


def test_overwrite_fails_fast_when_partition_management_is_disabled(spark, table):
    notes_df = make_notes(spark, (jan(3), "three"))
    with session_settings(spark, {MANAGE_PARTITIONS_KEY: "false"}):
        for write in (table.replace_all, table.overwrite_partitions):
            with pytest.raises(ValueError, match=MANAGE_PARTITIONS_KEY):
                write(notes_df)
    assert row_multiset(table.read()) == STORED_ROWS


def test_failed_load_preserves_existing_partition(spark, table):
    with pytest.raises(Exception, match="boom"):
        table.replace_day(
            inject_task_failure(make_notes(spark, (jan(2), "new"))), jan(2)
        )
    assert row_multiset(table.read()) == STORED_ROWS


@pytest.mark.parametrize("stray", [jan(1), None])
def test_row_outside_target_partition_fails_load(spark, table, stray):
    with pytest.raises(Exception, match="outside the days"):
        table.replace_day(make_notes(spark, (jan(2), "new"), (stray, "stray")), jan(2))
    assert row_multiset(table.read()) == STORED_ROWS


def test_partition_can_be_overwritten_from_its_own_data(table):
    table.replace_day(
        table.read_day(jan(2)).selectExpr("day", "upper(note) AS note"), jan(2)
    )
    assert row_multiset(table.read_day(jan(2))) == {(jan(2), "TWO"): 1}


def test_append_matches_columns_by_name(spark, table):
    table.append(make_notes(spark, (jan(1), "one")).select("note", "day"))
    assert row_multiset(table.read_day(jan(1))) == {(jan(1), "one"): 2}


def test_drop_days_deletes_partition_files(table):
    table.drop_days([jan(1), jan(9)])
    assert table.days() == [jan(2)] and not data_files(table, "day=2024-01-01")


def test_new_database_recovers_existing_partitions(spark, warehouse, table):
    table.drop_days([jan(1)])
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.database}_again").table(
        NOTES_LAYOUT
    )
    assert reopened.days() == [jan(2)] and row_multiset(
        reopened.read()
    ) == row_multiset(table.read())


def test_relative_root_resolves_against_working_directory(spark, tmp_path):
    warehouse = Warehouse(
        spark, os.path.relpath(tmp_path / "100% mine"), "relative_root"
    )
    for notes_df in (
        make_notes(spark, *STORED_ROWS),
        make_notes(spark, (jan(1), "one")),
    ):
        warehouse.replace(NOTES_LAYOUT, notes_df)
    assert [
        partition_dir.name for partition_dir in tmp_path.glob("100% mine/notes/day=*")
    ] == ["day=2024-01-01"]


def test_existing_table_without_dynamic_partition_overwrite_is_rejected(
    spark, warehouse
):
    spark.sql(
        f"CREATE TABLE {warehouse.database}.notes (note STRING, day DATE) "
        "USING parquet PARTITIONED BY (day)"
    )
    with pytest.raises(ValueError, match="dynamic"):
        warehouse.table(NOTES_LAYOUT)


def test_reusing_database_with_different_root_is_rejected(
    spark, warehouse, table, tmp_path
):
    with pytest.raises(ValueError, match="stored in"):
        Warehouse(spark, str(tmp_path), warehouse.database).table(NOTES_LAYOUT)


def test_raw_date_strings_are_stored_unchanged(spark, warehouse):
    layout = TableLayout("dated", string_schema("said"), ("day",), day_text="said")
    values = [
        ("2024-01-01",),
        ("2024-1-1",),
        ("",),
        (None,),
        ("__HIVE_DEFAULT_PARTITION__",),
    ]
    table = warehouse.replace(layout, make_df(spark, layout.schema, values))
    assert row_multiset(table.read()) == dict.fromkeys(values, 1)
    assert row_multiset(table.read_day(jan(1))) == {("2024-01-01",): 1}


def test_csv_table_round_trips_special_characters_and_drops_escaped_partitions(
    spark, warehouse
):
    layout = TableLayout(
        "lines",
        string_schema("a", "b", "key"),
        ("key",),
        format="csv",
        options=LOSSLESS_CSV,
    )
    edge_cases = ["", " x ", "007", 'q"', '""', "a,b"]
    edge_cases += ["l\nf", "cr\r\nlf\r", "\\", '\\"', "#", "灯\t", "\0"]
    rows = [(text, text, "it's 50%/ a=b") for text in edge_cases]
    table = warehouse.replace(layout, make_df(spark, layout.schema, rows))
    assert row_multiset(table.read().fillna("")) == dict.fromkeys(rows, 1)
    table.replace_all(make_df(spark, layout.schema, []))
    assert not data_files(table)


def test_scratch_path_is_under_checkpoint_directory(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=cluster_context, conf={}), "x")
