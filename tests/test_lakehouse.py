from __future__ import annotations

import dataclasses
import json
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from celeiro.errors import SPARK_ERRORS
from celeiro.filesystem import StoragePath
from celeiro.lakehouse import tables
from celeiro.lakehouse.catalog import Catalog
from celeiro.lakehouse.compaction import compact
from celeiro.lakehouse.incremental import (
    append_idempotent,
    insert_new_dimension_rows,
    upsert_latest,
)
from celeiro.lakehouse.integrity import check_integrity
from celeiro.lakehouse.manifest import check_lakehouse
from celeiro.lakehouse.tables import Table
from celeiro.session import new_scratch_path, scratch_scope
from tests.support import executed_plan, collect_sorted_rows

READINGS_TABLE = Table(
    "leituras", "part int, key string, version int", partition="part", key=("key",)
)
FULL_OVERWRITE_READINGS_TABLE = dataclasses.replace(READINGS_TABLE, replaced_whole=True)


@pytest.fixture
def readings(frame):
    return lambda *rows: frame(rows, READINGS_TABLE.ddl)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "test")


def test_scratch_scope_removes_only_its_own_data(spark):
    outside_path = new_scratch_path(spark, "outside")
    outside_path.write_text("kept")
    with scratch_scope(spark):
        inside_path = new_scratch_path(spark, "inside")
        inside_path.write_text("removed")
    assert outside_path.exists()
    assert not inside_path.exists()


def test_replace_overwrites_only_incoming_partitions(lake, readings):
    lake.replace(READINGS_TABLE, readings((1, "a", 1), (2, "b", 1), (2, "c", 1)))
    untouched_files = list((lake.folder(READINGS_TABLE) / "part=1").data_files())
    assert lake.replace(READINGS_TABLE, readings((2, "d", 2))) == 1
    assert collect_sorted_rows(lake.read(READINGS_TABLE)) == [(1, "a", 1), (2, "d", 2)]
    assert (
        list((lake.folder(READINGS_TABLE) / "part=1").data_files(".zstd.parquet"))
        == untouched_files
    )


def test_full_overwrite_drops_other_partitions(lake, readings):
    lake.replace(FULL_OVERWRITE_READINGS_TABLE, readings((1, "a", 1)))
    lake.replace(FULL_OVERWRITE_READINGS_TABLE, readings((2, "b", 1)))
    assert collect_sorted_rows(lake.read(READINGS_TABLE)) == [(2, "b", 1)]


@pytest.mark.parametrize("table", [READINGS_TABLE, FULL_OVERWRITE_READINGS_TABLE])
def test_empty_or_failed_load_preserves_existing_rows(
    spark, lake, readings, caplog, table
):
    lake.replace(table, readings((1, "a", 1)))
    assert lake.replace(table, readings()) == 0
    assert "has no rows" in caplog.text
    failing_df = spark.range(9).select(
        F.lit(1).alias("part"),
        F.lit("b").alias("key"),
        (1 / F.col("id")).alias("version"),
    )
    with pytest.raises(SPARK_ERRORS):
        lake.replace(table, failing_df)
    assert collect_sorted_rows(lake.read(table)) == [(1, "a", 1)]


def test_dimension_insert_preserves_existing_rows_and_surrogate_keys(lake, frame):
    def insert_maintainers(*rows) -> int:
        return insert_new_dimension_rows(
            lake,
            tables.MAINTAINERS,
            frame(rows, "at int, nome string, setor string"),
            ["at"],
        )

    assert (
        insert_maintainers(
            (3, "A", "late"), (1, "B", "x"), (2, "A", "x"), (0, None, "x")
        )
        == 2
    )
    assert insert_maintainers((1, "A", "changed"), (2, "C", "x")) == 1
    assert insert_maintainers((1, "C", "again")) == 0
    assert collect_sorted_rows(lake.read(tables.MAINTAINERS)) == [
        (1, "B", "x"),
        (2, "A", "x"),
        (3, "C", "x"),
    ]


def list_data_files(lake, table: Table) -> set[str]:
    return set(lake.folder(table).data_files())


def test_upsert_keeps_latest_version_and_rewrites_only_changed_partitions(
    lake, readings
):
    def upsert_rows(*rows) -> set[str]:
        files_before = list_data_files(lake, READINGS_TABLE)
        upsert_latest(lake, READINGS_TABLE, readings(*rows), ["version"])
        return {
            file.partition("/")[0]
            for file in files_before ^ list_data_files(lake, READINGS_TABLE)
        }

    upsert_rows((1, "a", 5), (1, "b", 5), (2, "c", 5))
    batch = [(1, "a", 4), (1, "b", 6), (1, "b", 7), (1, "d", 1), (2, "c", 4)]
    assert upsert_rows(*batch) == {"part=1"}
    assert upsert_rows(*batch) == upsert_rows() == set()
    assert collect_sorted_rows(lake.read(READINGS_TABLE)) == [
        (1, "a", 5),
        (1, "b", 7),
        (1, "d", 1),
        (2, "c", 5),
    ]
    assert not (lake.run_log / "swaps").holds_data()


def test_upsert_of_single_id_rewrites_only_its_bucket(spark, lake):
    table = Table(
        "dias",
        "part int, id int, version int",
        partition="part",
        bucketed_by="id",
        key=("part", "id"),
    )
    initial_df = spark.range(4 * tables.IDS_PER_BUCKET).selectExpr(
        "1 AS part", "int(id)", "1 AS version"
    )
    lake.replace(table, initial_df)
    files_before = list_data_files(lake, table)
    update_df = initial_df.filter("id = 1200").withColumn("version", F.lit(2))
    assert upsert_latest(lake, table, update_df, ["version"]) == ["part=1/balde=2"]
    assert {
        file.rpartition("/")[0] for file in files_before ^ list_data_files(lake, table)
    } == {"part=1/balde=2"}
    assert collect_sorted_rows(lake.read_ids(table, "id", [1200, 7])) == [
        (1, 7, 1),
        (1, 1200, 2),
    ]
    assert lake.read(table).count() == initial_df.count()


def test_upsert_does_not_broadcast_batch_or_existing_rows(lake, readings, monkeypatch):
    lake.replace(READINGS_TABLE, readings((1, "a", 1), (1, None, 2), (1, "b", None)))
    merged_dfs = []
    monkeypatch.setattr(
        lake, "swap_partitions", lambda table, df: merged_dfs.append(df)
    )
    upsert_latest(
        lake,
        READINGS_TABLE,
        readings((1, "a", None), (1, None, 3), (1, "b", 0)),
        ["version"],
    )
    assert collect_sorted_rows(merged_dfs[0], "key", "version") == [
        ("a", 1),
        ("b", 0),
        (None, 3),
    ]
    assert "Broadcast" not in executed_plan(merged_dfs[0])


@pytest.fixture
def dying_after_one_move(monkeypatch):
    original_move_to = StoragePath.move_to

    def move_then_interrupt(source: StoragePath, target: StoragePath) -> None:
        original_move_to(source, target)
        raise InterruptedError

    @contextmanager
    def interrupt_after_first_move():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(StoragePath, "move_to", move_then_interrupt)
            yield

    return interrupt_after_first_move


def test_interrupted_append_resumes_without_duplicating_rows(
    lake, readings, dying_after_one_move
):
    batch_df = readings((1, "a", 1), (1, "a", 1), (2, "b", 1))
    with dying_after_one_move():
        append_idempotent(lake, READINGS_TABLE, batch_df, "monday")
    assert 0 < lake.read(READINGS_TABLE).count() < 3
    for _ in range(2):
        append_idempotent(lake, READINGS_TABLE, batch_df, "monday")
    assert collect_sorted_rows(lake.read(READINGS_TABLE)) == collect_sorted_rows(
        batch_df
    )


def test_upsert_interrupted_during_partition_swap_loses_no_rows(
    lake, readings, dying_after_one_move
):
    lake.replace(READINGS_TABLE, readings((1, "old", 1)))
    with dying_after_one_move():
        upsert_latest(lake, READINGS_TABLE, readings((1, "new", 1)), ["version"])
    upsert_latest(lake, READINGS_TABLE, readings((2, "other", 1)), ["version"])
    assert collect_sorted_rows(lake.read(READINGS_TABLE), "key") == [
        ("new",),
        ("old",),
        ("other",),
    ]


def test_compaction_resumes_after_interruption_and_is_idempotent(
    lake, readings, dying_after_one_move
):
    for version in range(3):
        lake.append(
            READINGS_TABLE,
            readings((1, "a", version), (1, "a", version), (2, None, version)),
        )
    expected_rows = collect_sorted_rows(lake.read(READINGS_TABLE))
    with dying_after_one_move():
        compact(lake, READINGS_TABLE)
    assert collect_sorted_rows(
        compact(lake, READINGS_TABLE), "part", "files_after"
    ) == [(1, 1), (2, 1)]
    compacted_files = list_data_files(lake, READINGS_TABLE)
    compact(lake, READINGS_TABLE)
    assert (
        list_data_files(lake, READINGS_TABLE),
        collect_sorted_rows(lake.read(READINGS_TABLE)),
    ) == (compacted_files, expected_rows)


def test_compaction_derives_file_count_from_target_size(spark, lake):
    df = spark.range(0, 24_000, 1, 24).selectExpr(
        "1 AS part", "md5(string(id)) AS key", "1 AS version"
    )
    lake.append(READINGS_TABLE, df)
    [(_, files_before, files_after, bytes_before, _)] = collect_sorted_rows(
        compact(lake, READINGS_TABLE, target_bytes=150_000)
    )
    assert (files_before, files_after) == (24, -(-bytes_before // 150_000))


def test_integrity_check_reports_orphaned_foreign_keys_and_duplicate_keys(
    lake, frame, sample_lake
):
    assert check_integrity(sample_lake).passed
    lake.append(
        tables.MUNICIPALITIES,
        frame([(1, "5100001", None, None, None, "ibge")], tables.MUNICIPALITIES.ddl),
    )
    keys = [
        (1, 2020),
        (1, None),
        (1, None),
        (1, None),
        (2, 2020),
        (2, 2021),
        (None, 2020),
    ]
    lake.append(
        tables.VEGETATION,
        frame([(*key, None, None, "ndvi") for key in keys], tables.VEGETATION.ddl),
    )
    report = check_integrity(lake)
    assert not report.passed
    assert collect_sorted_rows(report.summary.filter("n_rows > 0 OR NOT passed")) == [
        ("fato_ndvi_satelite", 7, 0, 2, 0, 2, False)
    ]
    violation_counts = dict(collect_sorted_rows(report.findings, "value", "n_rows"))
    assert violation_counts == {
        '{"id_municipio":1,"ano":null}': 3,
        '{"id_municipio":2}': 2,
    }


def test_catalog_registers_only_readable_tables_with_valid_names(lake, readings):
    lake.replace(READINGS_TABLE, readings((1, "a", 1)))
    readings((1, "a", 1)).write.parquet(str(lake.root / "bad-name"))
    (lake.root / "vazia").make_folder()
    # Intentionally corrupt Parquet file.
    (lake.root / "ilegivel" / "part.parquet").write_text("not Parquet")
    assert Catalog(lake).tables == ["leituras"]


def test_catalog_binds_parameters_as_literals_and_refresh_finds_new_files(
    lake, readings
):
    lake.replace(READINGS_TABLE, readings((1, "a", 1)))
    catalog = Catalog(lake)
    assert (
        catalog.sql("SELECT * FROM leituras WHERE key = ?", ["x' OR '1'='1"]).count()
        == 0
    )
    lake.replace(READINGS_TABLE, readings((2, "a", 1)))
    lake.replace(
        dataclasses.replace(READINGS_TABLE, name="outras"), readings((1, "a", 1))
    )
    catalog.refresh()
    assert (
        catalog.sql(
            "SELECT * FROM leituras JOIN outras USING (key) WHERE key = :k", {"k": "a"}
        ).count()
        == 2
    )


def test_manifest_distinguishes_ok_empty_missing_and_unreadable_tables(lake, frame):
    lake.append(tables.CROPS, frame([(1, "soja")], tables.CROPS.ddl))
    frame([], tables.PESTICIDES.ddl).write.parquet(str(lake.folder(tables.PESTICIDES)))
    # Intentionally corrupt Parquet file.
    (lake.folder(tables.WEATHER) / "part.parquet").write_text("not Parquet")
    manifest = check_lakehouse(lake)
    stats_by_table = {
        table.table_name: (table.status, table.n_rows, table.n_files)
        for table in manifest.tables
    }
    assert len(stats_by_table) == 15
    assert stats_by_table["dim_cultura"] == ("ok", 1, None)
    assert stats_by_table["fato_agrofit"] == ("empty", 0, 1)
    assert stats_by_table["fato_meteorologia"] == ("error", 0, 1)
    assert stats_by_table["fato_risco_zarc"] == ("missing", 0, 0)
    saved_manifest = json.loads(
        Path(str(lake.run_log), "manifest.json").read_text("utf-8")
    )
    assert not saved_manifest["passed"]
    assert [
        table["table_name"] for table in saved_manifest["tables"] if table["error"]
    ] == ["fato_meteorologia"]
