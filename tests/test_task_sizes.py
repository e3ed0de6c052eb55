"""Tests that the data volume per task stays bounded as tables grow."""

from __future__ import annotations

import datetime as dt
import io
import json
import re
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from celeiro.lakehouse import incremental, integrity, tables
from celeiro.lakehouse.compaction import compact
from celeiro.lakehouse.star import StoredStar
from celeiro.operators import frames
from celeiro.plans import tracking, weather, zoning
from celeiro.plans.dimensions import seed_crops
from celeiro.plans.landed import LandedStar
from celeiro.plans.load import SourceBatch, load_batch
from celeiro.plans.zoning import RISKS
from celeiro.quality import control_totals
from celeiro.sources import feeds
from tests.support import (
    executed_plan,
    write_landing_table,
    make_municipality,
    collect_sorted_rows,
)

IBGE_CODE = "5100001"


@pytest.fixture
def star(lake, frame) -> StoredStar:
    lake.append(
        tables.MUNICIPALITIES,
        frame([(1, IBGE_CODE, "Um", "MT", "1", "ibge")], tables.MUNICIPALITIES.ddl),
    )
    seed_crops(StoredStar(lake))
    return StoredStar(lake)


def test_skewed_risks_are_written_with_bounded_task_size(spark, star, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 3600)
    period_exprs = (f"'20' AS dec{period}" for period in range(1, 37))
    raw_df = spark.range(0, 1000, 1, 1).selectExpr(
        "id AS linha", "'Soja' nome_cultura", f"'{IBGE_CODE}' geocodigo", *period_exprs
    )
    assert load_batch(star, RISKS, raw_df) == 36_000
    files = Path(str(star.lake.folder(tables.RISKS))).rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 2 * 3600


@pytest.fixture
def many_periods(star, frame) -> StoredStar:
    rows = [
        (1, 1, soil, f"dec{period}", "20")
        for soil in ("1", "1", None)
        for period in range(150)
    ]
    rows += [(1, 1, "1", None, "20"), (1, 1, "1", None, "30"), (1, 1, "1", None, "30")]
    star.lake.append(tables.RISKS, frame(rows, tables.RISKS.ddl))
    return star


def groups_by_municipality_and_period(plan: str) -> bool:
    return bool(re.search(r"keys=\[[^\]]*id_municipio[^\]]*periodo_plantio", plan))


def test_risk_counts_avoid_grouping_by_municipality_and_period(many_periods):
    counts = control_totals.risk_counts(many_periods)
    assert collect_sorted_rows(counts) == [
        ("soja", IBGE_CODE, "20", 451, 150),
        ("soja", IBGE_CODE, "30", 2, 0),
    ]
    assert not groups_by_municipality_and_period(executed_plan(counts))


def test_combination_counts_avoid_grouping_by_municipality_and_period(many_periods):
    combination_counts = control_totals.count_risk_combinations(many_periods)
    assert collect_sorted_rows(combination_counts) == [(1, "soja", IBGE_CODE, 453, 302)]
    assert not groups_by_municipality_and_period(executed_plan(combination_counts))


def test_compaction_avoids_sorting_by_partition_column(many_periods, monkeypatch):
    lake = many_periods.lake
    original_write = DataFrameWriter.parquet
    partition_columns = []
    lake.append(tables.RISKS, lake.read(tables.RISKS))
    expected_rows = collect_sorted_rows(lake.read(tables.RISKS))

    def spy_write(writer, path, partitionBy, **options):
        partition_columns.extend(partitionBy)
        original_write(writer, path, partitionBy=partitionBy, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert collect_sorted_rows(
        compact(lake, tables.RISKS), "id_cultura", "files_after"
    ) == [(1, 1)]
    assert (collect_sorted_rows(lake.read(tables.RISKS)), partition_columns) == (
        expected_rows,
        [],
    )


def make_weather_response(
    position: int, days: list[int], precipitation: list[float | None]
) -> tuple:
    daily = {
        "time": [f"2024-01-{day:02}" for day in days],
        "precipitation_sum": precipitation,
    }
    return position, IBGE_CODE, None, None, dt.datetime(2024, 2, 1), daily


def test_weather_upsert_shuffles_once_by_partition_column(star, frame, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 2)
    ddl, merged_dfs = weather.WEATHER.feed.ddl, []
    weather.upsert_responses(
        star, frame([make_weather_response(2, [1, 2, 2], [1.0, 2.0, 3.0])], ddl)
    )
    monkeypatch.setattr(
        star.lake, "swap_partitions", lambda table, df: merged_dfs.append(df)
    )
    batch = [
        make_weather_response(1, [2, 3], [4.0, 5.0]),
        make_weather_response(2, [2] * 4, [6.0] * 4),
        make_weather_response(3, [1], [None]),
    ]
    weather.upsert_responses(star, frame(batch, ddl))
    assert collect_sorted_rows(merged_dfs[0], "linha", "precipitacao_total_mm") == [
        (1, 5.0),
        (2, 3.0),
        (3, None),
    ]
    plan = executed_plan(merged_dfs[0]).partition("Initial Plan")[0]
    assert re.findall(r"Exchange \w+\((\w+)", plan) == ["ano_mes"]


def test_weather_load_sorts_readings_with_bounded_task_size(star, frame, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 10)
    responses = frame(
        [
            make_weather_response(position, [1, 2], [1.0, 2.0])
            for position in range(500)
        ],
        weather.WEATHER.feed.ddl,
    )
    readings = weather.latest_readings(responses, star)
    assert collect_sorted_rows(readings, "linha", "precipitacao_total_mm") == [
        (499, 1.0),
        (499, 2.0),
    ]
    assert not re.search("WindowGroupLimit.*Partial", executed_plan(readings))
    assert readings.rdd.getNumPartitions() >= 100


def test_unpivots_only_rows_for_new_crops(spark, star, tmp_path, monkeypatch):
    write_landing_table(tmp_path, feeds.DIRECTORY, [make_municipality(IBGE_CODE, "Um")])
    write_landing_table(
        tmp_path,
        feeds.ZONING,
        [
            {"nome_cultura": crop, "geocodigo": IBGE_CODE, "dec1": "20"}
            for crop in ("Soja", "Aveia")
        ],
    )
    unpivoted_row_counts = []
    monkeypatch.setattr(tracking, "CROP_LOADS", (RISKS,))
    monkeypatch.setattr(
        zoning,
        "task_count",
        lambda spark, n_rows: unpivoted_row_counts.append(n_rows) or 1,
    )
    counts = tracking.track_crops(feeds.Landing(spark, tmp_path), star.lake, ["aveia"])
    assert collect_sorted_rows(
        counts.filter("rows_after > 0"), "cultura", "rows_after"
    ) == [("aveia", 1)]
    assert unpivoted_row_counts == [36]


def test_large_weather_file_is_repartitioned_before_sorting_readings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 500)
    write_landing_table(tmp_path, feeds.DIRECTORY, [make_municipality(IBGE_CODE, "Um")])
    responses = [
        make_weather_response(position, [1, 2], [1.0, position / 7])
        for position in range(701)
    ]
    write_landing_table(
        tmp_path,
        feeds.WEATHER,
        [
            dict(zip(feeds.WEATHER.schema.names, response, strict=True))
            for response in responses
        ],
    )
    readings = LandedStar(feeds.Landing(spark, tmp_path)).fact(tables.WEATHER)
    assert collect_sorted_rows(readings, "linha", "precipitacao_total_mm") == [
        (700, 1.0),
        (700, 100.0),
    ]
    assert (
        int(
            re.search(r"hashpartitioning\(linha#\w+, (\d+)\)", executed_plan(readings))[
                1
            ]
        )
        >= 3
    )


def test_risks_are_hash_partitioned_before_high_fanout_range_partitioning(
    frame, star, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 1)
    ddl = "linha long, nome_cultura string, geocodigo string, dec1 string"
    raw_df = frame([(position, "Soja", IBGE_CODE, "20") for position in range(6)], ddl)
    plan = executed_plan(RISKS.fact_rows(feeds.ZONING.conform(raw_df), star))
    assert re.search(
        r"(?s)rangepartitioning\(cultura.*, 216\).*hashpartitioning\(linha[^)]*, 200\)",
        plan,
    )


def shuffled_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.select("*").explain("formatted")
    plan = stdout.getvalue()
    return [
        set(re.findall(r"(\w+)#", exchange_input))
        for exchange_input in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def test_risk_values_round_trip_through_shuffle_as_packed_string(spark, star):
    # The values containing a delimiter or invalid UTF-8 are synthetic edge cases.
    edge_case_expr = "get(array('30', '20;30', ';', string(X'33FF'), '', NULL, ' 40% '), int(id)) AS dec2"
    raw_df = spark.range(7).selectExpr(
        "id linha",
        "'Soja' nome_cultura",
        f"'{IBGE_CODE}' geocodigo",
        edge_case_expr,
        "'20' dec36",
    )
    keyed_df = SourceBatch.inspect(
        star, RISKS, feeds.ZONING.conform(raw_df)
    ).keyed_rows(star)
    risks = keyed_df.selectExpr("periodo_plantio", "hex(risco_climatico)")
    expected_values = [
        ("dec2", value) for value in (b"30", b"20;30", b";", b"3\xff", b" 40% ")
    ] + [("dec36", b"20")] * 7
    assert sorted(collect_sorted_rows(risks)) == sorted(
        (period, value.hex().upper()) for period, value in expected_values
    )
    assert [
        columns & set(feeds.PERIOD_COLUMNS)
        for columns in shuffled_columns(risks)
        if "linha" in columns
    ] == [set()] * 2


def test_upsert_compares_keys_before_merge_only_for_possibly_stale_batches(
    star, frame, monkeypatch
):
    ddl = weather.WEATHER.feed.ddl
    original_deduplicate = incremental.first_per_table_key
    shuffled_row_counts = []
    weather.upsert_responses(
        star, frame([make_weather_response(5, [1, 2], [1.0, 2.0])], ddl)
    )
    monkeypatch.setattr(
        incremental,
        "first_per_table_key",
        lambda *args: shuffled_row_counts.append(args[-1])
        or original_deduplicate(*args),
    )
    *leading_fields, _, daily = make_weather_response(1, [2], [3.0])
    weather.upsert_responses(
        star, frame([(*leading_fields, dt.datetime(2024, 3, 1), daily)], ddl)
    )
    assert shuffled_row_counts == [3]
    weather.upsert_responses(
        star, frame([make_weather_response(9, [2, 3], [4.0, 5.0])], ddl)
    )
    assert shuffled_row_counts == [3, 4, 4]
    assert collect_sorted_rows(
        star.lake.read(tables.WEATHER), "linha", "precipitacao_total_mm"
    ) == [(1, 3.0), (5, 1.0), (9, 5.0)]


def test_staged_feed_uses_same_compression_as_fact_tables(spark, tmp_path):
    (feed_dir := tmp_path / feeds.ZONING.name).mkdir()
    (feed_dir / "zarc_soja.csv").write_text(f"geocodigo;dec1\n{IBGE_CODE};20\n")
    df = feeds.Landing(spark, tmp_path).read(feeds.ZONING)
    assert collect_sorted_rows(df, "nome_cultura", "dec1") == [("soja", "20")]
    file_metadata = (
        pq.read_metadata(uri.removeprefix("file://")) for uri in df.inputFiles()
    )
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}


def test_detects_duplicate_weather_keys_without_grouping_by_date(star, frame):
    days = [
        None,
        *(dt.date(1969, 12, 10) + dt.timedelta(offset) for offset in range(40)),
    ]
    counts_by_key = {
        (municipality_id, day): (index + 2) % 4
        for municipality_id in (1, None)
        for index, day in enumerate(days)
    }
    rows = [
        (*key, *[None] * 8, 197001 + month_offset)
        for key, n in counts_by_key.items()
        for month_offset in range(n)
    ]
    star.lake.append(tables.WEATHER, frame(rows, tables.WEATHER.ddl))
    duplicates = integrity._find_violations(star.lake, tables.WEATHER)[-1]
    actual = {
        tuple(json.loads(row.value).values()): row.n_rows
        for row in duplicates.collect()
    }
    assert actual == {
        (municipality_id, day and day.isoformat()): n
        for (municipality_id, day), n in counts_by_key.items()
        if n > 1
    }
    assert ["data" in columns for columns in shuffled_columns(duplicates)] == [False]


def test_keeps_last_reading_per_day_without_shuffling_array_index(star, frame):
    responses = frame(
        [make_weather_response(1, [9, 2, 9, 1, 2], [1.0, 2.0, 3.0, 4.0, 5.0])],
        weather.WEATHER.feed.ddl,
    )
    readings = weather.latest_readings(responses, star).selectExpr(
        "day(data)", "precipitacao_total_mm"
    )
    assert collect_sorted_rows(readings) == [(1, 4.0), (2, 5.0), (9, 3.0)]
    assert ["posicao" in columns for columns in shuffled_columns(readings)] == [False]


def test_weather_responses_are_repartitioned_before_high_fanout_shuffle(
    star, frame, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 1)
    responses = frame(
        [
            make_weather_response(position, [1, 2], [1.0, 2.0])
            for position in range(101)
        ],
        weather.WEATHER.feed.ddl,
    )
    readings = weather.latest_readings(responses, star)
    assert ["daily" in columns for columns in shuffled_columns(readings)] == [
        True,
        False,
    ]
    assert collect_sorted_rows(readings, "linha", "precipitacao_total_mm") == [
        (100, 1.0),
        (100, 2.0),
    ]


def test_crop_ids_are_joined_before_unpivoting_periods(star, frame):
    raw_df = frame(
        [(1, "Soja", IBGE_CODE, "20")],
        "linha long, nome_cultura string, geocodigo string, dec1 string",
    )
    risks = (
        SourceBatch.inspect(star, RISKS, feeds.ZONING.conform(raw_df))
        .keyed_rows(star)
        .select(tables.RISKS.columns)
    )
    assert collect_sorted_rows(risks) == [(1, 1, None, "dec1", "20")]
    downstream_plan, _, upstream_plan = executed_plan(risks).partition(
        "Generate posexplode"
    )
    assert "Join" not in downstream_plan
    assert re.search(r"Sort \[cultura\S+ ASC NULLS FIRST, id_municipio", upstream_plan)
