from __future__ import annotations

import dataclasses
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StoredStar
from celeiro.plans.landed import LOADS
from celeiro.plans.load import prepare_dimensions
from celeiro.quality.control_totals import risk_counts
from celeiro.quality.quarantine import QUARANTINE
from celeiro.sources.feeds import Landing
from celeiro.streaming.feed_health import FEED_HEALTH_JOB, feed_health
from celeiro.streaming.inbox import MicroBatch, StreamJob, start_stream
from celeiro.streaming.price_board import PRICE_BOARD_JOB, latest_prices
from celeiro.streaming.rain import MONTHLY_RAIN_JOB, monthly_rain
from celeiro.streaming.risks import RISK_LOAD_JOB
from tests.support import assert_matches_sql, write_landing_table, collect_sorted_rows


@pytest.fixture
def star(spark, lake, hostile_landing) -> StoredStar:
    star = StoredStar(lake)
    prepare_dimensions(star, Landing(spark, hostile_landing), LOADS)
    return star


def crash_after_write(job: StreamJob, batch_id: int) -> StreamJob:
    def apply_then_fail(star: StoredStar, batch: MicroBatch) -> None:
        job.apply(star, batch)
        if batch.name.endswith(f"-{batch_id}"):
            raise RuntimeError("stopped by the test")

    return dataclasses.replace(job, apply=apply_then_fail)


@pytest.mark.parametrize(
    ("job", "result", "statement"),
    [
        (RISK_LOAD_JOB, risk_counts, "risk_counts"),
        (MONTHLY_RAIN_JOB, monthly_rain, "monthly_rain"),
        (PRICE_BOARD_JOB, latest_prices, "latest_prices"),
        (FEED_HEALTH_JOB, feed_health, "feed_health"),
    ],
)
def test_out_of_order_stream_matches_batch_result_after_crash_recovery(
    star, sql, hostile_landing, tmp_path, job, result, statement
):
    raw_table = pq.read_table(f"{hostile_landing}/{job.feed.name}.parquet")
    input_dir = tmp_path / "inbox"
    shuffled_indices = random.Random(9).sample(range(len(raw_table)), len(raw_table))
    input_dir.mkdir()
    for part in range(3):
        pq.write_table(
            raw_table.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
        )

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        start_stream(
            star, crash_after_write(job, 1), str(input_dir), files_per_batch=1
        ).awaitTermination()
    start_stream(star, job, str(input_dir), files_per_batch=1).awaitTermination()
    assert_matches_sql(result(star), sql[statement], hostile_landing)


def test_new_files_are_ingested_once_and_invalid_rows_quarantined(star, tmp_path):
    ibge_code = (
        star.municipalities()
        .filter("codigo_ibge RLIKE '^[0-9]{7}$'")
        .first()
        .codigo_ibge
    )
    input_dir = tmp_path / "inbox"
    for day in ("monday", "tuesday"):
        write_landing_table(
            input_dir,
            RISK_LOAD_JOB.feed,
            [
                {"nome_cultura": "Soja", "geocodigo": ibge_code, "dec1": "20"},
                {"dec1": "20"},
            ],
            day,
        )
        start_stream(star, RISK_LOAD_JOB, str(input_dir)).awaitTermination()
    assert star.fact(tables.RISKS).count() == 2
    assert collect_sorted_rows(star.lake.read(QUARANTINE), "delivery") == [
        ("risk-load-0",),
        ("risk-load-1",),
    ]
