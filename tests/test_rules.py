from __future__ import annotations

import json

import pytest

from celeiro.errors import ContractError, MissingColumnsError
from celeiro.lakehouse.star import StoredStar
from celeiro.plans.load import SourceBatch
from celeiro.plans.vegetation import VEGETATION
from celeiro.quality import rules
from celeiro.quality.quarantine import QUARANTINE
from celeiro.quality.verdicts import enforce_contract
from tests.hostile import FEEDS
from tests.support import write_landing_table, collect_sorted_rows

QUOTES_SCHEMA = "cultura string, uf string, ano string, valor_kg double, extra int"


def test_contract_coerces_types_and_allows_nulls_boundary_values_and_extra_columns(
    frame,
):
    quotes = frame(
        [("soja", None, "1901", 0.0, 1), ("soja", "MT", "2024", None, 2)], QUOTES_SCHEMA
    )
    assert collect_sorted_rows(
        quotes.transform(rules.PRICES.enforce), "ano", "extra"
    ) == [(1901, 1), (2024, 2)]
    assert frame([], QUOTES_SCHEMA).transform(rules.PRICES.enforce).isEmpty()


@pytest.mark.parametrize(
    "row",
    [
        (None, "MT", "2024", 1.0),
        ("soja", "MT", "1900", 1.0),
        ("soja", "MT", "2024", -0.5),
    ],
)
def test_contract_raises_on_single_invalid_row(frame, row):
    with pytest.raises(ContractError, match="1 row"):
        rules.PRICES.enforce(frame([(*row, 0)], QUOTES_SCHEMA))


def test_contract_raises_on_missing_nullable_column(frame):
    with pytest.raises(MissingColumnsError, match="uf"):
        rules.PRICES.enforce(frame([], QUOTES_SCHEMA).drop("uf"))


def test_quarantine_stores_raw_row_and_all_violations(lake, frame):
    raw_df = frame(
        [(1, "5100001", "s/d", "-9999", "1"), (2, "5100001", "2024", "-1", "x")],
        VEGETATION.feed.ddl,
    )
    assert [
        SourceBatch.inspect(StoredStar(lake), VEGETATION, raw_df).set_aside(
            lake, "monday"
        )
        for _ in range(2)
    ] == [1, 0]
    (rejected_row,) = lake.read(QUARANTINE).collect()
    assert (rejected_row.table_name, rejected_row.delivery) == (
        "fato_ndvi_satelite",
        "monday",
    )
    assert list(map(tuple, rejected_row.violations)) == [
        ("ano", "not_null", None),
        ("ndvi_max_safra", "range", -9999.0),
    ]
    assert json.loads(rejected_row.raw_row)["ano"] == "s/d"


def test_missing_required_column_fails_validation_for_that_feed_only(
    spark, frame, tmp_path
):
    for feed in set(FEEDS) - {VEGETATION.feed}:
        write_landing_table(tmp_path, feed, [])
    frame([], "linha bigint").write.parquet(str(tmp_path / "ndvi_safras.parquet"))
    results = collect_sorted_rows(enforce_contract(spark, str(tmp_path)))
    assert len(results) == 11
    assert [result for result in results if result[1:] != (0, True)] == [
        ("ndvi", None, False)
    ]
