"""Generate copies of the sample tables containing malformed and edge-case values."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from celeiro.plans.landed import LOADS
from celeiro.sources.feeds import DIRECTORY

FEEDS = (DIRECTORY, *dict.fromkeys(load.feed for load in LOADS))
_NON_NULLABLE_COLUMNS = {"linha", "feed", "recebido_em", "baixado_em", "consultado_em"}

# Malformed strings. All are synthetic test data.
_JUNK_STRINGS = (
    *(
        "",
        " ",
        "NA",
        " null\t",
        "\xa0N/A",
        "-",
        "--",
        "None",
        "\\",
        "\\N",
        '"',
        '""',
        "'",
        "#x",
        "%",
        "+",
        "/",
        "<b>",
    ),
    *(
        'a;b,"c"',
        'end\\"',
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "日本語",
        "🌽",
        "x" * 5000,
        "TOTAL",
        " - MT",
    ),
    *(
        "0",
        "-0",
        "-1",
        "1e3",
        "1e999",
        "1e-3",
        ".5",
        "5.",
        "+7",
        "2,5",
        "0x10",
        "Infinity",
        "٣",
    ),
    *("2147483648", "99999999"),
    *(
        "31/02/2023",
        "1/1/1900",
        "31/12/2199",
        "2200-01-01",
        "2023-1-1",
        "2024-02-29 x",
        "2023",
        "23/24",
        "de",
        "cana",
    ),
)
_PADDINGS = ("{} ", " {}", "\t{}\xa0", "{}\n", " {}　", '"{}"', "{};", "{}/")
_EDGE_CASE_DOUBLES = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -5.5,
    90.0,
    -180.0,
    1234.125,
)


def write_corrupted_copy(
    source_dir: str, target_dir: Path, fraction: float = 0.04, seed: int = 7
) -> None:
    """Corrupt about ``fraction`` of all values, duplicate some rows, and randomise ``linha`` over a wide bigint range."""
    rng = random.Random(seed)
    for feed in FEEDS:
        table = pq.read_table(f"{source_dir}/{feed.name}.parquet")
        rows = [_corrupt_value(row, rng, fraction) for row in table.to_pylist()]
        rows += [dict(row) for row in rng.choices(rows, k=len(rows) // 10)]
        for row, position in zip(rows, rng.sample(range(-(2**61), 2**61), len(rows))):
            row["linha"] = position
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{feed.name}.parquet",
        )


def write_empty_copy(source_dir: str, target_dir: Path) -> None:
    for feed in FEEDS:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{feed.name}.parquet").empty_table(),
            target_dir / f"{feed.name}.parquet",
        )


def _corrupt_value(value: object, rng: random.Random, fraction: float) -> object:
    if isinstance(value, dict):
        return {
            name: (
                field
                if name in _NON_NULLABLE_COLUMNS
                else _corrupt_value(field, rng, fraction)
            )
            for name, field in value.items()
        }
    if isinstance(value, list):
        elements = value if rng.random() > fraction else value[: len(value) // 2]
        return [_corrupt_value(element, rng, fraction / 8) for element in elements]
    if rng.random() > fraction:
        return value
    if isinstance(value, float):
        return rng.choice(_EDGE_CASE_DOUBLES)
    if isinstance(value, str):
        return rng.choice(
            [
                rng.choice(_JUNK_STRINGS),
                rng.choice(_PADDINGS).format(value),
                value.swapcase(),
            ]
        )
    return value
