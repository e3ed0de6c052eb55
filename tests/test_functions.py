from __future__ import annotations

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from celeiro.functions import calendar, geo, measures, parsing, text
from celeiro.functions.crops import normalise_crop_label, match_crop


@pytest.fixture
def check(frame):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, dtype: str = "string") -> None:
        results = frame(zip(cases), f"x {dtype}").select(column_fn("x")).collect()
        assert dict(zip(cases, (value for (value,) in results))) == cases

    return assert_cases


def test_null_tokens_become_null_and_other_text_is_unchanged(check):
    null_values = [None, "", " \t", "NA", "\xa0N/A ", "nan", "NaN", "NULL", "null\n"]
    valid_values = ["N", "n", "na", "None", "-", " 20 ", "NAN", "Soja", "null x"]
    check(
        text.value_of,
        dict.fromkeys(null_values) | {value: value for value in valid_values},
    )


def test_custom_null_tokens_can_be_plain_text(check):
    check(
        lambda x: text.value_of(x, ("9999", "X")),
        {"9999": None, "X": None, "999": "999", "NA": "NA"},
    )


def test_trimming_removes_unicode_whitespace(check):
    check(text.trimmed, {"\t a\nb\xa0　": "a\nb", "x": "x", "  ": "", None: None})


def test_text_normalisation_lowercases_and_strips_accents(check):
    cases = {
        " Algodão ": "algodao",
        "Açúcar": "acucar",
        "1ª": "1a",
        "Ｓｏｊａ": "soja",
        "ﬁbra": "fibra",
    }
    check(text.folded, cases | {None: None})


def test_text_normalisation_matches_python_across_unicode_ranges(check):
    unicode_ranges = [
        (0xA0, 0x250),
        (0x400, 0x480),
        (0x1E00, 0x1F00),
        (0x2100, 0x2180),
        (0xAC00, 0xAC20),
        (0xFB00, 0xFB07),
    ]
    words = [
        f"a{chr(code_point)}z"
        for start, end in unicode_ranges
        for code_point in range(start, end)
    ]
    check(text.folded, {word: text.normalise_literal(word) for word in words})


def test_text_cleaning_strips_quotes_tags_and_escapes(check):
    long_tag = "<" + "x" * 31 + ">"
    cases = {
        "BRS 100": "BRS 100",
        " 'OURO\" ": "OURO",
        "\"'twice'\"": "'twice'",
        "<i>Zea</i> mays</\\>": "Zea mays",
        long_tag: long_tag,
        "d\\\\'Ouro a\\b": "d'Ouro a\\b",
        "' <b> '": None,
        "'": "'",
        "": None,
    }
    check(text.scrubbed, cases)


def test_alternate_names_split_at_first_slash(check):
    cases = {
        "'A' / \"B\"/C": ["A", '"B"/C'],
        "A": ["A", None],
        "A / ": ["A", None],
        "/B": ["", "B"],
    }
    check(lambda x: F.array(*text.split_alternate_name(x)), cases)


def test_corrections_apply_to_exact_matches_only(check):
    cases = {"Pera": "Pêra", "pera": "pera", "Pera verde": "Pera verde", None: None}
    check(lambda x: text.apply_corrections(x, {"Pera": "Pêra"}), cases)


def test_number_parsing(check):
    invalid_values = [
        "...",
        "-",
        "2d",
        "1f",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "0x10",
        "٣",
        "1 2",
        ".",
        "",
        None,
    ]
    check(
        parsing.number,
        {"\xa012 ": 12.0, "-.5": -0.5, "5.": 5.0, "+1e3": 1000.0}
        | dict.fromkeys(invalid_values),
    )


def test_decimal_comma_parsing_rejects_thousands_separators(check):
    check(
        parsing.comma_number,
        {"1,5": 1.5, "1.5": 1.5, "1.234,56": None, "R$ 2,10": None},
    )


def test_integer_parsing_truncates_toward_zero(check):
    check(
        parsing.integer,
        {
            "2023.0": 2023,
            "-1.9": -1,
            "2147483647.5": 2147483647,
            "2147483648": None,
            "2O22": None,
        },
    )
    check(parsing.integer_or_zero, {"7": 7, "s/d": 0, None: 0})


def test_date_parsing(check):
    expected_date = dt.date(2024, 2, 1)
    valid_values = [
        "01/02/2024",
        "1/2/2024 00:00:00",
        " 2024-02-01\t",
        "2024-02-01",
        "01/02/2024 - 05/02/2024",
    ]
    invalid_values = [
        "31/02/2024",
        "2024-2-1",
        "01/02/24",
        "1899-12-31",
        "01/01/2200",
        "2024-02-01T10:00",
        "2024",
        None,
    ]
    check(
        parsing.date,
        dict.fromkeys(valid_values, expected_date) | dict.fromkeys(invalid_values),
    )


def test_non_finite_doubles_become_null(check):
    check(
        parsing.finite,
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None},
        "double",
    )


def test_sum_and_mean_are_exact_regardless_of_partitioning(spark):
    for num_partitions in (1, 7):
        df = spark.range(0, 500, 1, num_partitions).select(F.lit(0.1).alias("x"))
        assert tuple(
            df.agg(measures.exact_sum("x"), measures.exact_mean("x")).first()
        ) == (50.0, 0.1)


@pytest.mark.parametrize("values", [[1e300, 1e300], [1e-20, 2e-20], [1 / 3, None, 5e9]])
def test_sum_handles_values_of_any_magnitude(frame, values):
    total = frame(zip(values), "x double").agg(measures.exact_sum("x")).first()[0]
    assert math.isclose(total, sum(filter(None, values)), rel_tol=1e-15)


def test_sum_and_mean_are_null_for_all_null_input(frame):
    aggregates_df = frame([(None,)], "x double").agg(
        measures.exact_sum("x"), measures.exact_mean("x")
    )
    assert tuple(aggregates_df.first()) == (None, None)


def test_rounding_matches_decimal_half_up(check):
    rng = random.Random(1)
    decimals = [
        Decimal(rng.randrange(-(10**digits), 10**digits)) / 1000
        for digits in (4, 8, 12)
        for _ in range(300)
    ]
    check(
        measures.round2,
        {float(d): float(d.quantize(Decimal("0.01"), ROUND_HALF_UP)) for d in decimals},
        "double",
    )
    check(
        measures.round2,
        {2.675: 2.68, 1.0049999: 1.0, 0.8375 * 1.2: 1.01, None: None},
        "double",
    )


def test_threshold_comparison_tolerates_floating_point_error(check):
    check(
        lambda x: measures.below(x, F.lit(0.1) + 0.2),
        {0.3: False, 0.2999999999: True, None: None},
        "double",
    )


def test_bin_bounds_are_inclusive(check):
    check(
        lambda x: measures.bin_by_lower_bounds(x, [(10, "a"), (5, "b")], "c"),
        {10: "a", 9: "b", 4: "c", None: None},
        "int",
    )
    check(
        lambda x: measures.bin_by_upper_bounds(x, [(5, "a"), (9, "b")], "c"),
        {5: "a", 6: "b", 10: "c", None: None},
        "int",
    )


def test_ten_day_calendar(check):
    cases = {
        dt.date(2024, 1, 10): [1, 10],
        dt.date(2024, 1, 11): [2, 10],
        dt.date(2024, 1, 31): [3, 11],
        dt.date(2023, 2, 21): [6, 8],
        dt.date(2024, 12, 31): [36, 11],
    }
    check(
        lambda x: F.array(
            calendar.ten_day_period(x), calendar.ten_day_period_length(x)
        ),
        cases,
        "date",
    )
    check(
        lambda x: calendar.format_year_month(calendar.year_month(x)),
        {dt.date(2024, 3, 9): "2024-03"},
        "date",
    )


def test_season_start(check):
    check(
        calendar.season_start,
        {
            "2023/24": 2023,
            " 2023 ": 2023,
            "23 /24": 23,
            "2023-24": None,
            "12345/6": None,
        },
    )
    check(
        lambda x: calendar.season_start(x, min_digits=4),
        {"2023/2024": 2023, "23/24": None},
    )


def test_crop_matching(check):
    cases = {
        "SOJA": "soja",
        "Glycine max (L.) Merr.": "soja",
        "Saccharum spp.": "cana-de-acucar",
        "Cana_de-Açúcar": "cana-de-acucar",
        "CANA": "cana-de-acucar",
        "Milho Verdin": "milho",
        "milho soja": "soja",
        "Soja (Zea mays)": "milho",
    }
    unmatched_labels = [
        "Arroz",
        "Milheto",
        "Milho/Sorgo",
        "Avena strigosa",
        "trigo Avena sativa",
        "cana  de acucar",
        "-",
        "",
    ]
    check(
        lambda x: match_crop(normalise_crop_label(x)),
        cases | dict.fromkeys([*unmatched_labels, None]),
    )


def test_crop_matching_accepts_custom_crop_list(check):
    cases = {"Avena sativa": "aveia", "FEIJAO cores": "feijão", "Glycine max": None}
    check(lambda x: match_crop(normalise_crop_label(x), ["feijão", "aveia"]), cases)


def test_great_circle_distance(spark):
    def compute_distance_km(*coordinates):
        lat1, lon1, lat2, lon2 = map(F.lit, coordinates)
        return geo.chord_to_arc(
            geo.chord_distance(geo.position(lat1, lon1), geo.position(lat2, lon2))
        )

    distances = (
        spark.range(1)
        .select(
            compute_distance_km(0, 179.5, 0, -179.5),
            compute_distance_km(90, 0, -90, 10),
        )
        .first()
    )
    assert list(distances) == pytest.approx([math.pi * 6371 / 180, math.pi * 6371])
