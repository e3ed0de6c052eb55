"""Climate-risk zoning analytics: planting windows, coverage and seed field compliance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.calendar import (
    PERIODS_PER_YEAR,
    parse_period_number,
    ten_day_period,
)
from celeiro.functions.measures import exact_sum
from celeiro.functions.parsing import number
from celeiro.functions.text import ColumnOrName, as_column
from celeiro.lakehouse import tables
from celeiro.plans.landed import open_star

# Maximum risk percentage classified as low risk.
LOW_RISK = 20

# These values cover nearly all zoning cells; 0 means that planting is not advised.
_STANDARD_RISK_LEVELS = (0, 20, 30, 40)
_ALL_PERIODS_MASK = (1 << PERIODS_PER_YEAR) - 1


def risk_percent(cell: ColumnOrName = "risco_climatico") -> Column:
    """Parse a zoning cell as a risk percentage. Only non-standard values such as ``20%`` use the full parser."""
    cell = as_column(cell)
    fast_paths = (
        F.when(cell == str(risk), float(risk)) for risk in _STANDARD_RISK_LEVELS
    )
    return F.coalesce(*fast_paths, number(F.replace(cell, F.lit("%"))))


def build_period_bitmasks(
    risks: DataFrame, keys: list[str], low_risk: float = LOW_RISK
) -> DataFrame:
    """Aggregate the ``advised`` and ``safe`` periods for each key into bitmasks, with period 1 in bit 0.

    A bit is set if any row qualifies. Each task shuffles one pair of integers per key, regardless of how many
    ordinances a municipality has.
    """
    period_bit = _shift_left(
        F.lit(1).cast("long"), parse_period_number("periodo_plantio") - 1
    )
    period_risks = risks.select(
        *keys, period_bit.alias("bit"), risk_percent().alias("risk")
    )
    is_advised = F.col("risk") > 0
    return period_risks.groupBy(keys).agg(
        F.bit_or(F.when(is_advised, F.col("bit")).otherwise(0)).alias("advised"),
        F.bit_or(
            F.when(is_advised & (F.col("risk") <= low_risk), F.col("bit")).otherwise(0)
        ).alias("safe"),
    )


def find_planting_windows(risks: DataFrame, low_risk: float = LOW_RISK) -> DataFrame:
    """Find all maximal runs of safe periods per crop, municipality and soil type, wrapping from period 36 to 1."""
    keys = ["cultura", "codigo_ibge", "tipo_solo"]
    safe_mask = F.col("safe")
    first_period = F.col("first_period")
    rotated_mask = F.col("ahead")
    # Rotate the mask so that first_period is in bit 0 and the preceding period is in the top bit.
    rotation = F.call_function("shiftright", safe_mask, first_period - 1).bitwiseOR(
        _shift_left(safe_mask, PERIODS_PER_YEAR + 1 - first_period)
    )
    is_window_start = _contains_period(rotated_mask, F.lit(1)) & ~_contains_period(
        rotated_mask, F.lit(PERIODS_PER_YEAR)
    )
    length = F.bit_count(rotated_mask.bitwiseXOR(rotated_mask + 1)) - 1
    return (
        build_period_bitmasks(
            risks.filter(F.col("tipo_solo").isNotNull() & (risk_percent() > 0)),
            keys,
            low_risk,
        )
        .withColumn(
            "first_period", F.explode(F.sequence(F.lit(1), F.lit(PERIODS_PER_YEAR)))
        )
        .withColumn("ahead", rotation.bitwiseAND(_ALL_PERIODS_MASK))
        .filter(
            is_window_start | ((safe_mask == _ALL_PERIODS_MASK) & (first_period == 1))
        )
        .select(
            *keys,
            first_period,
            ((first_period + length - 2) % PERIODS_PER_YEAR + 1).alias("last_period"),
            length.alias("n_periods"),
        )
    )


def planting_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return low-risk planting windows, including those that cross the year boundary."""
    return open_star(spark, folder).reduced(tables.RISKS, find_planting_windows)


def classify_planting_dates(
    seed_fields: DataFrame, period_masks: DataFrame
) -> DataFrame:
    """Aggregate field counts and hectares by crop, municipality and zoning verdict.

    ``period_masks`` is the output of ``build_period_bitmasks`` per crop and municipality, across all soil types.
    """
    join_keys = ["cultura", "codigo_ibge"]
    period = F.col("period")
    plantings = seed_fields.groupBy(
        *join_keys, ten_day_period("data_plantio").alias("period")
    ).agg(F.count("*").alias("n_fields"), exact_sum("area_ha").alias("area_ha"))
    verdict = (
        F.when(period.isNull(), "undated")
        .when(F.col("advised").isNull(), "unzoned")
        .when(_contains_period(F.col("safe"), period), "low_risk")
        .when(_contains_period(F.col("advised"), period), "higher_risk")
        .otherwise("outside")
    )
    return (
        plantings.join(period_masks, join_keys, "left")
        .groupBy(*join_keys, verdict.alias("verdict"))
        .agg(F.sum("n_fields").alias("n_fields"), exact_sum("area_ha").alias("area_ha"))
    )


def seed_field_zoning_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report the seed area planted inside and outside the advised zoning periods."""
    star = open_star(spark, folder)
    period_masks = star.reduced(
        tables.RISKS,
        lambda risks: build_period_bitmasks(risks, ["cultura", "codigo_ibge"]),
    )
    return classify_planting_dates(star.fact(tables.SEED_FIELDS), period_masks)


def estimate_coverage(risks: DataFrame, standard_error: float = 0.01) -> DataFrame:
    """Count advised rows and estimate distinct municipalities per crop and period, with a ``TOTAL`` row per crop.

    Each task shuffles one fixed-size HyperLogLog sketch per group, regardless of input size.
    ``hll_sketch_agg`` would do the same, but falls back to sort-based aggregation above 128 groups per task.
    """
    return (
        risks.filter(risk_percent() > 0)
        .groupingSets(
            [["cultura", "periodo_plantio"], ["cultura"]], "cultura", "periodo_plantio"
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.approx_count_distinct("codigo_ibge", standard_error).alias(
                "n_municipios"
            ),
        )
        .fillna({"periodo_plantio": "TOTAL"})
    )


def approx_zoning_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of municipalities zoned for each crop, per period and overall."""
    return open_star(spark, folder).reduced(tables.RISKS, estimate_coverage)


def _contains_period(mask: Column, period: Column) -> Column:
    return F.bit_get(mask, period - 1) == 1


def _shift_left(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", value, num_bits)
