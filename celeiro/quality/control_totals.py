"""Control totals read from storage, used to verify that a reload or restart did not lose or duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StoredStar
from celeiro.lakehouse.tables import Table
from celeiro.operators.frames import union_by_name
from celeiro.operators.joins import lookup_join
from celeiro.operators.ranking import add_row_numbers

NO_CROP = "-"
_WORD_BITS = 64


def count_fact_rows(
    star: StoredStar, facts: Sequence[Table] = tables.FACTS
) -> DataFrame:
    """Count stored rows per fact table, crop and municipality. Dimensions are joined after aggregating by id."""
    id_cols = ("id_cultura", "id_municipio")
    fact_rows = union_by_name(
        star.lake.read(fact).select(
            F.lit(fact.name).alias("table_name"),
            *(
                name if name in fact.columns else F.lit(None).cast("int").alias(name)
                for name in id_cols
            ),
        )
        for fact in facts
    )
    counts = star.with_names(
        fact_rows.groupBy("table_name", *id_cols).agg(F.count("*").alias("n_rows"))
    )
    return counts.select("table_name", "cultura", "codigo_ibge", "n_rows").fillna(
        {"cultura": NO_CROP}
    )


def risk_counts(star: StoredStar) -> DataFrame:
    """Count stored zoning rows and distinct periods per crop, municipality and risk."""
    keys = ["id_cultura", "id_municipio", "risco_climatico"]
    counts = (
        _count_periods(star, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_periods").cast("int").alias("n_periods"),
        )
    )
    return star.with_names(counts).select(
        "cultura", "codigo_ibge", "risco_climatico", "n_rows", "n_periods"
    )


def count_risk_combinations(star: StoredStar) -> DataFrame:
    """Count stored zoning rows and distinct (soil, period, risk) combinations per crop and municipality."""
    combinations = _count_periods(
        star, ["id_cultura", "id_municipio", "tipo_solo", "risco_climatico"]
    )
    n_distinct = F.col("n_periods") + F.col("without_period").cast("int")
    counts = combinations.groupBy("id_cultura", "id_municipio").agg(
        F.sum("n_rows").alias("n_rows"), F.sum(n_distinct).alias("n_distinct")
    )
    return star.with_names(counts).select(
        "id_cultura", "cultura", "codigo_ibge", "n_rows", "n_distinct"
    )


def count_pesticides(star: StoredStar) -> DataFrame:
    """Count stored pesticide entries and distinct products per crop."""
    by_crop = star.fact(tables.PESTICIDES).groupBy("cultura")
    return by_crop.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("nr_registro").alias("n_products"),
    )


def _count_periods(star: StoredStar, keys: Sequence[str]) -> DataFrame:
    """Return partial counts of rows (``n_rows``) and distinct periods (``n_periods``), to be summed per key.

    Null periods are counted in a separate row flagged ``without_period``. Periods are encoded in 64-bit bitmaps, so
    a task holds one aggregation entry per key and 64 periods instead of one per period.
    """
    risks = star.lake.read(tables.RISKS)
    periods, _ = add_row_numbers(
        risks.select("periodo_plantio").dropna().distinct(),
        ["periodo_plantio"],
        "_number",
    )
    numbered = lookup_join(
        risks, periods, ["periodo_plantio"], "left", spread_by=["id_municipio"]
    )
    bitmaps = numbered.groupBy(
        *keys, F.expr(f"_number DIV {_WORD_BITS}").alias("_word")
    ).agg(
        F.count("*").alias("n_rows"),
        F.bit_or(F.expr(f"shiftleft(1L, int(_number % {_WORD_BITS}))")).alias("_bits"),
    )
    n_periods = F.zeroifnull(F.bit_count("_bits"))
    return bitmaps.select(
        *keys,
        "n_rows",
        n_periods.alias("n_periods"),
        F.isnull("_word").alias("without_period"),
    )
