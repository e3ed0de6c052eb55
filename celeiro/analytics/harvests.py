"""Analyses of surveyed harvests: totals, rankings, trends, and their links to weather and vegetation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celeiro.analytics.climate import yearly_weather
from celeiro.functions.measures import below, exact_sum, per_hectare
from celeiro.lakehouse import tables
from celeiro.operators.ranking import top_per_key
from celeiro.plans.landed import open_star

LATEST_YEAR = 2024

# Lookback window for the baseline (mean) yield, and the minimum number of years in it that must have a yield.
NORM_YEARS, MIN_NORM_YEARS = 5, 3
# Below this fraction of the baseline, a yield counts as a loss and annual rainfall counts as a drought.
LOSS_YIELD_RATIO = 0.8
# Minimum days with a rain reading for a year to be compared, and the frost days above average that flag it as unusual.
MIN_COVERAGE_DAYS = 330
UNUSUAL_FROST_DAYS = 3
# Minimum number of data points for a linear regression.
MIN_POINTS = 5

TOTAL_LABEL = "TOTAL"

_MUNICIPALITY_YEAR_KEYS = ["codigo_ibge", "ano"]


def with_yield(harvests: DataFrame) -> DataFrame:
    """Add ``yield_t_ha``, based on planted rather than harvested area to account for abandoned fields."""
    return harvests.withColumn(
        "yield_t_ha", per_hectare("qtde_produzida_ton", "area_plantada_ha")
    )


def with_baseline_yield(harvests: DataFrame) -> DataFrame:
    series_window = Window.partitionBy("cultura", "codigo_ibge").orderBy(
        F.col("ano").cast("long")
    )
    lookback = series_window.rangeBetween(-NORM_YEARS, -1)
    baseline = F.when(
        F.count("yield_t_ha").over(lookback) >= MIN_NORM_YEARS,
        F.avg("yield_t_ha").over(lookback),
    )
    return with_yield(harvests).withColumn("usual_yield_t_ha", baseline)


def build_panel(
    harvests: DataFrame, annual_weather: DataFrame, vegetation: DataFrame
) -> DataFrame:
    """Return one row per harvest with its yield, baseline yield, ``yearly_weather`` measures and NDVI."""
    ndvi_columns = ("ndvi_mean_safra", "ndvi_max_safra")
    return (
        with_baseline_yield(harvests)
        .join(annual_weather, _MUNICIPALITY_YEAR_KEYS, "left")
        .join(
            vegetation.select(*_MUNICIPALITY_YEAR_KEYS, *ndvi_columns),
            _MUNICIPALITY_YEAR_KEYS,
            "left",
        )
        .select(
            "cultura",
            *_MUNICIPALITY_YEAR_KEYS,
            F.col("uf_municipio").alias("uf"),
            "area_plantada_ha",
            "yield_t_ha",
            "usual_yield_t_ha",
            F.zeroifnull("observed_days").alias("observed_days"),
            "rain_mm",
            "temp_media_c",
            F.zeroifnull("frost_days").alias("frost_days"),
            *ndvi_columns,
        )
    )


def crop_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide table used by analysts and as input to the yield and crop failure models."""
    star = open_star(spark, folder)
    annual_weather = star.reduced(tables.WEATHER, yearly_weather)
    return build_panel(
        star.fact(tables.HARVESTS), annual_weather, star.fact(tables.VEGETATION)
    )


def find_yield_losses(harvests: DataFrame, annual_weather: DataFrame) -> DataFrame:
    """Return harvests whose yield is below ``LOSS_YIELD_RATIO`` of the baseline.

    The drought and frost flags compare ``yearly_weather`` with the municipality's other years with enough coverage.
    """
    municipality_window = Window.partitionBy("codigo_ibge")
    n_other_years = F.nullif(F.count("*").over(municipality_window) - 1, F.lit(0))
    other_rain, other_frosts = (
        F.sum(name).over(municipality_window) - F.col(name)
        for name in ("rain_mm", "frost_days")
    )
    anomaly_flags = annual_weather.filter(
        F.col("observed_days") >= MIN_COVERAGE_DAYS
    ).select(
        *_MUNICIPALITY_YEAR_KEYS,
        below(F.col("rain_mm") * n_other_years, other_rain * LOSS_YIELD_RATIO).alias(
            "drought"
        ),
        (
            (F.col("frost_days") - UNUSUAL_FROST_DAYS) * n_other_years >= other_frosts
        ).alias("frost"),
    )
    baseline = F.col("usual_yield_t_ha")
    lost_tonnes = (baseline - F.col("yield_t_ha")) * F.col("area_plantada_ha")
    return (
        with_baseline_yield(harvests)
        .filter((baseline > 0) & below("yield_t_ha", baseline * LOSS_YIELD_RATIO))
        .join(anomaly_flags, _MUNICIPALITY_YEAR_KEYS, "left")
        .select(
            "cultura",
            *_MUNICIPALITY_YEAR_KEYS,
            lost_tonnes.alias("lost_ton"),
            "drought",
            "frost",
        )
    )


def weather_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tonnes lost in low-yield harvests, flagging drought or unusual frost in the same year."""
    star = open_star(spark, folder)
    return find_yield_losses(
        star.fact(tables.HARVESTS), star.reduced(tables.WEATHER, yearly_weather)
    )


def correlate_vegetation(harvests: DataFrame, vegetation: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and slope of yield on mean NDVI; both are null if either input is constant."""
    ndvi_col = "ndvi_mean_safra"
    yield_col = "yield_t_ha"
    pairs = with_yield(harvests).join(
        vegetation.select(*_MUNICIPALITY_YEAR_KEYS, ndvi_col), _MUNICIPALITY_YEAR_KEYS
    )
    both_vary = (F.min(ndvi_col) < F.max(ndvi_col)) & below(
        F.min(yield_col), F.max(yield_col)
    )
    correlation = F.try_divide(
        F.covar_pop(ndvi_col, yield_col),
        F.stddev_pop(ndvi_col) * F.stddev_pop(yield_col),
    )
    return (
        pairs.dropna(subset=[ndvi_col, yield_col])
        .groupBy("cultura", F.col("uf_municipio").alias("uf"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(both_vary, correlation).alias("correlation"),
            F.when(both_vary, F.regr_slope(yield_col, ndvi_col)).alias("slope"),
        )
        .filter(F.col("n_pairs") >= MIN_POINTS)
    )


def ndvi_yield_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate the satellite vegetation index (NDVI) with yield, per crop and state."""
    star = open_star(spark, folder)
    return correlate_vegetation(
        star.fact(tables.HARVESTS), star.fact(tables.VEGETATION)
    )


def roll_up_harvests(harvests: DataFrame) -> DataFrame:
    """Compute yearly totals by crop and state, by crop, by state and overall. ``nivel`` is the aggregation level."""
    has_yield = F.col("yield_t_ha").isNotNull()
    quantity, area = (
        exact_sum(F.when(has_yield, F.col(name)))
        for name in ("qtde_produzida_ton", "area_plantada_ha")
    )
    grouping_sets = {
        "cultura_uf": ["cultura", "uf"],
        "cultura": ["cultura"],
        "uf": ["uf"],
        "total": [],
    }
    measures = ("area_plantada_ha", "qtde_produzida_ton", "valor_producao_mil_reais")
    totals = (
        with_yield(harvests)
        .withColumnRenamed("uf_municipio", "uf")
        .groupingSets(
            [["ano", *keys] for keys in grouping_sets.values()], "ano", "cultura", "uf"
        )
        .agg(
            F.get(F.lit(list(grouping_sets)), F.grouping_id().cast("int")).alias(
                "nivel"
            ),
            F.count_distinct("codigo_ibge").alias("n_municipios"),
            *(exact_sum(name).alias(name) for name in measures),
            F.try_divide(quantity, area).alias("yield_t_ha"),
        )
    )
    labels = (
        F.when(F.col("nivel").contains(key), F.col(key))
        .otherwise(TOTAL_LABEL)
        .alias(key)
        for key in ("cultura", "uf")
    )
    return totals.select(
        "ano", "nivel", *labels, "n_municipios", *measures, "yield_t_ha"
    )


def production_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return production totals and subtotals for dashboards."""
    return roll_up_harvests(open_star(spark, folder).fact(tables.HARVESTS))


def rank_producers(harvests: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` producers per crop and year with their national share. Ties go to the lower IBGE code."""
    group_keys = ["cultura", "ano"]
    quantity_col = "qtde_produzida_ton"
    producers = harvests.filter(F.col(quantity_col) > 0)
    top_k = top_per_key(
        producers, group_keys, [F.desc(quantity_col), "codigo_ibge"], k, "posicao"
    )
    running_total = F.sum(quantity_col).over(
        Window.partitionBy(group_keys).orderBy("posicao")
    )
    return (
        top_k.withColumn("running", running_total)
        .join(
            producers.groupBy(group_keys).agg(
                exact_sum(quantity_col).alias("national")
            ),
            group_keys,
        )
        .select(
            *group_keys,
            "posicao",
            "codigo_ibge",
            F.col("nome_municipio").alias("municipio"),
            F.col("uf_municipio").alias("uf"),
            quantity_col,
            F.try_divide(quantity_col, "national").alias("share"),
            F.try_divide("running", "national").alias("cumulative_share"),
        )
    )


def top_producers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten producing municipalities for each crop and year."""
    return rank_producers(open_star(spark, folder).fact(tables.HARVESTS))


def fit_yield_trends(harvests: DataFrame) -> DataFrame:
    """Fit a least-squares line of yield on year and evaluate it at the first year and the year after the last."""
    slope = F.regr_slope("yield_t_ha", "ano")
    mean_yield = F.avg("yield_t_ha")
    return (
        with_yield(harvests)
        .dropna(subset="yield_t_ha")
        .groupBy("cultura", "codigo_ibge")
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.min("ano").alias("first_year"),
            F.max("ano").alias("last_year"),
            mean_yield.alias("mean_yield"),
            (mean_yield + slope * (F.min("ano") - F.avg("ano"))).alias("trend_first"),
            (mean_yield + slope * (F.max("ano") - F.avg("ano") + 1)).alias(
                "trend_next"
            ),
        )
        .filter(F.col("n_years") >= MIN_POINTS)
    )


def yield_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return each municipality's long-term yield trend per crop, projected one year ahead."""
    return fit_yield_trends(open_star(spark, folder).fact(tables.HARVESTS))
