"""Definitions of the star schema's three dimension tables and twelve fact tables. Names follow the public datasets."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

# Ids are bucketed by range, so the bucket count grows with the number of municipalities, up to ``MAX_BUCKETS``.
BUCKET_COLUMN = "balde"
IDS_PER_BUCKET = 512
MAX_BUCKETS = 64


@dataclass(frozen=True)
class Table:
    """Schema and storage layout of a Parquet table.

    Loads use dynamic partition overwrite. A fact table that is always fully refreshed therefore has a single
    ``fonte`` partition, named after its source.
    """

    name: str
    ddl: str
    partition: str | None = None
    # Id column used to bucket each partition, so that a merge rewrites only the affected buckets.
    bucketed_by: str | None = None
    # Unique key columns, if any.
    key: tuple[str, ...] = ()
    # Rebalance by partition columns before writing; for tables where every task would write to every partition.
    rebalanced: bool = False
    # Sort order within each file, which enables data skipping for filters on these columns.
    sorted_by: tuple[str, ...] = ()
    # Full refresh: a load also drops the partitions for which it has no rows.
    replaced_whole: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def folder_columns(self) -> list[str]:
        """The partition columns, including any bucket column, from outermost to innermost."""
        return [
            name
            for name in (self.partition, self.bucketed_by and BUCKET_COLUMN)
            if name
        ]


CROPS = Table("dim_cultura", "id_cultura int, nome_padronizado string")
# ``origem`` records the row's source: the official directory, the harvest survey or the zoning data.
MUNICIPALITIES = Table(
    "dim_municipio",
    "id_municipio int, codigo_ibge string, nome string, uf string, microrregiao_id string, origem string",
)
MAINTAINERS = Table("dim_mantenedor", "id_mantenedor int, nome string, setor string")

# One row per crop, municipality and year.
HARVESTS = Table(
    "fato_producao_pam",
    """id_cultura int, id_municipio int, ano int, area_plantada_ha double, area_colhida_ha double,
       qtde_produzida_ton double, valor_producao_mil_reais double""",
    partition="ano",
    key=("id_cultura", "id_municipio", "ano"),
    rebalanced=True,
)
# One row per zoning record and ten-day period (such as dec7), with the raw risk percentage. No unique key.
RISKS = Table(
    "fato_risco_zarc",
    "id_cultura int, id_municipio int, tipo_solo string, periodo_plantio string, risco_climatico string",
    partition="id_cultura",
)
# One row per source record; a state's total for a crop year is the sum of its rows in one feed.
FORECASTS = Table(
    "fato_producao_conab",
    """feed string, id_cultura int, uf string, ano_agricola string, safra string,
       area_plantada_mil_ha double, producao_mil_t double, produtividade_t_ha double""",
    partition="feed",
)
# One row per price quote, in reais per kg, including duplicates and corrections.
MONTHLY_PRICES = Table(
    "fato_precos_conab_mensal",
    """feed string, id_cultura int, uf string, cod_municipio_ibge string, id_municipio int, ano int, mes int,
       nivel_comercializacao string, valor_kg double""",
    partition="feed",
)
WEEKLY_PRICES = Table(
    "fato_precos_conab_semanal",
    """feed string, id_cultura int, uf string, cod_municipio_ibge string, id_municipio int, ano int, mes int,
       semana int, data_referencia string, nivel_comercializacao string, valor_kg double""",
    partition="feed",
)
# One row per product, crop and pest.
PESTICIDES = Table(
    "fato_agrofit",
    """id_cultura int, cultura_raw string, nr_registro string, marca_comercial string, ingrediente_ativo string,
       titular_registro string, classe string, situacao string, praga_comum string, fonte string""",
    partition="fonte",
)
# One row per cultivar registration, valid from ``data_reg`` to ``data_val``.
CULTIVARS = Table(
    "fato_registro_cultivares",
    """nr_registro string, id_cultura int, id_mantenedor int, cultivar string, nome_secundario string,
       situacao string, nr_formulario string, data_reg date, data_val date, fonte string""",
    partition="fonte",
    key=("nr_registro",),
)
# One row per registered establishment; ``uf`` and ``municipio`` are as declared.
FERTILISER_SITES = Table(
    "fato_fertilizantes_estabelecimentos",
    """nr_registro_estabelecimento string, uf string, municipio string, id_municipio int, status_registro string,
       cnpj string, razao_social string, nome_fantasia string, area_atuacao string, atividade string,
       classificacao string, fonte string""",
    partition="fonte",
    key=("nr_registro_estabelecimento",),
)
# One row per seed production field. No unique key.
SEED_FIELDS = Table(
    "fato_sigef_producao",
    """id_cultura int, id_municipio int, safra string, especie string, categoria string, cultivar_raw string,
       municipio string, uf string, status string, data_plantio date, data_colheita date,
       area_ha double, producao_bruta_t double, producao_est_t double, fonte string""",
    partition="fonte",
)
# One row per declaration of farm-saved seed. No unique key.
SEED_RESERVES = Table(
    "fato_sigef_reserva_semente",
    """id_cultura int, id_municipio int, tipo_periodo string, periodo string, especie string, cultivar_raw string,
       municipio string, uf string, data_plantio string, area_total_ha double, area_plantada_ha double,
       area_estimada_ha double, quantidade_reservada_t double, fonte string""",
    partition="fonte",
)
# One row per municipality and day. ``consultado_em`` and ``linha`` identify the source response for later upserts.
WEATHER = Table(
    "fato_meteorologia",
    """id_municipio int, data date, precipitacao_total_mm double, temp_max_c double, temp_min_c double,
       temp_media_c double, umidade_media double, estacao_id string,
       consultado_em timestamp_ntz, linha bigint, ano_mes int""",
    partition="ano_mes",
    bucketed_by="id_municipio",
    key=("id_municipio", "data"),
    rebalanced=True,
    sorted_by=("id_municipio", "data"),
    replaced_whole=True,
)
# One row per municipality and year, with the season's maximum and mean NDVI.
VEGETATION = Table(
    "fato_ndvi_satelite",
    "id_municipio int, ano int, ndvi_max_safra double, ndvi_mean_safra double, fonte string",
    partition="fonte",
    key=("id_municipio", "ano"),
)

DIMENSIONS = (CROPS, MUNICIPALITIES, MAINTAINERS)
FACTS = (
    HARVESTS,
    RISKS,
    FORECASTS,
    MONTHLY_PRICES,
    WEEKLY_PRICES,
    PESTICIDES,
    CULTIVARS,
    FERTILISER_SITES,
    SEED_FIELDS,
    SEED_RESERVES,
    WEATHER,
    VEGETATION,
)
