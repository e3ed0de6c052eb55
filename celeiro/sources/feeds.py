"""Raw feed definitions and the landing zone they are read from."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celeiro.errors import MissingFeedError, require_columns
from celeiro.filesystem import StoragePath
from celeiro.functions.calendar import PERIOD_PREFIX, PERIODS_PER_YEAR
from celeiro.operators.frames import materialise, small_table, union_by_name
from celeiro.sources import csv_feeds, json_feeds
from celeiro.sources.delimited import normalise_header
from celeiro.sources.files import REJECTED_COLUMN, RawFiles, drop_rejected

PERIOD_COLUMNS = tuple(
    f"{PERIOD_PREFIX}{period}" for period in range(1, PERIODS_PER_YEAR + 1)
)


@dataclass(frozen=True)
class Feed:
    """A raw feed definition. ``linha``, where declared, is the ingestion order and determines which row is first."""

    name: str
    ddl: str
    # Columns that every file in a delivery must provide, even if all null. Other missing columns default to null.
    required: tuple[str, ...]
    read_files: Callable[[RawFiles], DataFrame]
    other_names: tuple[str, ...] = ()
    # Undeclared columns with one of these prefixes are also included in the feed.
    open_prefixes: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def scan(self, folder: StoragePath, check_each_file: bool = True) -> DataFrame:
        """Read the source files under ``folder`` and conform them to the schema, keeping rejected records."""
        files = RawFiles.below(folder, self.required if check_each_file else ())
        return (
            self.conform(self.read_files(files))
            if files.uris
            else small_table(folder.spark, [], self.ddl)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast columns to their declared types and add missing optional ones as null, keeping undeclared columns."""
        require_columns(df.columns, self.required, f"the feed {self.name}")
        actual_types = {field.name.lower(): field.dataType for field in df.schema}
        casts = {
            field.name: (
                F.col(field.name) if field.name in actual_types else F.lit(None)
            ).try_cast(field.dataType)
            for field in self.schema
            if actual_types.get(field.name) != field.dataType
        }
        return df.withColumns(casts) if casts else df


def _string_columns_ddl(*name_groups: str) -> str:
    return ", ".join(
        f"{name} string" for group in name_groups for name in group.split()
    )


def _read_harvest_files(files: RawFiles) -> DataFrame:
    """Read a mix of the service's JSON arrays and their CSV copies, choosing the reader by file name."""
    uris_by_reader = defaultdict(list)
    for uri in files.uris:
        is_csv = ".csv" in uri.rpartition("/")[2].lower()
        uris_by_reader[
            csv_feeds.read_plain_files if is_csv else json_feeds.read_harvest_files
        ].append(uri)
    return union_by_name(
        HARVESTS.conform(reader(files.only(uris)))
        for reader, uris in uris_by_reader.items()
    )


DIRECTORY = Feed(
    "ibge_municipios",
    f"""linha bigint, id string, nome string,
        microrregiao {json_feeds.MICRO_REGION_TYPE}, regiao_imediata {json_feeds.IMMEDIATE_REGION_TYPE}""",
    required=("linha", "id", "nome"),
    read_files=json_feeds.read_directory_files,
)
HARVESTS = Feed(
    "pam_valores",
    "linha bigint, " + _string_columns_ddl("d1c d1n d2n d3n d4c d4n v cultura_raw"),
    required=("d1c", "d1n", "d2n", "d3n", "v", "cultura_raw"),
    read_files=_read_harvest_files,
)
ZONING = Feed(
    "zarc_riscos",
    "linha bigint, "
    + _string_columns_ddl(
        "nome_cultura safra geocodigo uf municipio cod_solo cod_ciclo portaria",
        *PERIOD_COLUMNS,
    ),
    required=("nome_cultura", "geocodigo"),
    read_files=csv_feeds.read_zoning_files,
    open_prefixes=(PERIOD_PREFIX,),
)
FORECASTS = Feed(
    "conab_safras",
    _string_columns_ddl(
        "feed ano_agricola dsc_safra_previsao uf produto",
        "area_plantada_mil_ha producao_mil_t produtividade_mil_ha_mil_t",
    ),
    required=(
        "feed",
        "uf",
        "produto",
        "area_plantada_mil_ha",
        "producao_mil_t",
        "produtividade_mil_ha_mil_t",
    ),
    read_files=csv_feeds.read_conab_files,
)
PRICES = Feed(
    "conab_precos",
    _string_columns_ddl(
        "feed produto classificacao_produto uf nom_municipio cod_ibge ano mes semana",
        "data_inicial_final_semana dsc_nivel_comercializacao valor_produto_kg",
    )
    + ", recebido_em timestamp_ntz",
    required=("feed", "produto", "uf", "ano", "valor_produto_kg"),
    read_files=csv_feeds.read_conab_files,
)
PESTICIDES = Feed(
    "agrofit_produtos",
    _string_columns_ddl(
        "nr_registro marca_comercial ingrediente_ativo titular_de_registro classe situacao cultura praga_nome_comum"
    ),
    required=("nr_registro", "marca_comercial", "cultura"),
    read_files=csv_feeds.read_pesticide_files,
)
CULTIVARS = Feed(
    "rnc_cultivares",
    "linha bigint, "
    + _string_columns_ddl(
        "cultivar nome_comum nome_cientifico grupo_especie situacao",
        "nr_formulario nr_registro data_registro data_validade mantenedor",
    ),
    required=("linha", "cultivar", "nome_comum"),
    read_files=csv_feeds.read_registry_files,
)
FERTILISER_SITES = Feed(
    "sipeagro_estabelecimentos",
    "linha bigint, "
    + _string_columns_ddl(
        "unidade_da_federacao municipio numero_registro_estabelecimento status_do_registro cnpj",
        "razao_social nome_fantasia area_atuacao atividade classificacao",
    )
    + ", baixado_em date",
    required=(
        "linha",
        "unidade_da_federacao",
        "municipio",
        "numero_registro_estabelecimento",
    ),
    read_files=csv_feeds.read_fertiliser_files,
)
SEED_FIELDS = Feed(
    "sigef_campos",
    _string_columns_ddl(
        "safra especie categoria cultivar municipio uf status",
        "data_do_plantio data_de_colheita area producao_bruta producao_estimada",
    ),
    required=("especie", "area"),
    read_files=csv_feeds.read_seed_field_files,
    other_names=("campos_producao",),
)
SEED_RESERVES = Feed(
    "sigef_reservas",
    _string_columns_ddl(
        "tipoperiodo periodo areatotal municipio uf especie cultivar",
        "areaplantada areaestimada quantreservada dataplantio",
    ),
    required=("especie", "areatotal"),
    read_files=csv_feeds.read_seed_reserve_files,
    other_names=("reserva_semente", "uso_proprio"),
)
WEATHER = Feed(
    "clima_respostas",
    json_feeds.WEATHER_RESPONSE_SCHEMA,
    required=("linha", "codigo_ibge", "consultado_em", "daily"),
    read_files=json_feeds.read_weather_files,
)
VEGETATION = Feed(
    "ndvi_safras",
    "linha bigint, "
    + _string_columns_ddl("codigo_ibge ano ndvi_max_safra ndvi_mean_safra"),
    required=("linha", "codigo_ibge", "ano", "ndvi_max_safra", "ndvi_mean_safra"),
    read_files=csv_feeds.read_plain_files,
)

# Optional feed: coordinates for municipalities whose weather has never been requested.
COORDINATES = Feed(
    "coordenadas",
    "linha bigint, codigo_ibge string, latitude double, longitude double",
    required=("linha", "codigo_ibge", "latitude", "longitude"),
    read_files=csv_feeds.read_plain_files,
)


class Landing:
    """A folder that stores each feed as a ``<name>.parquet`` table or as source files under ``<name>/``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = StoragePath(spark, str(folder))
        self._opened: dict[str, DataFrame] = {}

    def read(self, feed: Feed) -> DataFrame:
        """The feed's raw rows. Raises if it was not delivered, or if any of its files lacks a required column."""
        return drop_rejected(self._records(feed))

    def rejected(self, feed: Feed) -> DataFrame | None:
        """Return the feed's malformed records, or None if its source format has no rejected-record flag."""
        df = self._records(feed)
        return df.filter(REJECTED_COLUMN) if REJECTED_COLUMN in df.columns else None

    def _records(self, feed: Feed) -> DataFrame:
        if feed.name not in self._opened:
            self._opened[feed.name] = self._open(feed)
        return self._opened[feed.name]

    def _open(self, feed: Feed) -> DataFrame:
        for name in (feed.name, *feed.other_names):
            if (table_path := self.folder / f"{name}.parquet").exists():
                return self._open_table(feed, table_path)
            if (folder := self.folder / name).exists():
                # Materialise to parse the text once; counts, validation and loads then read only the columns they need.
                return materialise(feed.scan(folder), feed.name, compression="zstd")
        raise MissingFeedError(
            f"{self.folder} holds neither {feed.name}.parquet nor {feed.name}/"
        )

    def _open_table(self, feed: Feed, table_path: StoragePath) -> DataFrame:
        actual_schema = self.spark.read.parquet(str(table_path)).schema
        require_columns(actual_schema.names, feed.required, f"the table {table_path}")
        undeclared_fields = (
            field
            for field in actual_schema
            if field.name.lower() not in feed.schema.names
        )
        extra_fields = [
            field
            for field in undeclared_fields
            if normalise_header(field.name).startswith(feed.open_prefixes)
        ]
        df = self.spark.read.schema(StructType([*feed.schema, *extra_fields])).parquet(
            str(table_path)
        )
        extra_columns = [
            F.col(f"`{field.name}`").cast("string").alias(normalise_header(field.name))
            for field in extra_fields
        ]
        return df.select(*feed.schema.names, *extra_columns) if extra_fields else df
