"""Denormalised views of the star schema: fact tables with dimension attributes in place of surrogate keys."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.crops import TRACKED_CROPS
from celeiro.lakehouse import tables
from celeiro.lakehouse.store import Lakehouse
from celeiro.lakehouse.tables import Table
from celeiro.operators.joins import lookup_join

# Maps each surrogate key to its dimension table and the column aliases used in denormalised fact tables.
DIMENSION_LOOKUPS = {
    "id_cultura": (tables.CROPS, {"nome_padronizado": "cultura"}),
    "id_municipio": (
        tables.MUNICIPALITIES,
        {"codigo_ibge": "codigo_ibge", "nome": "nome_municipio", "uf": "uf_municipio"},
    ),
    "id_mantenedor": (tables.MAINTAINERS, {"nome": "mantenedor", "setor": "setor"}),
}
# Narrow columns that vary within a municipality or maintainer. Salted joins derive the salt from the first one present.
_REPARTITION_COLUMNS = (
    "periodo_plantio",
    "data",
    "mes",
    "data_plantio",
    "nr_registro",
    "nr_registro_estabelecimento",
)

Reduction = Callable[[DataFrame], DataFrame]


def alias_dimension_columns(dimension_df: DataFrame, surrogate_key: str) -> DataFrame:
    """Select a dimension's surrogate key and attributes, aliased to their denormalised names."""
    aliases = DIMENSION_LOOKUPS[surrogate_key][1]
    return dimension_df.select(surrogate_key, *aliases).withColumnsRenamed(aliases)


def get_denormalised_columns(table: Table) -> list[str]:
    columns = []
    for name in table.columns:
        columns += (
            DIMENSION_LOOKUPS[name][1].values() if name in DIMENSION_LOOKUPS else [name]
        )
    return [name for name in columns if name != "fonte"]


class StarSchema(ABC):
    """Read interface for reports and analyses, backed by stored tables or directly by the landed feeds."""

    def __init__(self, spark: SparkSession, tracked_crops: Sequence[str]) -> None:
        self.spark = spark
        self.tracked_crops = tuple(
            dict.fromkeys(crop.strip().lower() for crop in tracked_crops)
        )

    @abstractmethod
    def crops(self) -> DataFrame:
        """Return ``id_cultura`` and ``nome_padronizado`` for every known crop."""

    def tracked(self) -> DataFrame:
        """Return the crops that fact tables are loaded for. Reports cover only these crops."""
        return self.crops().filter(F.col("nome_padronizado").isin(*self.tracked_crops))

    @abstractmethod
    def municipalities(self) -> DataFrame:
        """Return the municipality dimension, whose ids increase in insertion order."""

    @abstractmethod
    def fact(self, table: Table, codigo_ibge: str | None = None) -> DataFrame:
        """Return a fact table with the columns from ``get_denormalised_columns``, optionally for one municipality."""

    def reduced(
        self, table: Table, aggregate: Reduction, codigo_ibge: str | None = None
    ) -> DataFrame:
        """Apply an aggregation that only groups or counts by ``codigo_ibge`` and needs no other municipality attribute.

        This lets a stored fact table be aggregated on its surrogate keys before joining the municipality dimension.
        """
        return aggregate(self.fact(table, codigo_ibge))

    def rereadable(self, df: DataFrame) -> DataFrame:
        """Return a small subset of a fact table in a form that is cheap to read twice."""
        return df

    def best_feed(self, table: Table, preferred: str, fallback: str) -> DataFrame:
        """Return the preferred feed, or the fallback if it is empty, to avoid double counting overlapping feeds."""
        df = self.fact(table)
        preferred_df = df.filter(F.col("feed") == preferred)
        return (
            df.filter(F.col("feed") == fallback)
            if preferred_df.isEmpty()
            else preferred_df
        )


class StoredStar(StarSchema):
    """Star schema backed by a lakehouse, which persists its list of tracked crops.

    ``crops`` are appended to that list. In a new lakehouse they replace the five defaults.
    """

    def __init__(self, lake: Lakehouse, crops: Sequence[str] = ()) -> None:
        self.lake = lake
        self._crop_list = lake.run_log / "tracked-crops.json"
        saved_crops = (
            json.loads(self._crop_list.read_text()) if self._crop_list.exists() else []
        )
        super().__init__(lake.spark, [*saved_crops, *crops] or TRACKED_CROPS)
        self._has_new_crops = list(self.tracked_crops) != saved_crops

    def remember_crops(self) -> None:
        if self._has_new_crops:
            self._crop_list.write_text(
                json.dumps(self.tracked_crops, ensure_ascii=False)
            )

    def crops(self) -> DataFrame:
        return self.lake.read(tables.CROPS)

    def municipalities(self) -> DataFrame:
        return self.lake.read(tables.MUNICIPALITIES)

    def fact(self, table: Table, codigo_ibge: str | None = None) -> DataFrame:
        return self.with_names(self._stored(table, codigo_ibge)).select(
            *get_denormalised_columns(table)
        )

    def reduced(
        self, table: Table, aggregate: Reduction, codigo_ibge: str | None = None
    ) -> DataFrame:
        df = self._stored(table, codigo_ibge).withColumnRenamed(
            "id_municipio", "codigo_ibge"
        )
        result_df = aggregate(self.with_names(df))
        if "codigo_ibge" not in result_df.columns:
            return result_df
        codes_df = self.municipalities().select("id_municipio", "codigo_ibge")
        by_id_df = result_df.withColumnRenamed("codigo_ibge", "id_municipio")
        return lookup_join(by_id_df, codes_df, ["id_municipio"], "left").select(
            result_df.columns
        )

    def with_names(self, df: DataFrame) -> DataFrame:
        """Join the dimension attributes for each surrogate key present in ``df``."""
        for surrogate_key in DIMENSION_LOOKUPS:
            if surrogate_key in df.columns:
                df = self._joined(df, surrogate_key, surrogate_key)
        return df

    def with_ids(self, df: DataFrame, table: Table) -> DataFrame:
        """Add the table's surrogate keys that are missing from ``df``, looking them up by natural key."""
        for surrogate_key, (_, aliases) in DIMENSION_LOOKUPS.items():
            if surrogate_key in table.columns and surrogate_key not in df.columns:
                natural_key, *attribute_cols = aliases.values()
                df = self._joined(df.drop(*attribute_cols), surrogate_key, natural_key)
        return df

    def _stored(self, table: Table, codigo_ibge: str | None) -> DataFrame:
        if not codigo_ibge:
            return self.lake.read(table)
        ids = [
            row.id_municipio
            for row in self.municipalities()
            .filter(F.col("codigo_ibge") == codigo_ibge)
            .take(1)
        ]
        return self.lake.read_ids(table, "id_municipio", ids)

    def _joined(self, df: DataFrame, surrogate_key: str, join_key: str) -> DataFrame:
        if surrogate_key == "id_cultura":
            # Safe to broadcast: at most one row per tracked crop, regardless of the dimension's size.
            crops_df = alias_dimension_columns(
                self.tracked(), surrogate_key
            ).dropDuplicates([join_key])
            return df.join(F.broadcast(crops_df), join_key, "left")
        dimension_df = alias_dimension_columns(
            self.lake.read(DIMENSION_LOOKUPS[surrogate_key][0]), surrogate_key
        )
        return lookup_join(
            df,
            dimension_df,
            [join_key],
            "left",
            [name for name in _REPARTITION_COLUMNS if name in df.columns][:1],
        )
