"""Data contracts that cleaned feeds must satisfy before anything is written."""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.errors import ContractError, require_columns
from celeiro.operators.frames import with_optimizer_barrier
from celeiro.sources.json_feeds import DAILY_SERIES_TYPE


class Check(NamedTuple):
    column_name: str
    rule: str
    # Never null, so it is safe to negate.
    is_broken: Column


@dataclass(frozen=True)
class Field:
    """A required column. The range check is inclusive and ignores nulls."""

    name: str
    dtype: str = "string"
    nullable: bool = True
    minimum: float | None = None
    maximum: float | None = None

    def checks(self) -> list[Check]:
        value, checks = F.col(self.name), []
        if not self.nullable:
            checks.append(Check(self.name, "not_null", value.isNull()))
        if self.minimum is not None or self.maximum is not None:
            out_of_range = (value < F.lit(self.minimum)) | (value > F.lit(self.maximum))
            checks.append(
                Check(self.name, "range", F.coalesce(out_of_range, F.lit(False)))
            )
        return checks


class DataContract:
    """Required columns with their types, nullability and ranges. Extra columns are allowed."""

    def __init__(self, name: str, *fields: Field) -> None:
        self.name = name
        self.fields = fields

    def checks(self) -> list[Check]:
        return [check for field in self.fields for check in field.checks()]

    def coerce(self, df: DataFrame) -> DataFrame:
        """Cast columns to the contract's types. Missing columns raise immediately, invalid casts on evaluation."""
        require_columns(
            df.columns,
            (field.name for field in self.fields),
            f"the input of contract {self.name}",
        )
        dtypes = dict(df.dtypes)
        casts = {
            f.name: F.col(f.name).cast(f.dtype)
            for f in self.fields
            if dtypes.get(f.name) != f.dtype
        }
        return df.withColumns(casts) if casts else df

    def is_broken(self) -> Column:
        return functools.reduce(
            operator.or_, (check.is_broken for check in self.checks()), F.lit(False)
        )

    def violations(self) -> Column:
        """Return each row's rule violations as ``array<struct<column_name, rule, failure_value>>``."""
        violation_structs = [
            F.when(
                check.is_broken,
                F.struct(
                    F.lit(check.column_name).alias("column_name"),
                    F.lit(check.rule).alias("rule"),
                    (F.col(check.column_name) if check.rule == "range" else F.lit(None))
                    .cast("double")
                    .alias("failure_value"),
                ),
            )
            for check in self.checks()
        ]
        return F.array_compact(F.array(*violation_structs))

    def good_rows(self, df: DataFrame) -> DataFrame:
        range_cols = (
            check.column_name for check in self.checks() if check.rule == "range"
        )
        return with_optimizer_barrier(self.coerce(df), *range_cols).filter(
            ~self.is_broken()
        )

    def bad_rows(self, df: DataFrame) -> DataFrame:
        return self.coerce(df).filter(self.is_broken())

    def enforce(self, df: DataFrame) -> DataFrame:
        """Return the coerced rows, or raise if any row violates a rule. For use with ``DataFrame.transform``."""
        if n_invalid := self.bad_rows(df).count():
            raise ContractError(f"{n_invalid} row(s) break the contract {self.name}")
        return self.coerce(df)


_CROP = Field("cultura", nullable=False)
_FIRST_VALID_YEAR = 1901


def _non_negative_field(name: str) -> Field:
    return Field(name, "double", minimum=0)


def _index_field(name: str) -> Field:
    return Field(name, "double", minimum=-1, maximum=1)


HARVESTS = DataContract(
    "sidra",
    Field("cod_municipio_ibge"),
    Field("cultura"),
    Field("ano", "int"),
    Field("valor", "double"),
)
ZONING = DataContract("zarc", Field("cod_municipio_ibge", nullable=False), _CROP)
FORECASTS = DataContract(
    "conab_producao",
    _CROP,
    Field("uf"),
    _non_negative_field("area_plantada_mil_ha"),
    _non_negative_field("producao_mil_t"),
    _non_negative_field("produtividade_t_ha"),
)
PRICES = DataContract(
    "conab_precos",
    _CROP,
    Field("uf"),
    Field("ano", "int", minimum=_FIRST_VALID_YEAR),
    _non_negative_field("valor_kg"),
)
PESTICIDES = DataContract(
    "agrofit", Field("nr_registro"), Field("marca_comercial"), _CROP
)
CULTIVARS = DataContract("cultivares", Field("cultivar", nullable=False), _CROP)
FERTILISER_SITES = DataContract(
    "fertilizantes",
    Field("uf"),
    Field("municipio"),
    Field("nr_registro_estabelecimento"),
)
SEED_FIELDS = DataContract("sigef_producao", _CROP, _non_negative_field("area_ha"))
SEED_RESERVES = DataContract(
    "sigef_reserva", _CROP, _non_negative_field("area_total_ha")
)
WEATHER = DataContract(
    "open_meteo",
    Field("codigo_ibge"),
    Field("consultado_em", "timestamp_ntz"),
    Field("daily", DAILY_SERIES_TYPE),
)
VEGETATION = DataContract(
    "ndvi",
    Field("codigo_ibge", nullable=False),
    Field("ano", "int", nullable=False, minimum=_FIRST_VALID_YEAR),
    _index_field("ndvi_max_safra"),
    _index_field("ndvi_mean_safra"),
)
