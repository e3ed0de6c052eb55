"""Request argument normalisation and dimension lookups for a single crop or municipality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from celeiro.errors import UnknownKeyError
from celeiro.lakehouse.star import StarSchema


def as_text(value: str | None) -> str:
    return str(value or "").strip()


def as_crop(value: str | None) -> str:
    """Trim and lowercase a crop name. Accents are preserved, so an accented spelling does not match ``algodao``."""
    return as_text(value).lower()


def as_upper(value: str | None) -> str:
    return as_text(value).upper()


def as_date(value: date | str) -> date:
    """Convert the value to a date. Raises ``ValueError`` if a string is not an ISO date."""
    return value if isinstance(value, date) else date.fromisoformat(as_text(value))


def get_crop(star: StarSchema, cultura: str) -> Row:
    """Return the crop's ``id_cultura`` and ``nome_padronizado``. Raises ``UnknownKeyError`` if not found."""
    return _get_dimension_row(
        star.crops(), "nome_padronizado", as_crop(cultura), "crop"
    )


def get_tracked_crop(star: StarSchema, cultura: str) -> str:
    """Return the name of a tracked crop (one whose facts are loaded). Raises ``UnknownKeyError`` for any other."""
    return _get_dimension_row(
        star.tracked(), "nome_padronizado", as_crop(cultura), "crop"
    ).nome_padronizado


def get_municipality(star: StarSchema, codigo_ibge: str) -> Row:
    """Return the municipality with exactly this IBGE code. Raises ``UnknownKeyError`` if not found."""
    municipalities = star.municipalities().select(
        "id_municipio", "codigo_ibge", "nome", "uf"
    )
    return _get_dimension_row(
        municipalities, "codigo_ibge", as_text(codigo_ibge), "municipality"
    )


def _get_dimension_row(
    dimension: DataFrame, key_column: str, value: str, entity_name: str
) -> Row:
    row = dimension.filter(F.col(key_column) == value).first()
    if row is None:
        raise UnknownKeyError(f"unknown {entity_name} {value!r}")
    return row
