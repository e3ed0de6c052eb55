"""Match raw labels, codes and place names to the crop and municipality dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.functions.crops import TRACKED_CROPS, normalise_crop_label, match_crop
from celeiro.functions.text import ColumnOrName, trimmed
from celeiro.lakehouse.star import alias_dimension_columns
from celeiro.operators.joins import lookup_join
from celeiro.operators.ranking import first_per_key

CODE_LENGTH = 7
# The ``origem`` value of municipalities listed in the official directory.
OFFICIAL_SOURCE = "ibge"
# High-cardinality raw columns used to salt joins that are skewed by a frequent municipality or crop label.
ROW_DISCRIMINATOR_COLUMNS = (
    "linha",
    "recebido_em",
    "data_do_plantio",
    "dataplantio",
    "praga_nome_comum",
)


def with_tracked_crop(
    df: DataFrame, label_column: str, crops: Sequence[str] = TRACKED_CROPS
) -> DataFrame:
    """Set ``cultura`` to the tracked crop matching ``label_column``, or null if there is no match."""
    return (
        df.withColumn("_key", normalise_crop_label(label_column))
        .withColumn("cultura", match_crop("_key", crops))
        .drop("_key")
    )


def match_crop_labels(
    raw: DataFrame, label_column: str, crops: Sequence[str] = TRACKED_CROPS
) -> DataFrame:
    """Build a ``_label`` to ``cultura`` lookup from the distinct labels that match a tracked crop.

    Labels have low cardinality, so matching distinct values and joining back is far cheaper than matching every row.
    """
    return with_tracked_crop(
        raw.select(F.col(label_column).alias("_label")).distinct(), "_label", crops
    ).dropna()


def normalise_municipality_code(code: ColumnOrName) -> Column:
    """Trim a raw code and truncate it to ``CODE_LENGTH``; some feeds pad it or format it as ``5107925.0``."""
    return F.substring(trimmed(code), 1, CODE_LENGTH)


def join_municipality_by_code(
    df: DataFrame, code: Column, municipalities: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join municipalities on a code from ``normalise_municipality_code``. A left join keeps unmatched rows."""
    lookup_df = alias_dimension_columns(municipalities, "id_municipio").withColumn(
        "_code", F.col("codigo_ibge")
    )
    keyed_df = df.withColumn("_code", code).drop("codigo_ibge")
    return lookup_join(
        keyed_df, lookup_df, ["_code"], how, ROW_DISCRIMINATOR_COLUMNS
    ).drop("_code")


def join_municipality_by_name(
    df: DataFrame, municipalities: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join municipalities on ``municipio`` and ``uf``. A left join keeps unmatched rows.

    Matching is case-insensitive but accent-sensitive. Duplicate names within a state resolve to the highest id. Only
    official directory rows are used, because other feeds may add the same names with truncated codes.
    """
    join_keys = ["_name", "_state"]
    lookup_df = alias_dimension_columns(
        municipalities.filter(F.col("origem") == OFFICIAL_SOURCE), "id_municipio"
    ).withColumns(
        {"_name": F.lower(trimmed("nome_municipio")), "_state": F.col("uf_municipio")}
    )
    keyed_df = df.withColumns(
        {"_name": F.lower(trimmed("municipio")), "_state": F.upper("uf")}
    )
    return lookup_join(
        keyed_df,
        first_per_key(lookup_df, join_keys, [F.desc("id_municipio")]),
        join_keys,
        how,
        ROW_DISCRIMINATOR_COLUMNS,
    ).drop(*join_keys)
