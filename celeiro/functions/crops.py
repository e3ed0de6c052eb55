"""Match free-text and botanical labels to the tracked crops."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from celeiro.functions.text import ColumnOrName, as_column, normalise_literal, folded

# Crops retained during ingestion. The order determines both match precedence and crop IDs.
TRACKED_CROPS = ("soja", "milho", "trigo", "algodao", "cana-de-acucar")

# Mapping from botanical name to crop, in order of precedence.
BOTANICAL_NAMES = {
    "glycine max": "soja",
    "zea mays": "milho",
    "triticum aestivum": "trigo",
    "gossypium hirsutum": "algodao",
    "avena strigosa": "aveia",
    "avena sativa": "aveia",
    "saccharum": "cana-de-acucar",
}


def normalise_crop_label(label: ColumnOrName) -> Column:
    """Normalise a label for matching: apply ``folded``, then replace hyphens and underscores with spaces."""
    return F.regexp_replace(folded(label), "[-_]", " ")


def match_crop(
    label: ColumnOrName,
    crops: Sequence[str] = TRACKED_CROPS,
    synonyms: Mapping[str, str] = BOTANICAL_NAMES,
) -> Column:
    """Return the crop matching a label from ``normalise_crop_label``, or null if there is no match.

    A botanical name anywhere in the label takes precedence. Otherwise, return the first crop whose name
    contains or is contained in the label, matching whole words only: ``milho verde`` matches milho and
    ``cana`` matches sugar cane, but ``strigosa`` does not match trigo.
    """
    label = as_column(label)
    match = _match_whole_words(label, crops)
    crop_lookup = {_normalise_crop_literal(crop): crop for crop in reversed(crops)}
    for botanical_name, crop in reversed(list(synonyms.items())):
        match = F.when(
            label.contains(_normalise_crop_literal(botanical_name)),
            crop_lookup.get(_normalise_crop_literal(crop)),
        ).otherwise(match)
    return match


def _match_whole_words(label: Column, crops: Sequence[str]) -> Column:
    padded_label = F.concat(F.lit(" "), label, F.lit(" "))
    padded_names = {crop: F.lit(f" {_normalise_crop_literal(crop)} ") for crop in crops}
    return F.coalesce(
        *(
            F.when(
                F.contains(padded_label, name) | F.contains(name, padded_label), crop
            )
            for crop, name in padded_names.items()
        )
    )


def _normalise_crop_literal(name: str) -> str:
    return normalise_literal(name).replace("-", " ").replace("_", " ")
