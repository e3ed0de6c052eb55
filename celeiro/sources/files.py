"""Source file listing for a delivery, and the flag that readers set on rejected records."""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.filesystem import StoragePath

# True for malformed records that cannot be used. They are counted but never loaded.
REJECTED_COLUMN = "_rejected"
FILE_PATH_COLUMN = "_metadata.file_path"


@dataclass(frozen=True)
class RawFiles:
    """File URIs in ingestion order, and the columns required in every file."""

    spark: SparkSession
    uris: tuple[str, ...]
    required: tuple[str, ...] = ()

    @classmethod
    def below(
        cls, folder: StoragePath, required_columns: Iterable[str] = ()
    ) -> RawFiles:
        uris = folder.spark.read.text(
            str(folder), recursiveFileLookup=True
        ).inputFiles()
        # inputFiles() and the file metadata column format URIs without a host differently.
        return cls(
            folder.spark,
            tuple(sorted(uri.replace(":///", ":/") for uri in uris)),
            tuple(required_columns),
        )

    def only(self, uris: Iterable[str]) -> RawFiles:
        return dataclasses.replace(self, uris=tuple(uris))

    @property
    def paths(self) -> list[str]:
        """The URL-decoded paths for Spark readers, with glob characters escaped."""
        return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in self.uris]

    def lines(self) -> DataFrame:
        """Read all non-blank lines into a ``value`` column."""
        return self.spark.read.text(self.paths).filter(F.trim("value") != "")


def extract_from_path(uri: str, pattern: str | None) -> str | None:
    """Return the pattern's first capture group from the file path, or None if there is no match."""
    match = re.search(pattern, unquote(uri)) if pattern else None
    return match[1] if match else None


def drop_rejected(df: DataFrame) -> DataFrame:
    return (
        df.filter(~F.col(REJECTED_COLUMN)).drop(REJECTED_COLUMN)
        if REJECTED_COLUMN in df.columns
        else df
    )
