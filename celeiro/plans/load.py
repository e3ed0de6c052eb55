"""The load pipeline shared by all fact tables: clean, validate, resolve keys, write."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from celeiro.lakehouse.incremental import append_idempotent
from celeiro.lakehouse.star import StarSchema, StoredStar
from celeiro.lakehouse.store import Lakehouse
from celeiro.lakehouse.tables import Table
from celeiro.operators.frames import materialise
from celeiro.operators.joins import lookup_join
from celeiro.plans.dimensions import load_directory, seed_crops
from celeiro.plans.matching import (
    ROW_DISCRIMINATOR_COLUMNS,
    match_crop_labels,
    with_tracked_crop,
)
from celeiro.quality.quarantine import quarantine
from celeiro.quality.rules import DataContract
from celeiro.sources.feeds import Feed, Landing

# Dimension attributes and load metadata that are available to readers but are not part of the fact data itself.
_AUXILIARY_COLUMNS = (
    "nome_municipio",
    "uf_municipio",
    "setor",
    "consultado_em",
    "linha",
    "ano_mes",
)


@dataclass(frozen=True)
class FactLoad:
    """The lazy transformation from one raw feed to one fact table. Create an instance to add a source."""

    source: str
    feed: Feed
    contract: DataContract
    table: Table
    # Parses and renames columns, preserving any others. Its output is validated against the contract.
    clean: Callable[[DataFrame], DataFrame]
    # Transforms valid rows to the grain of the fact table, with natural keys (names and codes).
    resolve: Callable[[DataFrame, StarSchema], DataFrame] = lambda df, star: df
    # The raw crop label column. If set, rows for untracked crops are dropped before ``resolve``.
    crop_label: str | None = None
    # The raw municipality code column. Set it only if all source rows of a fact row share the same code.
    place_code: str | None = None
    # The values of the raw ``feed`` column to load, when several fact tables share a raw table.
    feed_names: tuple[str, ...] = ()
    # Deduplicates cleaned rows so that the same record is not rejected twice.
    drop_copies: Callable[[DataFrame], DataFrame] = lambda df: df
    # Inserts new dimension members from the valid rows before the fact table is written.
    extend_dimension: Callable[[Lakehouse, DataFrame], object] | None = None

    def own_rows(self, raw: DataFrame) -> DataFrame:
        return (
            raw.filter(F.col("feed").isin(*self.feed_names)) if self.feed_names else raw
        )

    def good_rows(self, raw: DataFrame) -> DataFrame:
        return self.contract.good_rows(self.clean(self.own_rows(raw)))

    def bad_rows(self, raw: DataFrame) -> DataFrame:
        """Return the cleaned rows that violate the contract, including those for untracked crops."""
        return self.drop_copies(self.contract.bad_rows(self.clean(self.own_rows(raw))))

    def fact_rows(
        self, raw: DataFrame, star: StarSchema, crop_lookup: DataFrame | None = None
    ) -> DataFrame:
        """Build the fact rows. Pass ``match_crop_labels`` of ``raw`` as ``crop_lookup`` to avoid rescanning labels."""
        valid_df = self.good_rows(raw)
        if self.crop_label:
            crop_lookup = (
                match_crop_labels(
                    self.own_rows(raw), self.crop_label, star.tracked_crops
                )
                if crop_lookup is None
                else crop_lookup
            )
            valid_df = self.with_crop(valid_df, crop_lookup)
        return self.resolve(valid_df, star)

    def with_crop(
        self, df: DataFrame, crop_lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        labelled_df = df.withColumn("_label", F.col(self.crop_label)).drop("cultura")
        return lookup_join(
            labelled_df, crop_lookup, ["_label"], how, ROW_DISCRIMINATOR_COLUMNS
        ).drop("_label")


@dataclass(frozen=True)
class SourceBatch:
    """A batch of raw rows with its row count, validation result and crop lookup, all computed in one pass."""

    load: FactLoad
    raw: DataFrame
    n_rows: int
    has_bad_rows: bool
    crops: DataFrame | None

    @classmethod
    def inspect(cls, star: StarSchema, load: FactLoad, raw: DataFrame) -> SourceBatch:
        feed_df = load.own_rows(raw)
        count_exprs = F.count("*").alias("n_rows"), F.count_if(
            load.contract.is_broken()
        ).alias("n_bad")
        if not load.crop_label:
            n_rows, n_bad = (
                load.contract.coerce(load.clean(feed_df)).agg(*count_exprs).first()
            )
            return cls(load, raw, n_rows, n_bad > 0, None)
        label_counts = (
            load.contract.coerce(load.clean(feed_df))
            .groupBy(F.col(load.crop_label).alias("_label"))
            .agg(*count_exprs)
        )
        observation = Observation()
        sum_exprs = (
            F.zeroifnull(F.sum(name)).alias(name) for name in ("n_rows", "n_bad")
        )
        matched_df = with_tracked_crop(
            label_counts, "_label", star.tracked_crops
        ).observe(observation, *sum_exprs)
        crop_lookup = (
            materialise(matched_df, "labels").select("_label", "cultura").dropna()
        )
        return cls(
            load,
            raw,
            observation.get["n_rows"],
            observation.get["n_bad"] > 0,
            crop_lookup,
        )

    def set_aside(self, lake: Lakehouse, batch_id: str) -> int:
        """Quarantine rows that violate the contract and return their count. Full rows are read only if any failed."""
        if not self.has_bad_rows:
            return 0
        invalid_df = self.load.bad_rows(self.raw.withColumn("raw_row", F.struct("*")))
        quarantine_df = invalid_df.select(
            self.load.contract.violations().alias("violations"),
            F.to_json("raw_row").alias("raw_row"),
        )
        return quarantine(lake, self.load.table, batch_id, quarantine_df)

    def keyed_rows(self, star: StoredStar) -> DataFrame:
        """Return the valid rows with surrogate keys, ready to be written to the fact table."""
        if self.load.extend_dimension:
            self.load.extend_dimension(star.lake, self.load.good_rows(self.raw))
        fact_df = star.with_ids(
            self.load.fact_rows(self.raw, star, self.crops), self.load.table
        )
        return fact_df.withColumn("fonte", F.lit(self.load.source))

    def store(self, star: StoredStar) -> int:
        return star.lake.replace(self.load.table, self.keyed_rows(star))


def new_run_id() -> str:
    """Generate a run id that sorts by timestamp and is unique even within the same second."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def prepare_dimensions(
    star: StoredStar, landing_zone: Landing, loads: Iterable[FactLoad]
) -> list[str]:
    """Refresh the shared dimensions that the loads need for key lookups and return any warnings."""
    fact_columns = {column for load in loads for column in load.table.columns}
    if "id_cultura" in fact_columns:
        seed_crops(star)
    return (
        load_directory(star.lake, landing_zone)
        if "id_municipio" in fact_columns
        else []
    )


def load_batch(star: StoredStar, load: FactLoad, raw: DataFrame) -> int:
    """Validate and write one batch of raw rows and return the number of fact rows written."""
    batch = SourceBatch.inspect(star, load, load.feed.conform(raw))
    batch.set_aside(star.lake, new_run_id())
    return batch.store(star)


def append_batch(
    star: StoredStar, load: FactLoad, raw: DataFrame, batch_id: str
) -> int:
    """Validate one batch and append it to a fact table with no key, unless ``batch_id`` was already appended."""
    batch = SourceBatch.inspect(star, load, load.feed.conform(raw))
    batch.set_aside(star.lake, batch_id)
    return append_idempotent(star.lake, load.table, batch.keyed_rows(star), batch_id)


def run_load(
    spark: SparkSession, landing: str, load: FactLoad, root: str | None = None
) -> DataFrame:
    """Load one fact table and its dimensions into ``root`` (scratch storage by default) and return the fact table."""
    star = StoredStar(Lakehouse(spark, root))
    landing_zone = Landing(spark, landing)
    raw = landing_zone.read(load.feed)
    prepare_dimensions(star, landing_zone, [load])
    load_batch(star, load, raw)
    return star.fact(load.table).drop(*_AUXILIARY_COLUMNS)
