"""Ad hoc SQL over the tables under a storage root."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from celeiro.errors import SPARK_ERRORS, summarise_error
from celeiro.lakehouse.store import Lakehouse

log = logging.getLogger(__name__)

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


class Catalog:
    """Registers a temporary view for each folder of Parquet data whose name is a valid SQL identifier."""

    def __init__(self, lake: Lakehouse) -> None:
        self.lake = lake
        self.tables: list[str] = []
        self.refresh()

    def refresh(self) -> None:
        """Re-register views to pick up new tables and files, skipping unreadable tables and dropping stale views."""
        spark, registered_views = self.lake.spark, []
        for folder in self.lake.root.folders():
            if _IDENTIFIER_PATTERN.fullmatch(folder.name) and folder.holds_data(
                ".parquet"
            ):
                try:
                    spark.read.parquet(str(folder)).createOrReplaceTempView(folder.name)
                    registered_views.append(folder.name)
                except SPARK_ERRORS as error:
                    log.warning(
                        "%s is not exposed: %s", folder.name, summarise_error(error)
                    )
        for stale_view in set(self.tables) - set(registered_views):
            spark.catalog.dropTempView(stale_view)
        self.tables = registered_views

    def sql(
        self, statement: str, params: Mapping[str, object] | Sequence[object] = ()
    ) -> DataFrame:
        """Run a SQL statement, binding ``params`` to its ``:name`` or ``?`` placeholders as literals, never as SQL."""
        return self.lake.spark.sql(
            statement,
            args=dict(params) if isinstance(params, Mapping) else list(params),
        )
