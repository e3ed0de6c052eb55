"""Evaluate a model against its baseline on labelled rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Spark adds partial sums in a non-deterministic order. Rounding off the floating-point noise makes runs reproducible.
ROUNDING_DECIMALS = 9


@dataclass(frozen=True)
class Backtest:
    """A model's held-out predictions and error metric.

    ``rows`` contains the ``keys``, ``prediction`` and ``baseline`` columns. ``error`` is null for unlabelled rows.
    """

    model: str
    rows: DataFrame
    keys: tuple[str, ...]
    error: Callable[[Column], Column]

    def scores(self) -> DataFrame:
        """Return one row with the mean error of the model and of the baseline."""
        model_error = self.error(F.col("prediction"))
        baseline_error = self.error(F.col("baseline"))
        return self.rows.agg(
            F.lit(self.model).alias("model"),
            F.count(model_error).alias("n_scored"),
            F.avg(model_error).alias("score"),
            F.avg(baseline_error).alias("baseline_score"),
        )

    def reported_as(self, output_col: str) -> DataFrame:
        """Log both scores and return the keys with the prediction aliased to ``output_col``."""
        log.info(
            "%s: over %d held-out rows the error is %s, the baseline's %s",
            *self.scores().first(),
        )
        return self.rows.select(*self.keys, F.col("prediction").alias(output_col))
