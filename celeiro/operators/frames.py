"""Helpers for building, combining, sizing and materialising DataFrames."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from celeiro.session import new_scratch_path

# Sorting this many narrow fact rows takes a few hundred megabytes.
ROWS_PER_TASK = 2_000_000
# Shuffles with up to this many partitions stream rows to disk; larger ones buffer each task's output in memory.
STREAMED_TASKS = 200
# The smallest task worth scheduling on an idle core, as a fraction of ROWS_PER_TASK.
_MIN_TASK_FRACTION = 1 / 64


def small_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a DataFrame from Python rows as a local relation, so Catalyst knows its size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_optimizer_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Prevent Catalyst from inlining these columns' expressions into downstream filters.

    A parser would otherwise run once per filter and again for the result. Filters on other columns are still
    pushed down to the scan.
    """
    if not columns:
        return rows
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(F.struct(*columns))),
    )


def transform_columns(
    rows: DataFrame, columns: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply one large expression to many columns of the same type.

    Repeating the expression per column would generate a method too large for the JVM to JIT-compile.
    """
    packed = rows.withColumn(
        "_changed", F.transform(F.array(*columns), lambda value: func(value))
    )
    return packed.withColumns(
        {name: F.get("_changed", index) for index, name in enumerate(columns)}
    ).drop("_changed")


def materialise(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write the rows to shared scratch storage with the given Parquet ``options``, and read them back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = str(new_scratch_path(spark, label))
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that keeps the cores busy and limits each task to roughly ``ROWS_PER_TASK`` rows.

    Spark sizes tasks by compressed bytes, which is a poor proxy for exploded or highly repetitive rows.
    """
    full_tasks = max(n_rows, 1) / ROWS_PER_TASK
    return math.ceil(
        max(
            full_tasks,
            min(full_tasks / _MIN_TASK_FRACTION, spark.sparkContext.defaultParallelism),
        )
    )
