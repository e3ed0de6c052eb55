"""Helpers to run vectorised code in Spark tasks with bounded memory and checkpoint results to survive executor loss."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import celeiro
from celeiro.operators.frames import materialise
from celeiro.session import new_application_folder

Batches = Iterator[pa.RecordBatch]
# The columns of an output batch in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence[object]

# Bytes of text processed at a time, since vectorised code needs tens of bytes of memory per input byte.
SLICE_BYTES = 1 << 20
ROW_KEY = ["doc", "variant"]
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_app_ids: set[str] = set()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def sanitized_text() -> Column:
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def row_key(*extra_cols: Column) -> list[Column]:
    """Build the non-null ``ROW_KEY`` columns, which also distinguish differing rows with duplicate or null ids."""
    variant = F.xxhash64(F.col("doc_id").isNull(), sanitized_text(), *extra_cols)
    return [
        F.coalesce(F.col("doc_id").cast("long"), variant).alias("doc"),
        variant.alias("variant"),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def checkpoint_and_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and delete its upstream shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialise(
            df,
            label,
            **{"compression": "zstd", "parquet.compression.codec.zstd.level": "1"},
        )
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition and return its output with the schema ``ddl``."""
    _prepare_session(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield _as_batch(columns, schema)

    return df.mapInArrow(process_partition, ddl)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], ddl: str
) -> Column:
    """Apply ``func`` to slices of the ``text`` column and return a struct column with the schema ``ddl``."""
    _prepare_session(spark)
    return_type = StructType.fromDDL(ddl)
    schema = to_arrow_schema(return_type)

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _byte_ranges(texts, SLICE_BYTES):
                yield _as_batch(func(texts[row_slice]), schema).to_struct_array()

    return F.arrow_udf(process_partition, return_type)(sanitized_text())


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices of about ``size`` bytes of ``text``. An individual text is never split."""
    for batch in batches:
        for row_slice in _byte_ranges(batch["text"], size):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``keys`` so that no group spans two batches, yielding each batch with its group offsets."""
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        starts = find_run_starts(*(batch[key].to_numpy() for key in keys))
        pending_group = batch[starts[-1] :]
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
    if pending_group is not None:
        yield pending_group, np.array([0, pending_group.num_rows])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices at which any key differs from its previous value, including index 0."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def _byte_ranges(texts: pa.Array, size: int) -> Iterator[slice]:
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts((np.cumsum(lengths) - lengths) // size).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_session(spark: SparkSession) -> None:
    # Reduce Spark's default 64 MB batch size, since several copies of each batch are held outside the executor heap.
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, 4 * SLICE_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package so executors need not install it. Skip a zipped package, which was submitted with the job."""
    sc = spark.sparkContext
    package_dir = Path(celeiro.__file__).parent
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    zip_path = new_application_folder(spark) / "celeiro-workers.zip"
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(str(zip_path))
    _shipped_app_ids.add(sc.applicationId)
