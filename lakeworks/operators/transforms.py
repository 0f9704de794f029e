"""Apply user-defined pandas transforms to Spark DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeworks.operators.segments import SEGMENT_COL, Segments

Transform = Callable[[pd.DataFrame], pd.DataFrame]
StreamTransform = Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]]

_RESULT_BATCH_ROWS = 10_000
_IS_COPY_COL = "_is_copy"
_GROUP_START_COL = "_opens_group"

# Default pandas integers are not nullable and would be cast to float, losing precision on large IDs.
_NULLABLE_INTEGERS = {pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}


@dataclass(frozen=True)
class Lookback:
    """The preceding rows a group transform requires: the last ``rows`` rows matching ``where``.

    A seven-row moving average needs ``Lookback(6)``. A forward fill of ``x`` needs
    ``Lookback(1, col("x").isNotNull())``.
    """

    rows: int
    where: Column | None = None


def transform_records(df: DataFrame, transform: Transform, schema: str) -> DataFrame:
    """Apply ``transform`` to ungrouped batches of rows. The transform may add or drop rows.

    The job fails if a result does not have exactly the columns and types of ``schema``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _conform_to_schema(
                [transform(_to_pandas(batch))], arrow_schema
            ).to_batches()

    return df.mapInArrow(process_partition, schema)


def transform_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Transform,
    schema: str,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Apply ``transform`` to the rows of each key, sorted by ``order``.

    With a ``lookback``, the transform must return one row per input row, in order. Hot keys are
    split into segments, each prefixed with its lookback rows, so groups of any size are supported.

    Without one, the transform receives each group as a single pandas DataFrame and may return any
    number of rows. For groups that may not fit in memory, see :func:`transform_group_streams`.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    input_df = df
    columns = df.columns
    has_lookback = lookback is not None
    if has_lookback:
        input_df = Segments(df, keys, order).with_lead_in(
            lookback.rows, _IS_COPY_COL, lookback.where
        )
        keys = [*keys, SEGMENT_COL]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_on_group_boundaries(batches):
            pdf = _to_pandas(table.select(columns))
            bounds = [
                *np.flatnonzero(table[_GROUP_START_COL].to_numpy()),
                table.num_rows,
            ]
            results = []
            for start, end in pairwise(bounds):
                results.append(transform(pdf.iloc[start:end].reset_index(drop=True)))
                if has_lookback and len(results[-1]) != end - start:
                    raise ValueError(
                        "a transform with a lookback must return one row per row"
                    )
            result = _conform_to_schema(results, arrow_schema)
            output = (
                result.filter(pc.invert(table[_IS_COPY_COL]))
                if has_lookback
                else result
            )
            yield from output.to_batches()

    return _partition_and_sort_groups(input_df, keys, order).mapInArrow(
        process_partition, schema
    )


def transform_group_streams(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: StreamTransform,
    schema: str,
) -> DataFrame:
    """Call ``transform`` once per key, with an iterator over batches of its rows in ``order``.

    The transform yields pandas DataFrames and may keep state across batches, such as a running
    total. Spark's sort spills to disk, so memory use does not grow with group size. Each group
    still runs in a single task; if a :class:`Lookback` is sufficient, use :func:`transform_groups`
    to distribute hot keys across tasks.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = df.columns

    def iter_group_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pd.DataFrame]]:
        group_id = 0
        for batch in batches:
            pdf = _to_pandas(batch.select(columns))
            is_start = batch[_GROUP_START_COL].to_numpy(zero_copy_only=False)
            for start, end in pairwise(
                np.union1d(np.flatnonzero(is_start), [0, len(is_start)])
            ):
                group_id += is_start[start]
                yield group_id, pdf.iloc[start:end].reset_index(drop=True)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffer_size = [], 0
        for _, group_chunks in groupby(
            iter_group_chunks(batches), lambda chunk: chunk[0]
        ):
            for result in transform(pdf for _, pdf in group_chunks):
                results.append(result)
                buffer_size += len(result) + 1
                if buffer_size >= _RESULT_BATCH_ROWS:
                    yield from _conform_to_schema(results, arrow_schema).to_batches()
                    results, buffer_size = [], 0
        yield from _conform_to_schema(results, arrow_schema).to_batches()

    return _partition_and_sort_groups(df, keys, order).mapInArrow(
        process_partition, schema
    )


def _partition_and_sort_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Partition by ``keys``, sort each group and flag its first row.

    This allows many groups per batch, which is much cheaper than applyInPandas for small groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(_GROUP_START_COL, row_number == 1).sortWithinPartitions(
        *keys, *order
    )


def _rebatch_on_group_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.Table]:
    """Rebatch rows into tables that contain only complete groups."""
    buffer = []
    for batch in batches:
        group_starts = np.flatnonzero(
            batch[_GROUP_START_COL].to_numpy(zero_copy_only=False)
        )
        if len(group_starts) and (buffer or group_starts[-1]):
            yield pa.Table.from_batches([*buffer, batch[: group_starts[-1]]])
            buffer = [batch[group_starts[-1] :]]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_pandas(data: pa.Table | pa.RecordBatch) -> pd.DataFrame:
    return data.to_pandas(types_mapper=_NULLABLE_INTEGERS.get)


def _conform_to_schema(results: list[pd.DataFrame], schema: pa.Schema) -> pa.Table:
    for columns in {tuple(result.columns) for result in results}:
        if sorted(columns) != sorted(schema.names):
            raise ValueError(
                f"the columns {list(columns)} do not fit the schema {schema.names}"
            )
    non_empty = [result for result in results if len(result)]
    if not non_empty:
        return schema.empty_table()
    pdf = pd.concat(non_empty, ignore_index=True)
    return pa.Table.from_arrays(
        [_to_arrow_array(pdf[f.name], f) for f in schema], schema=schema
    )


def _to_arrow_array(values: pd.Series, field: pa.Field) -> pa.Array:
    error_message = f"the values of {field.name} do not fit the schema"
    # Arrow would interpret numeric values as offsets from the Unix epoch.
    if (
        pa.types.is_temporal(field.type)
        and values.dtype.kind in "iuf"
        and values.notna().any()
    ):
        raise ValueError(error_message)
    try:
        return pa.array(values, field.type, safe=True)
    except pa.ArrowException as error:
        raise ValueError(f"{error_message}: {error}") from error
