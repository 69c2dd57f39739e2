"""Running a plain function over whole texts, batch by batch.

Texts travel as UTF-8 bytes, because ``bytes.split`` and ``bytes.lower`` follow
the ASCII rules that the corpus statistics are defined by: words are the runs
between the characters space, tab, line feed, vertical tab, form feed and
carriage return, and only A-Z have a lower case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

SLICE_ROWS = 512

#: Whole texts travel between Spark and Python, so batches are limited by size; the usual limit costs each task hundreds of MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

#: Key under which a function that makes any number of rows from one value returns their places in its input.
FROM = "__from"


def limit_batches(spark: SparkSession) -> None:
    """Set the size of Arrow batches to ``BATCH_BYTES``, unless the session limits it itself."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_values(
    df: DataFrame,
    keep: list[str],
    value: str | Column,
    schema: str | StructType,
    function: Callable[[list[bytes | None]], dict[str, list]],
) -> DataFrame:
    """Columns ``keep`` beside new columns computed from one text or binary value.

    ``function`` gets up to ``SLICE_ROWS`` values as bytes (None for null) and
    returns one list per new column.  ``schema`` describes the new columns.  For
    other than one result row per value, the function also returns, under
    ``FROM``, the place of each result row's value.

    Unless the session limits the size of Arrow batches itself, it is set to
    ``BATCH_BYTES``.
    """
    value_type = BinaryType().simpleString()
    limit_batches(df.sparkSession)
    source = df.select(*keep, (F.col(value) if isinstance(value, str) else value).cast(value_type).alias("__value"))
    added = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    result = StructType([source.schema[c] for c in keep] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(result)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                columns = function(part.column(len(keep)).to_pylist())
                if FROM in columns:
                    part = part.take(pa.array(columns[FROM], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
                    + [pa.array(columns[f.name], type=f.type) for f in list(arrow)[len(keep):]],
                    schema=arrow,
                )

    return source.mapInArrow(run, result)
