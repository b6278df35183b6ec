"""Adding columns that are computed in Python from one text column, an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def append_columns(
    df: DataFrame, source: str, columns: str, compute: Callable[[pa.Array], Sequence[pa.Array]]
) -> DataFrame:
    """``df`` with new columns, declared as ``name type, ...``, that ``compute`` makes from ``source``.

    Columns of ``df`` that have one of the new names are replaced. Rows stay where they are: nothing
    is shuffled.
    """
    schema = StructType.fromDDL(columns)
    kept = df.drop(*(name for name in schema.names if name != source))
    place = kept.columns.index(source)
    names = [*kept.columns, *schema.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch.column(place))], names=names)

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *schema.fields]))
