"""Columns that numpy code works out from each batch of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starlens.llm import arrays

BATCH = 500


def with_result(
    docs: DataFrame, compute: Callable[[pa.RecordBatch], list], fields: str, keep_text: bool = True
) -> DataFrame:
    """``docs`` with the column ``_result``: a struct of ``fields``, which ``compute`` makes from some rows at a time.

    No column is lost, whatever its name; only ``text`` goes if ``keep_text``
    is false.  Nothing is shuffled.
    """
    kept = [f for f in docs.schema.fields if f.name != "text" or keep_text]
    result = T.StructType.fromDDL(fields)
    schema = T.StructType([*kept, T.StructField("_result", result)])
    at = [i for i, f in enumerate(docs.schema.fields) if f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, whole.num_rows, BATCH):
                batch = whole.slice(a, BATCH)
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in compute(batch)]
                own = pa.StructArray.from_arrays(columns, result.names)
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in at), own], schema.names)
        arrays.release_memory()

    return docs.mapInArrow(run, schema)
