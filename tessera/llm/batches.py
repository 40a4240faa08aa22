"""Run a Python function over a text column, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Texts are handed to a function in slices of at most so many bytes (one longer text stands alone).
SLICE_BYTES = 8 << 20


def slices(sizes: Sequence[int]) -> Iterator[tuple[int, int]]:
    start = total = 0
    for i, n in enumerate(sizes):
        if i > start and total + n > SLICE_BYTES:
            yield start, i
            start, total = i, 0
        total += n
    yield start, len(sizes)


def map_text(
    df: DataFrame, text: str, keep: dict[str, str], make: Callable[[], Callable], schema: str
) -> DataFrame:
    """One row per row of ``df``: the columns ``keep`` and what a function makes of the text.

    ``keep`` maps names of the result to columns of ``df``; no other column is read.  ``make``
    runs once per task and returns the function, which takes a list of texts as UTF-8 bytes
    (None for null) and returns one list or array for each column of ``schema``.
    """
    kept = df.select(*[F.col(c).alias(name) for name, c in keep.items()], F.col(text).cast("binary").alias("_text"))
    fields = ", ".join(f"`{name}` {kept.schema[name].dataType.simpleString()}" for name in keep)
    n_keep = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = make()
        for batch in batches:
            texts = batch.column(n_keep)
            sizes = pa.compute.binary_length(texts).fill_null(0).to_pylist()
            for start, end in slices(sizes) if sizes else ():
                made = fn(texts.slice(start, end - start).to_pylist())
                part = batch.slice(start, end - start)
                arrays = [part.column(i) for i in range(n_keep)]
                yield pa.RecordBatch.from_arrays(
                    arrays + [pa.array(values, type=kind) for values, kind in zip(made, kinds, strict=True)], names
                )

    out = f"{fields}, {schema}"
    made_schema = StructType.fromDDL(schema)
    kinds = [_arrow_type(f.dataType.simpleString()) for f in made_schema]
    names = list(keep) + made_schema.names
    return kept.mapInArrow(run, out)


def _arrow_type(name: str) -> pa.DataType:
    return {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
        "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()),
        "array<int>": pa.list_(pa.int32()), "array<float>": pa.list_(pa.float32()),
    }[name]
