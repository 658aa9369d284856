"""Per-document work in Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_texts(docs: DataFrame, text: str, keep: list[str], function: Callable[[bytes], tuple], schema: str) -> DataFrame:
    """Return the ``keep`` columns and ``function``'s values for each document's UTF-8 bytes.

    A null text is passed as empty bytes. ``schema`` names and types the values.
    """
    source = docs.select(*keep, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("_text"))
    kept = source.select(*keep).schema
    out = kept.simpleString()[len("struct<"):-1]
    result = f"{out},{schema}" if keep else schema
    names = [field.split(":")[0].split(" ")[0] for field in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, texts = batch.columns
            values = [function(value.as_py()) for value in texts]
            made = [pa.array([v[i] for v in values]) if values else pa.nulls(0) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, *made], names=[*keep, *names])

    return source.mapInArrow(run, result)
