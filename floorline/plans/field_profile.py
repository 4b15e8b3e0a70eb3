"""Which fields the delivered JSON documents hold, and of which types."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.functions.documents import typed_values


def json_field_profile(documents: dict[str, DataFrame]) -> DataFrame:
    """One row per source, path and type that occur: how many values there are, and how many documents hold one.

    ``documents`` maps each source's name to a table of one text column, one document a row.
    Paths and types are those of ``typed_values``; an unreadable document has type 'invalid'.
    Each task counts its own documents, and only the counts are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, holders = Counter(), Counter()
            for source, text in zip(*(column.to_pylist() for column in batch.columns)):
                found = Counter((source, *value) for value in typed_values(text))
                values.update(found)
                holders.update(found.keys())
            rows = [(*key, n, holders[key]) for key, n in values.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([*((name, pa.string()) for name in ("source", "path", "type")), ("n_values", pa.int64()), ("n_documents", pa.int64())])
    every = reduce(DataFrame.union, (table.select(F.lit(source), *table.columns) for source, table in documents.items()))
    counts = every.toDF("source", "text").mapInArrow(count, "source string, path string, type string, n_values bigint, n_documents bigint")
    return counts.groupBy("source", "path", "type").agg(F.sum("n_values").alias("n_values"), F.sum("n_documents").alias("n_documents"))
