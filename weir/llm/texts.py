"""Shared steps of the text operators: their input columns and Arrow plumbing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.sources.tables import table_path

#: Python-side operators look at about this many bytes of text at a time.
GROUP_BYTES = 8 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the tables ``documents`` and ``labels`` of a folder."""
    return spark.read.parquet(table_path(folder, name))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the whole text of ``docs``; a null text counts as empty."""
    return docs.select(
        docs[id_col].alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text")
    )


def map_texts(docs: DataFrame, columns: str, work: Callable[[], Callable[[pa.Array], list]],
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the columns that ``work`` makes of its text.

    ``work()`` runs once per task and returns a function from an Arrow array of
    texts to a list of column values (arrays or lists) in the order of
    ``columns``, a DDL string. Long batches are handed over in slices of about
    GROUP_BYTES, so memory follows the longest text, not the batch.
    """
    rows = id_and_text(docs, id_col, text_col)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {columns}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = work()
        for batch in batches:
            for part in slices(batch):
                made = fn(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(c if isinstance(c, pa.Array) else pa.array(c) for c in made)],
                    names=[f"c{i}" for i in range(len(made) + 1)],
                )

    named = _named(run, schema)
    return rows.mapInArrow(named, schema)


def _named(run, schema: str):
    """Give the batches of ``run`` the column names and types of a DDL schema."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def named(batches):
        for batch in run(batches):
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) for c, f in zip(batch.columns, target)], schema=target
            )

    return named


def slices(batch: pa.RecordBatch, column: int = 1) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about GROUP_BYTES of the given text column."""
    start = size = 0
    lengths = pa.compute.binary_length(batch.column(column)).to_pylist()
    for i, n in enumerate(lengths):
        size += n or 0
        if size >= GROUP_BYTES:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < len(lengths):
        yield batch.slice(start)
