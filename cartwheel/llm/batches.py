"""Running Python over Arrow batches in pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwheel.llm.corpus import sanitized_text

# Working arrays take some tens of bytes per character, so this much text at a time keeps a worker small.
TEXT_CHUNK_BYTES = 2**20


def text_slices(texts: pa.Array, piece_bytes: int = TEXT_CHUNK_BYTES) -> list[slice]:
    """Runs of whole texts of about ``piece_bytes``. A longer text is never cut; it makes its run longer."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    pieces = (np.cumsum(sizes) - sizes) // piece_bytes
    cuts = [*np.flatnonzero(np.diff(pieces, prepend=-1)).tolist(), len(texts)]
    return [slice(first, last) for first, last in pairwise(cuts)]


def apply_text_udf(
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    piece_bytes: int = TEXT_CHUNK_BYTES,
) -> Column:
    """A struct per document. ``compute`` gets an array of texts and returns a column for each field of the schema."""
    struct = StructType.fromDDL(schema)
    layout = to_arrow_schema(struct)

    def analyse(texts: pa.Array) -> pa.Array:
        results = (
            list(compute(texts[piece])) for piece in text_slices(texts, piece_bytes)
        )
        structs = [
            pa.record_batch(columns, schema=layout).to_struct_array()
            for columns in results
        ]
        return pa.chunked_array(structs, pa.struct(layout)).combine_chunks()

    return arrow_udf(analyse, struct)(sanitized_text())


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    piece_bytes: int = TEXT_CHUNK_BYTES,
) -> DataFrame:
    """The documents with the fields of ``over_texts`` as columns. Nothing is shuffled, so this suits streams too."""
    result = apply_text_udf(compute, schema, piece_bytes)
    return docs.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def flat_map_rows(
    frame: DataFrame,
    expand: Callable[..., Iterable[tuple]],
    schema: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """The tuples that ``expand`` makes of each row's values, for rows that are units of work, such as files."""
    struct = StructType.fromDDL(schema)
    layout = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        results = (
            result
            for row in rows
            for result in expand(*(value.as_py() for value in row))
        )
        for some in batched(results, batch_rows):
            yield pa.record_batch(
                [list(column) for column in zip(*some)], schema=layout
            )

    return frame.mapInArrow(run, struct)


def binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two bounds as a binary column, without copying them."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    column = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )
    return column.cast(pa.binary())


def concat_binary_values(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The numbers in a column that ``binary_slices`` made, end to end."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the ranges, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)
