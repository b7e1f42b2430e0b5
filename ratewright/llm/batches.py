"""Apply Python functions to text in size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input text; this limit keeps them in CPU cache.
SLICE_BYTES = 512 * 1024
SLICE_ROWS = 2048

SliceFunction = Callable[[pa.RecordBatch], Mapping[str, object]]


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, for safe use in Python."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices within ``SLICE_BYTES`` and ``SLICE_ROWS``; an oversized text gets its own."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start, byte_offset = 0, 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(end_offsets, byte_offset + SLICE_BYTES, side="right")
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start, byte_offset = stop, end_offsets[stop - 1]


def map_slices(
    df: DataFrame,
    make_slice_fn: Callable[[], SliceFunction],
    output_ddl: str,
    sized_by: str = "text",
) -> DataFrame:
    """Map each slice of ``df`` to rows with the schema ``output_ddl``.

    Slices are bounded by the byte length of the ``sized_by`` column, which must be non-null.
    ``make_slice_fn`` is called once per task and returns the function applied to each slice.
    """
    schema = arrow_schema(output_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slice_fn = make_slice_fn()
        for batch in batches:
            for row_slice in iter_slices(batch[sized_by]):
                yield pa.RecordBatch.from_pydict(slice_fn(batch[row_slice]), schema)

    return df.mapInArrow(process_partition, output_ddl)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column as a scalar Arrow UDF, treating nulls as empty strings."""

    @arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return apply_in_slices(sanitize_text(text))


class TokenizedTexts:
    """Texts split on ASCII whitespace into dictionary-encoded tokens, in their original order.

    Token ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``; text ``j`` has
    ``counts[j]`` tokens.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_non_empty = pc.not_equal(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.rows = pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
        self.counts = np.bincount(self.rows, minlength=len(texts))

    def total(self, vocab_weights: pa.Array) -> np.ndarray:
        """Sum the token weights for each text, given one integer weight per vocabulary entry."""
        token_weights = vocab_weights.to_numpy()[self.codes]
        return np.bincount(self.rows, token_weights, len(self.counts)).astype(np.int64)
