"""Per-document token counts from flat, unindexed token files.

Each file contains only token ids, with a separator id after each document. Blocks are scanned for
separators independently. A prefix scan over one summary row per block then gives each block the
number of preceding documents and the start offset of the document that continues into it.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from ratewright.llm.batches import arrow_schema
from ratewright.session import stored

BLOCK_TOKENS = 4 * 1024 * 1024

_SEPARATOR_SCHEMA = (
    "file string, block_start long, file_tokens long, separators array<long>"
)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow filesystem and a path within it."""
    scheme, delimiter, rest = path.partition(":/")
    if not delimiter or scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/") if delimiter else path
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:/{quote(rest, safe='/:@')}"
    )


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the token files in ``directory`` as ``file`` and ``n_bytes``, without reading them."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
    )
    return listing.select(col("path").alias("file"), col("length").alias("n_bytes"))


def count_tokens(
    files: DataFrame,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in ``files``, which has the schema of ``list_token_files``.

    The columns are ``file``, ``doc_index`` (zero-based), ``start`` (token offset in the file),
    ``n_tokens`` (excluding the separator) and ``terminated``. Tokens after a file's last separator
    form an unterminated document. Consecutive separators produce an empty document, and a document
    may span any number of blocks.

    Duplicate file entries are read once. Empty files and rows with a null name or size produce no
    documents. Trailing bytes of an incomplete id are ignored, as are other columns. Tasks read byte
    ranges with PyArrow, so the files must be on a shared mount, HDFS or an object store.
    """
    dtype = np.dtype(id_type)
    blocks = _split_into_blocks(files, dtype.itemsize, block_tokens)
    scanned = stored(
        _find_separators(blocks, separator, dtype, block_tokens), "separators"
    )
    return _extract_document_spans(
        scanned.join(_preceding_separator_stats(scanned), ["file", "block_start"]),
        block_tokens,
    )


def _split_into_blocks(files: DataFrame, id_bytes: int, block_tokens: int) -> DataFrame:
    by_file = files.filter(col("file").isNotNull()).groupBy("file")
    file_sizes = by_file.agg(expr(f"max(n_bytes) div {id_bytes}").alias("file_tokens"))
    starts = sequence(lit(0).cast("long"), col("file_tokens") - 1, lit(block_tokens))
    blocks = file_sizes.filter("file_tokens > 0").withColumn(
        "block_start", explode(starts)
    )
    # Set the partition count explicitly, or Spark would coalesce these tiny rows into one task.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(num_partitions, "file", "block_start")


def _find_separators(
    blocks: DataFrame, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Add the positions of each block's separators, as token offsets from the start of the file."""
    schema = arrow_schema(_SEPARATOR_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                start = block["block_start"]
                size = min(block_tokens, block["file_tokens"] - start)
                filesystem, path = resolve_filesystem(block["file"])
                with filesystem.open_input_file(path) as source:
                    content = source.read_at(
                        size * dtype.itemsize, start * dtype.itemsize
                    )
                positions = (
                    np.flatnonzero(np.frombuffer(content, dtype, size) == separator)
                    + start
                )
                yield pa.RecordBatch.from_pylist(
                    [{**block, "separators": positions}], schema
                )

    return blocks.mapInArrow(scan_partition, _SEPARATOR_SCHEMA)


def _preceding_separator_stats(blocks: DataFrame) -> DataFrame:
    """Return the number of separators before each block and the position of the last one."""
    summaries = blocks.select(
        "file",
        "block_start",
        F.size("separators").alias("found"),
        array_max("separators").alias("last"),
    )
    file_window = Window.partitionBy("file").orderBy("block_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return summaries.select(
        "file",
        "block_start",
        coalesce(F.sum("found").over(preceding_window), lit(0)).alias("found_before"),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias("last_before"),
    )


def _extract_document_spans(blocks: DataFrame, block_tokens: int) -> DataFrame:
    """Return the spans of documents ending in each block. An unterminated document ends at EOF."""
    file_end = col("file_tokens")
    bounds = col("bounds")
    separators = array_prepend("separators", col("last_before"))
    is_last_block = col("block_start") + block_tokens >= file_end
    has_unterminated = is_last_block & (element_at(separators, -1) < file_end - 1)
    with_bounds = blocks.withColumn(
        "bounds",
        when(has_unterminated, array_append(separators, file_end)).otherwise(
            separators
        ),
    )
    spans = transform(
        F.slice(bounds, 2, F.size(bounds)),
        lambda end, index: struct((bounds[index] + 1).alias("start"), end.alias("end")),
    )
    return with_bounds.select("*", posexplode(spans).alias("index", "span")).select(
        "file",
        (col("found_before") + col("index")).alias("doc_index"),
        col("span.start").alias("start"),
        (col("span.end") - col("span.start")).alias("n_tokens"),
        (col("span.end") < file_end).alias("terminated"),
    )
