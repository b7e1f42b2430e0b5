"""Replay archived deliveries as their original files or batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    explode,
    isnotnull,
    unix_micros,
    when,
    xxhash64,
)

from ratewright.functions.numeric import as_column, integer_divide
from ratewright.sources.csv_files import with_layout
from ratewright.sources.tables import read_table

LINES_PER_FILE = 250_000

_ARRIVAL_COLUMNS = {"policy_feed": "delivered_on", "claim_feed": "received_at"}


def write_csv_files(
    lines: DataFrame,
    output_dir: str,
    columns: Sequence[str],
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Write rows of ``file_id``, ``line_no`` and ``line_text`` as CSV files in a new directory.

    Large files are split into chunks, each starting with the file's header, so that no single
    task sorts and writes a whole delivery. A header that does not match ``columns`` would be
    rejected once per chunk, so later chunks start with an empty line instead.
    """
    chunk_id = integer_divide(col("line_no"), lines_per_file).alias("piece")
    chunks = lines.select("file_id", chunk_id, "line_no", "line_text")
    files = chunks.groupBy("file_id").agg(
        F.min("line_no").alias("line_no"), collect_set("piece").alias("pieces")
    )
    is_header_candidate = col("line_no") <= files.agg(F.max("line_no")).scalar()
    headers = chunks.filter(is_header_candidate).join(files, ["file_id", "line_no"])
    later_chunk_id = explode(array_remove("pieces", col("piece")))
    layouts = with_layout(headers.withColumnRenamed("line_text", "line"), columns)
    header = when(isnotnull("layout"), col("line")).otherwise("").alias("line_text")
    repeated_headers = layouts.select(
        "file_id", later_chunk_id.alias("piece"), "line_no", header
    )
    (
        chunks.unionByName(repeated_headers)
        .repartition("file_id", "piece")
        .sortWithinPartitions("file_id", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("file_id", "piece")
        .text(output_dir)
    )


def split_by_arrival(
    df: DataFrame, arrival_col: Column | str, batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``batches`` equal-width ranges of a non-null date, timestamp or number."""
    arrival_col = as_column(arrival_col)
    if df.select(arrival_col).dtypes[0][1] in ("date", "timestamp"):
        arrival_col = unix_micros(arrival_col.cast("timestamp"))
    first, last = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if first is None:
        return [df] * batches
    starts = [first + (last - first + 1) * n // batches for n in range(batches)]
    ends = [start - 1 for start in starts[1:]] + [last]
    return [
        df.filter(arrival_col.between(start, end)) for start, end in zip(starts, ends)
    ]


def read_delivery_batches(
    spark: SparkSession, folder: str, table: str, batches: int = 2
) -> list[DataFrame]:
    """Read an input table as batches split by arrival time, or by row hash if it has none."""
    df = read_table(spark, folder, table)
    return split_by_arrival(df, _ARRIVAL_COLUMNS.get(table) or xxhash64("*"), batches)
