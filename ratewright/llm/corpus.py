"""Read corpus tables and draw bounded samples of labelled documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    crc32,
    greatest,
    lit,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from ratewright.llm.batches import select_id_and_text
from ratewright.session import stored
from ratewright.sources.tables import table_path

_SHINGLE_WORDS = 5


def read(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, table_name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third evaluation holdout. False for null IDs."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 3
    return bucket.eqNullSafe(1)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Materialize up to ``max_rows`` documents with columns ``doc_id``, ``text`` and ``label``.

    Rows are sampled by ID hash, so the result does not depend on partitioning. Null IDs and labels
    other than 0 or 1 are skipped. Duplicate IDs get the mean label and the first text in sort
    order. Near-duplicates are removed so that models do not overfit to heavily repeated text.
    Only the sampled texts are shuffled.
    """
    valid_labels_df = labels.filter(
        col("doc_id").isNotNull() & col(label_col).cast("double").isin(0, 1)
    )
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(
        avg(col(label_col).cast("double")).alias("label")
    )
    sampled_labels_df = mean_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    joined_df = select_id_and_text(docs).join(broadcast(sampled_labels_df), "doc_id")
    sample_df = joined_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return stored(_deduplicate_sample(sample_df), "sample")


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Deduplicate within each label by minimum shingle hash, then by maximum shingle hash."""
    words = col("words")
    starts = sequence(lit(1), greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, _SHINGLE_WORDS))
    )
    hashed_df = sample_df.withColumn("words", split("text", " ")).withColumn(
        "hashes", hashes
    )
    dedup_keys = {"lowest": array_min("hashes"), "highest": array_max("hashes")}
    deduped_df = hashed_df.withColumns(dedup_keys).drop("words", "hashes")
    for key in dedup_keys:
        row_number = F.row_number().over(
            Window.partitionBy("label", key).orderBy("doc_id")
        )
        deduped_df = deduped_df.withColumn("copy", row_number).filter("copy = 1")
    return deduped_df.select(sample_df.columns)
