"""From raw documents to packed training sequences: filter, deduplicate and pack.

Each stage takes a session, the previous stage's output and the input table directory. Both filters
train a model on the labelled documents in that directory and apply it to their input rows.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ratewright.llm import quality, queries, simhash, toxicity
from ratewright.llm.corpus import read
from ratewright.session import build_session, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or junk, including null and empty texts."""
    return quality.drop_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Identical rows are deduplicated too."""
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a training sequence."""
    return queries.pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared folder.

    The filters evaluate each row independently, including duplicates and rows with a null id, and
    preserve all columns. Texts are never truncated, and empty input produces empty output.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
