"""Queries that run each operator with production settings, given a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    unhex,
)

from ratewright.llm import (
    byte_bpe,
    html_text,
    licenses,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
)
from ratewright.llm.corpus import is_held_out, read
from ratewright.llm.neighbours import NeighbourIndex
from ratewright.llm.tokens import tokenizer_file_path
from ratewright.session import stored

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
TRAINING_TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 2
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
NUM_SHARDS = 24


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests to verify both steps."""
    model = byte_bpe.build_sentencepiece_model(
        byte_bpe.read_ranks(tokenizer_file_path(BYTE_RANKS_FILE))
    )
    encoded = byte_bpe.encode_documents(
        read(spark, data_dir, "documents"), model, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the documents in ``data_dir``, excluding the held-out third."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(read(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    model = train_toxicity_model(spark, data_dir)
    scored = toxicity.score_documents(read(spark, data_dir, "documents"), model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality model on the labelled documents in ``data_dir``."""
    return quality.fit_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts, quality score and filter result."""
    return quality.assess_documents(
        read(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each with an id divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    return NeighbourIndex(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0), NUM_NEIGHBOURS
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license phrases and notices."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count, co-locating identical texts.

    A record's size is its text length in bytes plus 8 for the id. Assignments depend on the edges
    as well as the ids, so ``grown_shard`` (the assignment with one extra shard) is unknown and null.
    """
    content = coalesce("text", lit("")).cast("binary")
    doc_metadata = read(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        unhex(sha2(content, 256)).alias("digest"),
    )
    records = stored(doc_metadata, "records")
    edges = sharding.build_star_edges(records, "digest")
    assignments = sharding.assign_shards(records.drop("digest"), edges, NUM_SHARDS)
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    return html_text.extract_pages(read(spark, data_dir, "pages"))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents with the training tokenizer and add a checksum of each chunk's token ids."""
    path = tokenizer_file_path(TRAINING_TOKENIZER_FILE)
    return packing.pack_documents(docs, path, EOD_TOKEN_ID, by_word=True).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "token_ids",
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_for_training(read(spark, data_dir, "documents")).drop("token_ids")
