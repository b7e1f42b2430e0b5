"""Run one LLM data preparation step on input files and write a new Parquet directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from ratewright.llm import (
    byte_bpe,
    html_text,
    licenses,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from ratewright.session import build_session
from ratewright.sources.files import Files

_HELP = {
    "pages": "Parquet table of page_id, url and html",
    "docs": "Parquet table of doc_id and text",
    "labels": "Parquet table of doc_id and the labels toxic and quality, each 0 or 1",
    "links": "Parquet table with two columns of document ids; by default, equal texts are linked",
    "embeddings": "Parquet table of vec_id and embedding",
    "queries": "Parquet table of the vec_id and embedding to search for",
    "encoded": "Parquet table of doc_id and token_ids",
    "folder": "folder of flat *.bin token files",
    "ranks": "vocabulary as a tiktoken rank file",
    "tokenizer": "tokenizer as a JSON file",
    "output": "folder for the result, which must not exist yet",
    "threshold": "score from which a document or block counts",
    "max_distance": "most bits in which linked fingerprints differ",
    "count": "number of neighbours for each query",
    "recall": "share of the true neighbours to aim for",
    "end_id": "id that ends a document",
    "pad_id": "id that fills up a sequence",
    "id_type": "numpy type of the stored ids",
    "shards": "number of shards",
    "capacity": "tokens in a sequence",
}


def _write(df: DataFrame, output: str) -> None:
    df.write.parquet(output, compression="zstd")


def extract_text(pages: DataFrame, output: str) -> None:
    """Extract the main text of each web page as a document."""
    _write(
        html_text.extract_pages(pages).withColumnRenamed("page_id", "doc_id"), output
    )


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    output: str,
    threshold: float = toxicity.TOXICITY_THRESHOLD,
) -> None:
    """Keep the documents whose toxicity is below the threshold."""
    _write(
        toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels), threshold),
        output,
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    output: str,
    threshold: float = quality.KEEP_THRESHOLD,
) -> None:
    """Keep the documents that pass the quality rules and meet the score threshold."""
    _write(
        quality.drop_low_quality(docs, quality.fit_quality(docs, labels), threshold),
        output,
    )


def drop_near_duplicates(
    docs: DataFrame, output: str, max_distance: int = simhash.MAX_DIFFERING_BITS
) -> None:
    """Keep one document per near-duplicate cluster."""
    _write(simhash.drop_near_duplicates(docs, max_distance=max_distance), output)


def scan_licenses(
    docs: DataFrame, output: str, threshold: float = licenses.MIN_CONTAINMENT
) -> None:
    """Report the license phrases and notices in each document."""
    _write(licenses.scan_licenses(docs, threshold=threshold), output)


def find_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int,
    output: str,
    recall: float = neighbours.TARGET_RECALL,
) -> None:
    """Find each query's nearest neighbours by maximum inner product."""
    _write(neighbours.NeighbourIndex(embeddings).search(queries, count, recall), output)


def encode(docs: DataFrame, ranks: str, output: str) -> None:
    """Encode documents as byte-level BPE token IDs."""
    model = byte_bpe.build_sentencepiece_model(byte_bpe.read_ranks(ranks))
    _write(byte_bpe.encode_documents(docs, model), output)


def decode(encoded: DataFrame, ranks: str, output: str) -> None:
    """Decode byte-level BPE token IDs to bytes."""
    model = byte_bpe.build_sentencepiece_model(byte_bpe.read_ranks(ranks))
    _write(byte_bpe.decode_documents(encoded, model), output)


def count_tokens(folder: str, end_id: int, output: str, id_type: str = "<u2") -> None:
    """Index the offset and length of each document in flat token files."""
    files = token_counts.list_token_files(SparkSession.active(), folder)
    _write(token_counts.count_tokens(files, end_id, id_type), output)


def shard(
    docs: DataFrame, shards: int, output: str, links: DataFrame | None = None
) -> None:
    """Write documents to balanced shards, co-locating linked documents."""
    if links is None:
        links = sharding.build_star_edges(docs, sha2("text", 256))
    sharding.write_shards(sharding.assign_shards(docs, links, shards), output)


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    output: str,
    pad_id: int = 0,
    capacity: int = packing.SEQUENCE_TOKENS,
) -> None:
    """Tokenize documents and pack them into padded, cost-balanced training sequences."""
    packed_df = packing.pack_documents(docs, tokenizer, end_id, capacity)
    _write(packing.assemble_sequences(packed_df, pad_id, capacity), output)


COMMANDS = {
    command.__name__.replace("_", "-"): command
    for command in (
        extract_text,
        drop_toxic,
        drop_low_quality,
        drop_near_duplicates,
        scan_licenses,
        find_neighbours,
        encode,
        decode,
        count_tokens,
        shard,
        pack,
    )
}


def _is_table(parameter: inspect.Parameter) -> bool:
    return parameter.annotation in (DataFrame, DataFrame | None)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function. Parameters with defaults become options."""
    parser = argparse.ArgumentParser(
        prog="python -m ratewright.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for key, parameter in inspect.signature(command).parameters.items():
            arg_type = str if _is_table(parameter) else parameter.annotation
            if parameter.default is parameter.empty:
                subparser.add_argument(key, type=arg_type, help=_HELP[key])
            else:
                flag = f"--{key.replace('_', '-')}"
                default = parameter.default
                help_text = (
                    _HELP[key]
                    if default is None
                    else f"{_HELP[key]} (default: {default})"
                )
                subparser.add_argument(
                    flag, type=arg_type, default=default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, failing fast if the output path already exists."""
    parser = _build_parser()
    kwargs = vars(parser.parse_args(argv))
    command = COMMANDS[kwargs.pop("command")]
    spark = spark or build_session()
    if Files(spark).exists(kwargs["output"]):
        parser.error(f"{kwargs['output']} exists already")
    for key, parameter in inspect.signature(command).parameters.items():
        if _is_table(parameter) and kwargs[key] is not None:
            kwargs[key] = spark.read.parquet(kwargs[key])
    command(**kwargs)
