"""Fixtures that provide a labelled corpus and reduce shuffle partitions to speed up small jobs."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import settings
from tests.llm.samples import make_labelled_corpus


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="package")
def corpus(tmp_path_factory) -> str:
    """Write the corpus, with labels for only the first 600 documents, and return its path."""
    folder = tmp_path_factory.mktemp("corpus")
    table = pa.table(
        list(zip(*make_labelled_corpus())), ["doc_id", "text", "quality", "toxic"]
    )
    pq.write_table(table.select(["doc_id", "text"]), folder / "documents.parquet")
    pq.write_table(table.drop_columns("text")[:600], folder / "labels.parquet")
    return str(folder)
