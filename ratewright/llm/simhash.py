"""Near-duplicate detection using SimHash fingerprints.

Each text is read once and reduced to an 8-byte fingerprint. Exact duplicates share a fingerprint,
which is searched only once regardless of the number of copies.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from ratewright.llm.batches import apply_text_udf
from ratewright.llm.components import connected_components
from ratewright.llm.pigeonring import find_near_duplicate_edges
from ratewright.operators.skew import broadcast_if_few, skew_lookup_join
from ratewright.session import stored

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 65_536
_MAX_BROADCAST_ROWS = 200_000


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a long column.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is 1 if it is set in
    more than half of the shingles' XXH64 hashes, counting duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null and blank texts hash to 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for votes, text in zip(bit_votes, texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
        )
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
            votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return pa.array(np.packbits(bit_votes > 0).view("<i8"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DIFFERING_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest ``doc_id`` in the connected component. Null and empty texts have fingerprint 0
    and are matched as usual. Long texts are not truncated, and duplicate rows are preserved. Rows
    with null ids are grouped too; ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input gives empty output.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance)
    return grouped.select(
        "row.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DIFFERING_BITS,
) -> DataFrame:
    """Deduplicate by ``near_duplicate_groups``, keeping the row with the smallest id unchanged.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and
    text, an arbitrary one is kept. Only the keys of rows to drop are joined, so no text is shuffled
    when there are few enough to broadcast.
    """
    duplicates = _group_near_duplicates(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    key_counts = duplicates.groupBy(
        "row", (col("row") == col("first")).alias("stays")
    ).count()
    drop_keys = stored(key_counts.filter("NOT stays OR count > 1"), "duplicates")
    tied_keys = drop_keys.filter("stays").select("row")

    keyed = docs.select(_row_sort_key().alias("row"), struct("*").alias("doc"))
    deduplicated = keyed.join(
        broadcast_if_few(drop_keys.select("row"), _MAX_BROADCAST_ROWS),
        "row",
        "left_anti",
    )
    if not tied_keys.isEmpty():
        tied_rows = keyed.join(
            broadcast_if_few(tied_keys, _MAX_BROADCAST_ROWS), "row", "left_semi"
        )
        deduplicated = deduplicated.unionByName(tied_rows.dropDuplicates(["row"]))
    return deduplicated.select("doc.*")


def _row_sort_key() -> Column:
    """Build a key that sorts preferred rows first and distinguishes null or duplicate ids by text."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("digest"),
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``row`` key with its fingerprint and its group's ``first`` key and size."""
    hashed = docs.select(
        _row_sort_key().alias("row"), fingerprint("text", shingle_words)
    )
    fingerprints = stored(hashed.toDF("row", "fingerprint"), "fingerprints")
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_root = skew_lookup_join(fingerprints, components, "fingerprint", "left")
    with_root = stored(
        with_root.withColumn("root", coalesce("root", "fingerprint")), "rooted"
    )
    groups = with_root.groupBy("root").agg(
        F.min("row").alias("first"), count("*").alias("group_size")
    )
    duplicate_groups = stored(groups.filter("group_size > 1"), "groups")
    return skew_lookup_join(with_root, duplicate_groups, "root", "left").select(
        "row",
        "fingerprint",
        coalesce("first", "row").alias("first"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
