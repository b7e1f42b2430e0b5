"""Sample documents for tests. All text is synthetic, including toxic and low-quality samples."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratewright.sources.tables import create_small_table

_SYLLABLES = "ba ko mi ren sta lu ven dor é ñu pli za tho gra wen ix".split()
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score label row doc node count bin block blocks words kept quality first root fingerprint "
    "position shard slot key start length n_tokens n_words token_ids votes"
).split()


def make_prose(seed: int, num_words: int = 80) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul Kelvin ΟΔΟΣ é ́x no break 中文　字 😀😀 \x00\x1c\x85 ",
    "it's   they'll <|endoftext|> <unk> ▁ 12345 3.14 \r\n\r\n  end  ",
    "same line\n\nsame line\n \n \nsame line \n#*$%&|<>! same line",
    "a" * 5_000,
    make_prose(0, 90_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, make_prose(1))] * 3,
    (50, make_prose(2)),
    (-(2**63), make_prose(3)),
    (2**63 - 1, make_prose(3)),
    (None, make_prose(3)),
    *[(None, make_prose(4))] * 2,
    (None, None),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus null columns with conflicting names."""
    df = create_small_table(spark, rows, "doc_id long, text string").coalesce(2)
    return df.withColumns(
        {name: lit(None).cast("string") for name in CONFLICTING_COLUMNS}
    )


def make_toxic_text(seed: int, num_words: int = 80) -> str:
    """Generate prose containing three insults, in either English or an invented language."""
    rng = random.Random(-seed)
    english_insults = ["Idiot,", "moron", "scum", "stupid", "loser!"]
    synthetic_insults = [f"grolz{suffix}" for suffix in ("a", "en", "ik", "ung", "é")]
    words = make_prose(seed, num_words).split(" ")
    for insult in rng.choices(english_insults if seed % 2 else synthetic_insults, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_low_quality_text(seed: int) -> str:
    """Generate text with menu-style separators, symbol noise or repeated words."""
    words = make_prose(seed, 40).split()
    if seed % 3 == 0:
        return " ".join(word for word in words for _ in range(4))
    return (" | " if seed % 3 == 1 else "### ").join(words)


def make_labelled_corpus(size: int = 900) -> list[tuple[int, str, int, int]]:
    """Generate ``(doc_id, text, quality, toxic)`` rows."""

    def make_row(doc_id: int) -> tuple[int, str, int, int]:
        if doc_id % 7 == 0:
            return doc_id, make_toxic_text(doc_id), 1, 1
        return (
            (doc_id, make_low_quality_text(doc_id), 0, 0)
            if doc_id % 7 == 1
            else (doc_id, make_prose(doc_id), 1, 0)
        )

    return [make_row(doc_id) for doc_id in range(100, 100 + size)]
