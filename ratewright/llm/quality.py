"""Quality filtering with length and repetition rules, followed by a trained classifier.

The classifier is a logistic regression on hashed word and character n-grams. Each partition of a
bounded sample is fitted in a separate task and the weights are averaged. Platt scaling on
out-of-fold margins calibrates the scores, so fixed thresholds are comparable across corpora.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from ratewright.llm.batches import TokenizedTexts, iter_slices, apply_text_udf
from ratewright.llm.corpus import sample_labelled_documents
from ratewright.llm.logistic import LogisticModel, SparseRows, fit_logistic

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOL_PATTERN = "[#*$%&|<>]"

KEEP_THRESHOLD = 0.5
HIGH_QUALITY_THRESHOLD = 0.9
TRAINING_ROWS = 6_000

WORD_NGRAM_ORDERS = (1, 2)
CHARACTER_NGRAM_ORDERS = (2, 3)
BUCKET_BITS = 16

_L2_PENALTY = 0.01
_FOLDS = 3
_FIT_STEPS = 30
_PARTITION_BYTES = 3 * 1024 * 1024
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_ASSESSMENT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNTS),
        "base_failed boolean, kept boolean, score double",
    ]
)


def _factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign a code to each distinct row of the integer columns, using exact comparison."""
    table = np.column_stack(columns).astype(np.int32, order="C")
    row_type = pa.binary(table.itemsize * len(columns))
    rows = pa.Array.from_buffers(
        row_type, len(table), [None, pa.py_buffer(table.ravel())]
    )
    return rows.dictionary_encode().indices.to_numpy()


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    max_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.rows[:-max_offset] == words.rows[max_offset:])
    offsets = range(REPEAT_WINDOW)
    window_ids = _factorize_rows(
        words.rows[starts], *(words.codes[starts + offset] for offset in offsets)
    )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(words.rows), bool)
    is_repeated[np.add.outer(repeated_starts, offsets)] = True
    return np.bincount(words.rows[is_repeated], minlength=len(words.counts))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    row_ids = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(
        _factorize_rows(row_ids, line_codes), return_index=True
    )
    return np.bincount(np.delete(row_ids, first_indices), minlength=len(texts))


def _rule_counts(texts: pa.Array, words: TokenizedTexts) -> dict[str, np.ndarray]:
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _hash_ngram_features(
    tokens: np.ndarray, row_ids: np.ndarray, order: int, num_rows: int
) -> SparseRows:
    """Return the square roots of each text's hashed n-gram relative frequencies (unit L2 norm)."""
    num_ngrams = max(len(tokens) - order + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint32)
    for offset in range(order):
        hashes = (hashes ^ tokens[offset : offset + num_ngrams]) * _HASH_MULTIPLIER
    same_row = row_ids[:num_ngrams] == row_ids[order - 1 :]
    buckets = hashes[same_row] >> (32 - BUCKET_BITS)
    counts = SparseRows.counting(
        row_ids[:num_ngrams][same_row], buckets, (num_rows, 2**BUCKET_BITS)
    )
    totals = np.bincount(counts.rows, counts.values)
    return counts.with_values(np.sqrt(counts.values / totals[counts.rows]))


def _extract_features(texts: pa.Array, words: TokenizedTexts) -> SparseRows:
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh32_intdigest, vocab_bytes), np.uint32)[
        words.codes
    ]
    # Consecutive repeats share one hash, so the model learns repetition once rather than per word.
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(words.rows) == 0)
    word_hashes[1:][repeats_previous] = 0
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(texts).to_numpy()
    char_row_ids = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    feature_blocks = [
        *(
            _hash_ngram_features(word_hashes, words.rows, order, len(texts))
            for order in WORD_NGRAM_ORDERS
        ),
        *(
            _hash_ngram_features(code_points, char_row_ids, order, len(texts))
            for order in CHARACTER_NGRAM_ORDERS
        ),
    ]
    return SparseRows.joined(feature_blocks, axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Quality rules and a calibrated classifier. Without a classifier, every text scores 0.5."""

    classifier: LogisticModel | None = None

    def assess(
        self, text: Column | str, keep_threshold: float = KEEP_THRESHOLD
    ) -> Column:
        """Return a struct column of the quality metrics described in ``assess_documents``."""

        def assess(texts: pa.Array) -> pa.Array:
            words = TokenizedTexts(texts)
            metrics = _rule_counts(texts, words)
            is_repetitive = (
                100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * words.counts
            )
            failed = (words.counts < MIN_WORDS) | is_repetitive
            score = np.full(len(texts), 0.5)
            if self.classifier:
                score = self.classifier.probabilities(_extract_features(texts, words))
            metrics.update(
                base_failed=failed,
                kept=~failed & (score >= keep_threshold),
                score=score,
            )
            return pa.RecordBatch.from_pydict(metrics).to_struct_array()

        return apply_text_udf(assess, _ASSESSMENT_SCHEMA, text)


def _fit_partition(part: pa.Table) -> pa.Table:
    """Fit one model per held-out fold and return the averaged model and out-of-fold margins."""
    part = part.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    texts = part["text"].combine_chunks()
    labels = part["label"].to_numpy()
    feature_batches = [
        _extract_features(texts[batch], TokenizedTexts(texts[batch]))
        for batch in iter_slices(texts)
    ]
    features = SparseRows.joined(feature_batches, axis=0)
    folds = np.arange(len(labels)) % _FOLDS
    models = [
        fit_logistic(features, labels, _L2_PENALTY, folds != fold, _FIT_STEPS)
        for fold in range(_FOLDS)
    ]
    return pa.table(
        {
            "weights": [
                np.mean([model.weights for model in models], axis=0, dtype=np.float32)
            ],
            "bias": [np.mean([model.bias for model in models])],
            "margins": [
                np.choose(folds, [model.margins(features) for model in models])
            ],
            "labels": [labels],
        }
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> LogisticModel:
    """Calibrate margins to probabilities, with Laplace smoothing to avoid targets of 0 and 1."""
    num_pos = labels.sum()
    num_neg = (1 - labels).sum()
    targets = labels * (num_pos + 1) / (num_pos + 2) + (1 - labels) / (num_neg + 2)
    return fit_logistic(SparseRows.from_dense(margins[:, None]), targets, penalty=1e-6)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (1 is good) on at most ``max_rows`` documents.

    Falls back to a rules-only model if either class has fewer than three examples, or if the
    out-of-fold margins are not positively correlated with the labels.
    """
    sample = sample_labelled_documents(docs, labels, "quality", max_rows)
    sample_bytes, num_pos, num_neg = sample.selectExpr(
        "sum(octet_length(text) + 1)", "count_if(label > 0.5)", "count_if(label < 0.5)"
    ).first()
    if min(num_pos, num_neg) < _FOLDS:
        return QualityModel()

    # Salt the hash so that it differs from the one used for sampling.
    partition_id = pmod(
        xxhash64("doc_id", lit(1)), lit(math.ceil(sample_bytes / _PARTITION_BYTES))
    )
    schema = (
        "weights array<float>, bias double, margins array<double>, labels array<double>"
    )
    models = (
        sample.withColumn("part", partition_id)
        .groupBy("part")
        .applyInArrow(_fit_partition, schema)
    )
    models = models.toArrow().sort_by("bias")
    weights, margins, true_labels = (
        pc.list_flatten(models[name]).to_numpy()
        for name in ("weights", "margins", "labels")
    )
    calibrator = _fit_platt_scaling(margins, true_labels)
    if (slope := float(calibrator.weights[0])) <= 0:
        return QualityModel()
    bias = slope * pc.mean(models["bias"]).as_py() + calibrator.bias
    return QualityModel(
        LogisticModel(slope * weights.reshape(len(models), -1).mean(axis=0), bias)
    )


def assess_documents(
    docs: DataFrame,
    model: QualityModel,
    keep_threshold: float = KEEP_THRESHOLD,
    high_threshold: float = HIGH_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id`` and quality metrics for each row. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``SYMBOL_PATTERN`` matches).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in five-word windows that occur more than once in the text.
    - ``base_failed``: the text has fewer than 10 words, or over 20% are in repeated windows.
    - ``score``: the probability that the text is of good quality.
    - ``kept``: the rules pass and the score is at least ``keep_threshold``.
    - ``tier``: "rejected" if not kept, else "high" at or above ``high_threshold``, else "medium".

    Null and empty texts have no words and fail the rules. Long texts are not truncated. Duplicate
    rows and null ids are preserved. Other columns are ignored, and empty input gives empty output.
    """
    assessed = docs.select(
        "doc_id", model.assess("text", keep_threshold).alias("quality")
    )
    tier = when(~col("kept"), "rejected").when(col("score") >= high_threshold, "high")
    return assessed.select("doc_id", "quality.*").withColumn(
        "tier", tier.otherwise("medium")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, keep_threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows that ``assess_documents`` marks as ``kept``, with all columns unchanged."""
    return docs.filter(model.assess("text", keep_threshold)["kept"])
