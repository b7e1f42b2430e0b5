"""Tests for the quality rules against a Python reference, and the classifier on held-out data."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ratewright.llm import quality, queries
from ratewright.llm.logistic import SparseRows, fit_logistic, sigmoid
from ratewright.sources.tables import create_small_table
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    make_low_quality_text,
    make_labelled_corpus,
    make_prose,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def make_boundary_texts() -> list[str]:
    def make_unique_words(count: int) -> str:
        return " ".join(map(str, range(count)))

    rng = random.Random(1)
    small_vocab_texts = (
        "".join(rng.choices("ab \n", k=size)) for size in range(0, 200, 4)
    )
    repeated = "a b c d e " * 2
    return [
        make_unique_words(9),
        make_unique_words(10),
        repeated + make_unique_words(40),
        repeated + make_unique_words(39),
        *small_vocab_texts,
    ]


@pytest.fixture(scope="module")
def model(spark, corpus) -> quality.QualityModel:
    return queries.train_quality_model(spark, corpus)


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, *enumerate(make_boundary_texts())], [(1, None)], []],
    ids=["odd", "blank", "none"],
)
def test_quality_rules_match_python_reference(spark, model, rows):
    assessed = quality.assess_documents(make_documents(spark, rows), model).collect()
    assert_same_rows(
        [row[:7] for row in assessed],
        [(n, *expected_quality_metrics(text)) for n, text in rows],
    )
    for row in assessed:
        assert (
            row.kept
            == (not row.base_failed and row.score >= 0.5)
            == (row.tier != "rejected")
        )


def test_held_out_scores_are_accurate_and_calibrated(spark, model):
    held_out = make_labelled_corpus()[600:]
    assessed = quality.assess_documents(
        make_documents(spark, [row[:2] for row in held_out]), model
    )
    result_pdf = assessed.toPandas().sort_values("doc_id")
    labels = np.array([row[2] for row in held_out])
    assert (
        not result_pdf.base_failed.all() and (result_pdf.kept == labels).mean() > 0.99
    )
    assert np.mean((result_pdf.score - labels) ** 2) < 0.01
    assert result_pdf.score.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_filter_preserves_clean_rows(spark, model):
    clean = [
        (None, make_prose(1)),
        (2, make_prose(2)),
        (2, make_prose(2)),
        (3, make_prose(3, 20_000)),
    ]
    docs = make_documents(
        spark, [*clean, (4, make_low_quality_text(4)), (5, None), (6, "too short")]
    )
    assert_same_rows(
        quality.drop_low_quality(docs, model), make_documents(spark, clean)
    )


@pytest.mark.parametrize(
    "labels", [[], [(n, 1) for n in range(9)] + [(None, 0), (1, None)]]
)
def test_falls_back_to_rules_when_a_label_class_is_missing(spark, labels):
    docs = make_documents(spark, [(n, make_prose(n)) for n in range(9)])
    model = quality.fit_quality(
        docs, create_small_table(spark, labels, "doc_id long, quality int")
    )
    assert (
        model.classifier is None and quality.drop_low_quality(docs, model).count() == 9
    )


def test_logistic_regression_recovers_true_coefficients():
    features = np.random.default_rng(0).normal(size=(300, 3))
    targets = sigmoid(features @ [1.0, -2.0, 0.0] + 0.5)
    fit = fit_logistic(SparseRows.from_dense(features), targets, penalty=0.0)
    assert [*fit.weights, fit.bias] == pytest.approx([1, -2, 0, 0.5], abs=0.02)
