"""Tests for the label model on simulated votes, and toxicity scores on synthetic held-out texts."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratewright.llm import lexicons, queries, toxicity
from ratewright.llm.corpus import sample_labelled_documents
from ratewright.llm.label_model import fit_label_model
from ratewright.sources.tables import create_small_table
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_toxic_text,
    make_documents,
    make_labelled_corpus,
    make_prose,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark, corpus) -> toxicity.ToxicityModel:
    return queries.train_toxicity_model(spark, corpus)


def test_label_model_estimates_labeling_function_accuracies_and_correlations():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.8, 0.7, 0.4], [0.01, 0.02, 0.03, 0.01, 0.2]
    )
    independent_votes = rng.random(rates.shape) < rates
    votes = np.column_stack(
        [independent_votes, independent_votes[:, 4], independent_votes[:, 4]]
    )
    labels = np.where(np.arange(len(y_true)) < 2000, y_true, 2)
    patterns, counts = np.unique(
        np.column_stack([votes, labels]), axis=0, return_counts=True
    )
    classes = np.where(patterns[:, -1] == 2, np.nan, patterns[:, -1])
    fitted = fit_label_model(patterns[:, :-1] > 0, counts, classes)

    assert fitted.prior == pytest.approx(0.2, abs=0.02)
    assert fitted.accuracies == pytest.approx(
        [y_true[mask].mean() for mask in votes.T], abs=0.04
    )
    assert (
        fitted.negative.correlations[4, 5]
        > 0.99
        > 0.1
        > fitted.negative.correlations[0, 1]
    )
    three_correlated, two_independent = np.array(
        [[0, 0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0, 0]], bool
    )
    assert fitted.posterior(np.array([three_correlated]))[0] < 0.05
    assert fitted.posterior(np.array([two_independent]))[0] > 0.8


def test_rare_text_flagged_in_two_languages_is_classified_as_toxic():
    # Labeling functions: four on the amount of abuse, two lexicons for one language, one for another.
    labelled = [
        ([0, 0, 0, 0, 0, 0, 0], 10_000, 0),
        ([1, 0, 0, 0, 0, 0, 1], 10, 0),
        ([1, 0, 0, 1, 0, 0, 1], 3, 0),
        ([1, 1, 1, 1, 1, 1, 0], 700, 1),
        ([1, 1, 0, 1, 1, 1, 0], 300, 1),
        ([1, 1, 1, 1, 0, 0, 1], 300, 1),
        ([1, 1, 0, 1, 0, 0, 1], 100, 1),
    ]
    unlabelled = [(votes, 4 * count, np.nan) for votes, count, _ in labelled]
    votes, counts, labels = map(
        np.array, zip(*labelled, *unlabelled, ([1] * 7, 1, np.nan))
    )
    posterior = fit_label_model(votes > 0, counts, labels).posterior(votes > 0)
    assert posterior[-1] > 0.99
    assert posterior[: len(labelled)] == pytest.approx(
        labels[: len(labelled)], abs=0.05
    )


def test_terms_match_words_and_stems_case_insensitively():
    words = lexicons.tokenize_alphanumeric(
        pa.array(["«ÉTÉ», étés; idiots", "", "idio t"])
    )
    counts = lexicons.count_terms(words, pa.array(["été", "été*", "idiot", "idiot*"]))
    entries = zip(counts.rows, counts.columns, counts.values)
    assert list(entries) == [(0, 0, 1), (0, 1, 2), (0, 3, 1)]


def test_labeling_functions_cover_all_discriminative_terms_in_large_vocabulary(spark):
    # 5,000 synthetic toxic terms, each with a distinct stem.
    toxic_terms = [chr(0x4E00 + n) * 3 for n in range(5000)]
    rows = [
        (n, float(n < 4), " ".join(toxic_terms) if n < 4 else make_prose(n))
        for n in range(8)
    ]
    sample_df = create_small_table(
        spark, rows, "doc_id long, label double, text string"
    )
    labeling_functions = toxicity._build_labeling_functions(sample_df)
    votes, _ = labeling_functions.observe(pa.array(toxic_terms))
    assert votes[:, labeling_functions.names.index("1_hits")].sum() == len(toxic_terms)
    assert not votes[:, labeling_functions.names.index("2_hits")].any()


def test_overlapping_terms_resolve_to_lexicon_entry_or_highest_margin():
    margins = {
        "scoundrel*": 0,
        "scoundrels": 9,
        "sco*": 9,
        "abc*": 8,
        "abcd": 7,
        "abcd*": 7,
    }
    margins |= {"xyz*": 5, "xyzzy": 5, "xy": 4, "rare": 3}
    terms = np.array(list(margins))
    in_lexicon = np.arange(len(margins)) == 0
    selected = lexicons.select_discriminative_terms(
        terms, np.array(list(margins.values())), in_lexicon
    )
    assert terms[selected].tolist() == ["abc*", "xyzzy", "xy"]


def test_classifies_held_out_documents_correctly_without_label_leakage(
    spark, corpus, model, tmp_path
):
    labels = {doc_id: toxic for doc_id, _, _, toxic in make_labelled_corpus()}
    flipped = [
        (doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in labels.items()
    ][:600]
    pq.write_table(
        pa.table(list(zip(*flipped)), ["doc_id", "toxic"]), tmp_path / "labels.parquet"
    )
    shutil.copy(f"{corpus}/documents.parquet", tmp_path)

    scores = queries.toxicity_scores(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.predicted for row in scores} == labels
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores)
    baseline_df = toxicity.score_documents(
        spark.read.parquet(f"{corpus}/documents.parquet"), model
    )
    assert_same_rows(
        [(row.doc_id, row.score, row.predicted) for row in scores], baseline_df
    )


def test_detects_toxicity_at_end_of_long_text_and_keeps_edge_case_rows(spark, model):
    toxic_rows = [
        (70, f"{make_prose(7, 20_000)} {make_toxic_text(seed, 5)}") for seed in (1, 2)
    ]
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, *toxic_rows, (None, make_toxic_text(3))]
    )
    assert_same_rows(
        toxicity.drop_toxic(docs, model), make_documents(spark, EDGE_CASE_ROWS)
    )
    scores = toxicity.score_documents(docs, model).toPandas()
    assert len(scores) == len(EDGE_CASE_ROWS) + 3 and scores.score.between(0, 1).all()
    assert toxicity.score_documents(docs.limit(0), model).isEmpty()


def test_builtin_labeling_functions_detect_english_toxicity_without_labels(spark):
    rows = [
        (n, make_toxic_text(n) if n % 10 == 1 else make_prose(n))
        for n in range(100, 400)
    ]
    docs = make_documents(spark, [*rows, *EDGE_CASE_ROWS[:8], (None, None)])
    unsupervised_model = toxicity.fit_toxicity(
        docs, create_small_table(spark, [], LABEL_SCHEMA)
    )
    flagged_df = toxicity.score_documents(docs, unsupervised_model).where(
        "predicted = 1"
    )
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(
        range(101, 400, 10)
    )


def test_sampling_respects_size_limit_and_removes_near_duplicates(spark):
    duplicates = [(n, f"{make_prose(1, 500)} {n}") for n in range(100, 200)]
    docs = make_documents(
        spark, [(1, None), (2, "a"), (2, "b"), (3, "c"), (None, "d"), *duplicates]
    )
    rows = [
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (3, 7),
        (None, 1),
        *((n, 1) for n, _ in duplicates),
    ]
    labels = create_small_table(spark, rows, LABEL_SCHEMA)
    sample = sorted(sample_labelled_documents(docs, labels, "toxic", 1000).collect())
    assert sample[:2] == [(1, 0.0, ""), (2, 0.5, "a")] and len(sample) == 3
    assert sample_labelled_documents(docs, labels, "toxic", 1).count() == 1
