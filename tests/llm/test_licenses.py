"""Tests comparing the license scan and its containment join with a brute-force reference."""

import random
import re
from fractions import Fraction

import pytest

from ratewright.llm import licenses
from ratewright.sources.tables import create_small_table
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, make_prose
from tests.work import recorded_plans

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "MIT\nLICENSE, mit_license; cc cc by by.\n\nApache.\nLicense": "apache,cc-by,mit",
    "permit licenses, émit license, MİT license, cc by": "",
    "Reserved: all rights.": "all-rights-reserved",
    "All is well.\nRights are reserved.": "",
    " * Redistribution and use in source and binary forms, with or without\n"
    " * change, are permitted provided that the following conditions\n * are met:": "bsd",
    f"{make_prose(5, 30_000)}.\nUnder the GNU General Public License": "gpl",
}


def words_of(text: str) -> list[str]:
    return re.findall(
        licenses.WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )


def expected_matches(
    tokens: list[str], templates: licenses.Templates, threshold: str
) -> list[tuple]:
    scores = [
        (
            label,
            text,
            Fraction(len({*words_of(text)} & {*tokens}), len({*words_of(text)})),
        )
        for label, texts in templates.items()
        for text in texts
    ]
    return [
        (*match, float(score))
        for *match, score in scores
        if score >= Fraction(threshold)
    ]


def expected_findings(text: str) -> tuple:
    words = words_of(text)
    phrase_hits = [
        (start, label)
        for phrase, label in licenses.PHRASES.items()
        for start in range(len(words))
        if " ".join(words[start : start + len(phrase.split())]) == phrase
    ]
    vocabulary = set(words_of(str(licenses.TEMPLATES)))
    template_hits = [
        (block_idx, label, score)
        for block_idx, block in enumerate(
            map(words_of, re.split(licenses.BLOCK_END_PATTERN, text))
        )
        if vocabulary.intersection(block)
        for label, _, score in expected_matches(block, licenses.TEMPLATES, "0.9")
    ]
    starts = [start for start, _ in phrase_hits]
    phrase_labels = {label for _, label in phrase_hits}
    return (
        len(words),
        len(phrase_hits),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(phrase_labels)),
        ",".join(sorted(phrase_labels | {label for _, label, _ in template_hits})),
        max([float(bool(phrase_hits)), *(score for *_, score in template_hits)]),
        sorted({block_idx for block_idx, *_ in template_hits}),
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_containment_join_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(threshold)
    words = [f"w{n}" for n in range(25)]
    templates = {f"t{n}": [" ".join(rng.sample(words[:20], n))] for n in range(4, 11)}
    weights = [1 / (rank + 3) for rank in range(len(words))]
    blocks = [(n, list({*rng.choices(words, weights, k=n % 50)})) for n in range(500)]
    expected = [
        (n, *match)
        for n, tokens in blocks
        for match in expected_matches(tokens, templates, threshold)
    ]
    blocks_df = create_small_table(
        spark, blocks, "key int, tokens array<string>"
    ).coalesce(2)
    assert len(expected) > 20
    assert_same_rows(
        licenses.containment_join(blocks_df, templates, float(threshold)), expected
    )


def test_scan_matches_brute_force_without_python_udfs(spark):
    assert [expected_findings(text)[5] for text in NOTICES] == list(NOTICES.values())
    rows = [
        *EDGE_CASE_ROWS,
        *((50, text) for text in NOTICES),
        (None, "cc by"),
        (None, "cc by"),
    ]
    docs = make_documents(spark, rows)
    with recorded_plans() as get_plans:
        actual = licenses.scan_licenses(docs).collect()
        assert not re.search(
            "Python|Pandas|Arrow|NestedLoop|Cartesian", "".join(get_plans())
        )
    assert_same_rows(
        actual, [(doc_id, *expected_findings(text or "")) for doc_id, text in rows]
    )


def test_empty_input_returns_no_findings(spark):
    assert licenses.scan_licenses(make_documents(spark, [])).isEmpty()
