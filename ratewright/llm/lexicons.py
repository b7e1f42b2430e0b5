"""Count terms in texts and build lexicons of discriminative terms from labelled documents.

A term is a lowercase word or a stem such as ``idiot*``, which matches any word with that prefix.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratewright.llm.batches import TokenizedTexts, map_slices
from ratewright.llm.logistic import SparseRows

STEM_LENGTHS = range(3, 8)
# With many candidate terms, smaller margins occur by chance.
MIN_MARGIN = 4

_MIN_PRECISION = 0.6
_MIN_POSITIVES = 2


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens."""
    return TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM\s]+", " ")
    )


def _iter_word_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the vocabulary, then its stems at each length, with nulls where a word is too short."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        wildcard = pc.if_else(pc.greater_equal(lengths, length), "*", None)
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), wildcard, ""
        )


def count_terms(tokens: TokenizedTexts, terms: pa.Array) -> SparseRows:
    """Return a sparse document-term count matrix. ``terms`` must be distinct."""
    forms = pa.concat_arrays(_iter_word_forms(tokens.vocabulary))
    term_lookup = pc.index_in(forms, terms).fill_null(-1).to_numpy()
    term_lookup = term_lookup.reshape(len(STEM_LENGTHS) + 1, len(tokens.vocabulary))
    positions = np.flatnonzero((term_lookup >= 0).any(axis=0)[tokens.codes])
    term_ids = term_lookup[:, tokens.codes[positions]]
    form_idx, match_idx = np.nonzero(term_ids >= 0)
    shape = (len(tokens.counts), len(terms))
    return SparseRows.counting(
        tokens.rows[positions[match_idx]], term_ids[form_idx, match_idx], shape
    )


def _document_frequencies(batch: pa.RecordBatch) -> dict:
    tokens = tokenize_alphanumeric(batch["text"])
    terms = pa.concat_arrays(_iter_word_forms(tokens.vocabulary)).drop_null().unique()
    counts = count_terms(tokens, terms)
    term_presence = counts.with_values(counts.values > 0)
    labels = batch["label"].to_numpy()
    return {
        "term": terms,
        "positives": term_presence.column_sums(labels),
        "negatives": term_presence.column_sums(1 - labels),
    }


def find_candidate_terms(sample_df: DataFrame) -> list[str]:
    """Return the terms in ``text`` that are associated with ``label`` 1, strongest first."""
    schema = "term string, positives double, negatives double"
    partial_df = map_slices(
        sample_df.select("text", "label"), lambda: _document_frequencies, schema
    )
    totals_df = (
        partial_df.groupBy("term")
        .sum("positives", "negatives")
        .toDF(*partial_df.columns)
    )
    positives = col("positives")
    negatives = col("negatives")
    meets_precision = positives >= _MIN_PRECISION * (positives + negatives)
    candidates_df = totals_df.filter(meets_precision & (positives >= _MIN_POSITIVES))
    term_scores = candidates_df.select(
        "term", (positives - negatives).alias("lead")
    ).toArrow()
    return term_scores.sort_by([("lead", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()


def margins(counts: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Return each term's positive minus negative count, capping counts at two per document."""
    return counts.with_values(np.minimum(counts.values, 2)).column_sums(2 * labels - 1)


def select_discriminative_terms(
    terms: Sequence[str], margins: np.ndarray, in_lexicon: np.ndarray
) -> np.ndarray:
    """Return a mask of non-overlapping terms with a margin of at least ``MIN_MARGIN``.

    A term is skipped if it matches any word covered by an existing lexicon term or a higher-ranked
    selected term. Ties go to the longer term because it is more specific.
    """
    stem_lengths = {len(term) - 1 for term in terms if term.endswith("*")}

    def get_covering_forms(term: str) -> set[str]:
        """Return the term and the stems that subsume it."""
        return {term, *(term.rstrip("*")[:length] + "*" for length in stem_lengths)}

    lexicon = {terms[index] for index in np.flatnonzero(in_lexicon)}
    lexicon_forms = {form for term in lexicon for form in get_covering_forms(term)}
    is_selected = np.zeros(len(terms), bool)
    candidate_indices = np.flatnonzero(margins >= MIN_MARGIN)
    for index in sorted(
        candidate_indices, key=lambda i: (-margins[i], -len(terms[i].rstrip("*")))
    ):
        term = terms[index]
        if term not in lexicon_forms and lexicon.isdisjoint(
            forms := get_covering_forms(term)
        ):
            lexicon.add(term)
            lexicon_forms |= forms
            is_selected[index] = True
    return is_selected
