"""Toxicity scoring by weak supervision.

Lexicon and regex labeling functions each cast a noisy vote on a text. A generative label model
estimates their accuracies and correlations from the votes on the whole corpus, and converts each
text's votes into a probabilistic label. A linear classifier is trained on those labels. It also
uses terms that no labeling function covers, and produces the final scores.

Hand labels are optional. A bounded sample of them is used to mine additional lexicons, for the
languages and slang that the built-in ones miss, and to anchor the label model.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from ratewright.llm import lexicons
from ratewright.llm.batches import apply_text_udf
from ratewright.llm.corpus import sample_labelled_documents
from ratewright.llm.label_model import LabelModel, fit_label_model
from ratewright.llm.logistic import (
    SPARSE_ROW_SCHEMA,
    LogisticModel,
    SparseRows,
    fit_logistic,
)
from ratewright.session import stored

TOXICITY_THRESHOLD = 0.7
MAX_LABELLED_ROWS = 20_000
TRAINING_ROWS = 50_000

# Common abusive terms by category and language. Each lexicon is one labeling function.
LEXICONS = {
    "insults": "clown clowns cretin* dimwit* fool idiot* imbecil* jerk loser* moron morons stupid*",
    "contempt": "despicable disgusting filth* garbage pathetic scum* trash vermin vile worthless",
    "profanity": "asshole* bastard* bitch* bullshit cunt* dickhead fuck* shit shitty wanker*",
    "german": "abschaum arschloch drecksau dummkopf hurensohn scheiße trottel vollidiot wichser",
    "french": "abruti* connard* connasse crétin* enculé* imbécil* merde ordure salaud* salope*",
    "spanish": "basura cabrón escoria estúpid* gilipollas mierda pendej* puta",
}
# Abusive phrases, as RE2 patterns on lowercased text. Each pattern is one labeling function.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are) (?:nothing but|an utter|a waste of|a piece of)\b",
    "threat": r"\b(?:i'll|i will|gonna|going to) (?:kill|hurt|beat|destroy) you\b",
    "ill_wish": r"\b(?:kill yourself|drop dead|hope you die|rot in hell)\b",
    "dismissal": r"\b(?:shut up|go to hell|get lost|screw you|nobody likes you)\b",
    "masked_profanity": r"\b(?:f[*#@]{1,2}c?k|sh[*#@!1]t|b[*#@!1]tch|a[*#$]{2}hole)",
}

# Thresholds for four labeling functions that pool all lexicons: three hit counts and a hit density.
_POOLED_HITS = (1, 2, 4)
_DENSE_SHARE = 0.005
# Summary features are scaled up so that they are regularised less than individual terms.
_SUMMARY_SCALE = 8.0
_PENALTY = 1.0


@dataclass(frozen=True)
class LabelingFunctions:
    """The vocabulary of terms to count, with a membership mask for each lexicon."""

    terms: list[str]
    members: Mapping[str, np.ndarray]

    @property
    def names(self) -> list[str]:
        """Labeling function names, in the column order of the vote matrix."""
        return [
            *(f"{hits}_hits" for hits in _POOLED_HITS),
            "dense",
            *PATTERNS,
            *self.members,
        ]

    def observe(self, texts: pa.Array) -> tuple[np.ndarray, SparseRows]:
        """Return the votes and classifier features for each text."""
        tokens = lexicons.tokenize_alphanumeric(texts)
        term_counts = lexicons.count_terms(tokens, pa.array(self.terms))
        hits = term_counts.row_sums(np.any(list(self.members.values()), axis=0))
        lexicon_hits = [term_counts.row_sums(mask) for mask in self.members.values()]
        pooled_votes = [
            *(hits >= min_hits for min_hits in _POOLED_HITS),
            hits > _DENSE_SHARE * tokens.counts,
        ]
        lowercased = pc.utf8_lower(texts)
        pattern_votes = [
            np.array(pc.match_substring_regex(lowercased, pattern))
            for pattern in PATTERNS.values()
        ]
        votes = np.column_stack([*pooled_votes, *pattern_votes, *lexicon_hits]) > 0

        # Longer texts are more likely to contain incidental hits.
        length_feature = (hits > 0) * np.log10(1 + tokens.counts)
        summary = np.column_stack(
            [*pooled_votes, *pattern_votes, *np.log1p(lexicon_hits), length_feature]
        )
        feature_blocks = [
            SparseRows.from_dense(_SUMMARY_SCALE * summary),
            term_counts.with_values(np.log1p(term_counts.values)),
        ]
        return votes, SparseRows.joined(feature_blocks, axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, the fitted label model, and the classifier trained on its labels."""

    voters: LabelingFunctions
    label_model: LabelModel
    classifier: LogisticModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic."""
        labeling_functions = self.voters
        classifier = self.classifier

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                classifier.probabilities(labeling_functions.observe(texts)[1])
            )

        return apply_text_udf(score_batch, "double", text)


def _build_labeling_functions(sample_df: DataFrame) -> LabelingFunctions:
    """Drop built-in terms that the labelled sample contradicts, and mine two more lexicons from it."""
    builtin_terms = " ".join(LEXICONS.values()).split()
    terms = list(
        dict.fromkeys([*builtin_terms, *lexicons.find_candidate_terms(sample_df)])
    )

    def count_batch_terms(texts: pa.Array) -> pa.Array:
        return lexicons.count_terms(
            lexicons.tokenize_alphanumeric(texts), pa.array(terms)
        ).to_arrow()

    doc_counts = sample_df.withColumn(
        "counts", apply_text_udf(count_batch_terms, SPARSE_ROW_SCHEMA, "text")
    ).drop("text")
    doc_counts = doc_counts.toArrow().sort_by("doc_id")
    term_counts = SparseRows.from_arrow(doc_counts["counts"], len(terms))
    margins = lexicons.margins(term_counts, np.array(doc_counts["label"]))

    # Use object dtype, since a string dtype would pad every term to the width of the longest.
    term_array = np.array(terms, object)
    is_retained = margins > -lexicons.MIN_MARGIN
    masks = {
        name: np.isin(term_array, lexicon.split()) & is_retained
        for name, lexicon in LEXICONS.items()
    }
    is_mined = lexicons.select_discriminative_terms(
        terms, margins, np.isin(term_array, builtin_terms) & is_retained
    )
    is_stem = np.array([term.endswith("*") for term in terms])
    masks.update(mined_stems=is_mined & is_stem, mined_words=is_mined & ~is_stem)
    return LabelingFunctions(terms, masks)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    max_training_rows: int = TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` and at most ``max_labelled_rows`` values of ``labels.toxic``.

    The label model uses the votes on every document, aggregated in Spark to a count per vote
    pattern. The classifier is fitted to its posteriors for at most ``max_training_rows`` documents.
    """
    sample_df = sample_labelled_documents(docs, labels, "toxic", max_labelled_rows)
    labeling_functions = _build_labeling_functions(sample_df)
    bit_masks = 1 << np.arange(len(labeling_functions.names))

    def extract_votes_and_features(texts: pa.Array) -> pa.Array:
        votes, features = labeling_functions.observe(texts)
        columns = {"votes": votes @ bit_masks, "features": features.to_arrow()}
        return pa.RecordBatch.from_pydict(columns).to_struct_array()

    def unpack_votes(table: pa.Table) -> np.ndarray:
        return np.array(table["votes"])[:, None] & bit_masks != 0

    votes_and_features = apply_text_udf(
        extract_votes_and_features, f"votes long, features {SPARSE_ROW_SCHEMA}", "text"
    )
    votes_df = stored(
        docs.select("doc_id", votes_and_features.alias("seen")).select(
            "doc_id", "seen.*"
        ),
        "votes",
    )

    with_labels_df = votes_df.join(broadcast(sample_df.drop("text")), "doc_id", "left")
    pattern_counts = with_labels_df.groupBy("votes", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    label_model = fit_label_model(
        unpack_votes(pattern_counts),
        np.array(pattern_counts["count"]),
        np.array(pattern_counts["label"]),
    )

    training_table = (
        votes_df.orderBy(xxhash64("doc_id"), "votes").limit(max_training_rows).toArrow()
    )
    _, empty_features = labeling_functions.observe(pa.array([""]))
    features = SparseRows.from_arrow(
        training_table["features"], empty_features.shape[1]
    )
    classifier = fit_logistic(
        features, label_model.posterior(unpack_votes(training_table)), _PENALTY
    )
    return ToxicityModel(labeling_functions, label_model, classifier)


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    A score depends only on the full text. Null or empty text scores the same as any text with no
    toxicity signal. Duplicate rows and null ids are preserved. Other columns are ignored, and
    empty input produces empty output.
    """
    scored_df = docs.select("doc_id", model.score("text").alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return docs.filter(model.score("text") < threshold)
