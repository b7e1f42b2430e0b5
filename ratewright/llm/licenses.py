"""License notice detection using only built-in DataFrame functions.

Well-known phrases are detected by exact match. Reworded, reordered and rewrapped notices are
detected by an exact set containment join between text blocks and templates, pruned by prefix,
length and positional filters (Xiao et al., 2008). Document text is read once and never shuffled.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    signum,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from ratewright.session import stored

MIN_CONTAINMENT = 0.9

# Matches runs of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Split on blank lines and lines that end a sentence, so a hard-wrapped sentence stays in one block.
BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*+\n"

# Exact-match phrases mapped to their license labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Sentences from standard notices, keyed by license label.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License"],
    "all-rights-reserved": ["All rights reserved"],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        "the License is distributed on an AS IS BASIS",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ],
    "cc-by": ["Creative Commons Attribution License", "Licensed under CC BY"],
    "cc-by-nc": [
        "Creative Commons Attribution-NonCommercial",
        "Licensed under CC BY-NC",
    ],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike", "Licensed under CC BY-SA"],
    "cc0": ["CC0 1.0 Universal Public Domain Dedication"],
    "gpl": [
        "Licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

Templates = Mapping[str, Sequence[str]]


def _tokenize(template: str) -> list[str]:
    return re.findall(WORD_PATTERN, template.encode().lower().decode())


def _build_vocabulary(templates: Templates) -> list[str]:
    return sorted(
        {token for texts in templates.values() for token in _tokenize(" ".join(texts))}
    )


def _string_array_literal(values: Iterable[str]) -> Column:
    return lit(list(values)).cast("array<string>")


def containment_join(
    blocks: DataFrame,
    templates: Templates = TEMPLATES,
    threshold: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Join each block to every template with a containment of at least ``threshold``.

    Containment is the fraction of the template's distinct tokens that appear in the block.
    ``blocks`` must have a ``key`` and distinct ``tokens``, and is scanned twice. Returns one row
    per match with ``key``, ``label``, ``template`` and ``containment``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    vocabulary = _build_vocabulary(templates)
    # Out-of-vocabulary tokens add no overlap, and dropping them lets the filters prune far more.
    filtered = blocks.select(
        "key", F.filter("tokens", lambda token: token.isin(vocabulary))
    )
    filtered = filtered.toDF("key", "tokens")
    counts = dict(filtered.select(explode("tokens")).groupBy("col").count().collect())
    tokens_by_freq = sorted(vocabulary, key=lambda token: -counts.get(token, 0))
    index, min_overlap = _build_prefix_index(
        blocks.sparkSession, templates, tokens_by_freq, threshold
    )

    order = _string_array_literal(tokens_by_freq)
    token_ranks = transform(
        "tokens", lambda token: array_position(order, token).cast("int")
    )
    ranked = filtered.filter(size("tokens") >= min_overlap).select(
        "key",
        sort_array(token_ranks, asc=False).alias("held"),
        size("tokens").alias("size"),
    )
    prefix = F.slice("held", 1, col("size") - min_overlap + 1)
    probes = ranked.select("*", posexplode(prefix).alias("position", "rarity"))

    # A match is emitted at its rarest shared token, so all overlap is at or after that position.
    length_filter = col("size") >= col("needed")
    positional_filter = col("size") - col("position") >= col("needed")
    candidates = probes.join(broadcast(index), "rarity").filter(
        length_filter & positional_filter
    )
    overlap = array_intersect("held", "wanted")
    is_match = (size(overlap) >= col("needed")) & (array_max(overlap) == col("rarity"))
    containment = (size(overlap) / size("wanted")).alias("containment")
    return candidates.filter(is_match).select("key", "label", "template", containment)


def _build_prefix_index(
    spark: SparkSession,
    templates: Templates,
    tokens_by_freq: list[str],
    threshold: float,
) -> tuple[DataFrame, int]:
    """Build an inverted index of each template's rarest tokens; a match must contain at least one.

    Also returns the minimum required overlap across all templates.
    """
    token_ranks = {token: rank for rank, token in enumerate(tokens_by_freq, start=1)}
    rows, min_overlaps = [], []
    for label, texts in templates.items():
        for text in texts:
            ranks = sorted(
                {token_ranks[token] for token in _tokenize(text)}, reverse=True
            )
            min_overlaps.append(
                min_overlap := math.ceil(Fraction(str(threshold)) * len(ranks))
            )
            prefix = ranks[: len(ranks) - min_overlap + 1]
            rows += [(rank, label, text, ranks, min_overlap) for rank in prefix]
    if not min_overlaps or not all(min_overlaps):
        raise ValueError("There must be a template, and each must have a word.")
    index = spark.range(1).select(
        inline(array(*(struct(*map(lit, row)) for row in rows)))
    )
    return index.toDF("rarity", "label", "template", "wanted", "needed"), min(
        min_overlaps
    )


def _find_phrase_matches(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the ``start`` and ``label`` of every exact phrase match in ``words``."""

    def match_phrase(phrase: list[str], label: str) -> Column:
        def match_at(word: Column, start: Column) -> Column:
            is_match = F.slice(words, start + 1, len(phrase)) == _string_array_literal(
                phrase
            )
            match = struct(start.cast("long").alias("start"), lit(label).alias("label"))
            return when((word == phrase[0]) & is_match, match)

        matches = array_compact(transform(words, match_at))
        return when(array_contains(words, phrase[0]), matches).otherwise(no_matches)

    no_matches = array().cast("array<struct<start: long, label: string>>")
    return concat(
        no_matches,
        *(match_phrase(_tokenize(text), label) for text, label in phrases.items()),
    )


def _extract_text_features(
    docs: DataFrame, phrases: Mapping[str, str], templates: Templates
) -> DataFrame:
    """Extract each document's word count, phrase matches and per-block template tokens."""
    vocabulary = _build_vocabulary(templates)
    lowercased = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    blocks = transform(
        split(lowercased, BLOCK_END_PATTERN),
        lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0),
    )

    def extract_template_tokens(block: Column) -> Column:
        return array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    tokenized = docs.select("doc_id", blocks.alias("blocks")).withColumn(
        "words", flatten("blocks")
    )
    return tokenized.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        size("words").cast("long").alias("n_words"),
        _find_phrase_matches(col("words"), phrases).alias("places"),
        transform("blocks", extract_template_tokens).alias("blocks"),
    )


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Templates = TEMPLATES,
    threshold: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return ``doc_id`` and the detected licenses for every row. Only A-Z are lowercased.

    - ``n_words`` and ``n_base``: the word count and the number of phrase matches.
    - ``first_word`` and ``last_word``: the zero-based word offsets at which the first and last
      phrase matches start, or null if there are none.
    - ``base_labels``: labels of matched phrases. ``labels`` also includes matched templates. Both
      are deduplicated, sorted and comma-separated. A variant may also get its family's label.
    - ``score``: 1 if a phrase matches, otherwise the highest containment of any match, or 0.
    - ``notice_blocks``: zero-based indices of the blocks that match a template.

    Null or empty text has no words or labels, and long text is not truncated. Duplicate rows and
    null IDs are preserved. Other columns are ignored, and empty input produces empty output.
    """
    features = stored(
        _extract_text_features(docs, phrases, templates), "license-blocks"
    )
    blocks = features.select("row", posexplode("blocks").alias("block", "tokens"))
    keyed_blocks = blocks.select(struct("row", "block").alias("key"), "tokens")
    matches = containment_join(keyed_blocks, templates, threshold).groupBy("key.row")
    matches_per_row = matches.agg(
        collect_set("label").alias("matched"),
        F.max("containment").alias("best"),
        array_sort(collect_set("key.block")).alias("notice_blocks"),
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    base_labels = col("places.label")
    return features.join(matches_per_row, "row", "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        format_labels(base_labels).alias("base_labels"),
        format_labels(concat(base_labels, coalesce("matched", array()))).alias(
            "labels"
        ),
        greatest(signum(size("places")), col("best")).alias("score"),
        coalesce("notice_blocks", array()).alias("notice_blocks"),
    )
