"""Licence detection by an exact set-containment join of text blocks and notice templates. Pure Spark SQL.

Tokens are sorted by ascending document frequency. To match a template, a block must contain one of the template's
first few tokens (prefix filter), have enough tokens in total (length filter), and have enough remaining after the
first shared token (positional filter), as in Xiao, Wang, Lin and Yu (WWW 2008). The filters have no false negatives.
"""

from __future__ import annotations

import functools
import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.llm.runtime import ROW_KEY, row_key, checkpoint_and_cleanup, sanitized_text
from celeiro.operators.frames import with_optimizer_barrier, small_table
from celeiro.operators.joins import lookup_join

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maps licence names, matched as consecutive words, to their labels.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# (label, sentence) pairs taken from published licence texts and standard notices.
LICENSE_TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    ("gpl", "under the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("gfdl", "under the terms of the GNU Free Documentation License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    ("epl", "under the terms of the Eclipse Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "CC0 1.0 Universal"),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("all-rights-reserved", "All rights reserved"),
)

_PREFIX_INDEX_SCHEMA = """token int, template_left int, template int, label string, template_tokens array<int>, required int,
    word_pairs array<string>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    threshold_percent: int = 90,
    stride: int = 24,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions`` of ``LICENSE_PHRASES`` and template ``matches``, ignoring case.

    A mention has ``start`` (a zero-based word offset) and ``label``. A match is a block containing at least
    ``threshold_percent`` of a template's distinct words, and has ``start``, ``label``, ``template`` (its index in
    ``templates``), ``containment`` and ``adjacency`` (the fraction of the template's word bigrams found in the block).
    Both arrays are sorted, and are empty for empty texts. Blocks are ``2 * stride`` words long and start every
    ``stride`` words. The stride is raised to at least the longest template's length, so each notice fits in one block.
    """
    template_words = [re.findall(WORD_PATTERN, text.lower()) for _, text in templates]
    if not template_words or not all(template_words):
        raise ValueError("there must be a template, and every template needs a word")
    vocabulary = sorted({token for tokens in template_words for token in tokens})
    stride = max(stride, *map(len, template_words))

    words = F.regexp_extract_all(F.lower(sanitized_text()), F.lit(WORD_PATTERN), 0)
    texts = with_optimizer_barrier(
        docs.select(F.col("doc_id").cast("long"), *row_key(), words.alias("words")),
        "words",
    )
    summary_cols = {
        "n_words": F.size("words").cast("long"),
        "mentions": F.sort_array(
            F.concat(
                *(
                    _find_mentions(phrase, label)
                    for phrase, label in LICENSE_PHRASES.items()
                )
            )
        ),
        "known": F.array_intersect("words", F.lit(vocabulary)),
    }
    summaries = checkpoint_and_cleanup(
        texts.withColumns(summary_cols).drop("words"), "license-mentions"
    )
    # Collect document frequencies for template words only; other words cannot affect containment.
    doc_frequency = dict(
        summaries.select(F.explode("known").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    token_order = sorted(vocabulary, key=lambda token: doc_frequency.get(token, 0))

    index = _build_prefix_index(
        [label for label, _ in templates],
        template_words,
        token_order,
        threshold_percent,
    )
    blocks = _build_candidate_blocks(
        texts,
        stride,
        token_order,
        prefix_tokens=sorted({token_order[entry[0]] for entry in index}),
    )
    match = F.struct("start", "label", "template", "containment", "adjacency")
    block_matches = _match_templates(
        blocks, small_table(docs.sparkSession, index, _PREFIX_INDEX_SCHEMA)
    )
    doc_matches = block_matches.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set(match)).alias("all")
    )
    joined = summaries.join(doc_matches, ROW_KEY, "left")
    return joined.select(
        "doc_id", "n_words", "mentions", F.coalesce("all", F.array()).alias("matches")
    )


def _find_mentions(phrase: str, label: str) -> Column:
    terms, words = phrase.split(), F.col("words")
    has_all_terms = functools.reduce(
        operator.and_, (F.array_contains(words, term) for term in reversed(terms))
    )
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda start: F.slice(words, start + 1, len(terms)) == F.lit(terms),
    )
    mentions = F.transform(
        starts,
        lambda start: F.struct(
            start.cast("long").alias("start"), F.lit(label).alias("label")
        ),
    )
    return F.when(has_all_terms, mentions).otherwise(F.array())


def _build_prefix_index(
    labels: list[str],
    template_words: list[list[str]],
    token_order: list[str],
    threshold_percent: int,
) -> list[tuple]:
    """Build one index row per token in each template's prefix. Token ids are positions in ``token_order``."""
    token_to_id = {token: position for position, token in enumerate(token_order)}
    rows = []
    for template_id, (label, words) in enumerate(
        zip(labels, template_words, strict=True)
    ):
        tokens = sorted({token_to_id[word] for word in words})
        min_overlap = max(-(-threshold_percent * len(tokens) // 100), 1)
        prefix = tokens[: len(tokens) - min_overlap + 1]
        bigrams = [
            f" {' '.join(words[start : start + 2])} "
            for start in range(max(len(words) - 1, 1))
        ]
        rows += [
            (token, len(tokens) - k, template_id, label, tokens, min_overlap, bigrams)
            for k, token in enumerate(prefix)
        ]
    return rows


def _build_candidate_blocks(
    texts: DataFrame, stride: int, token_order: list[str], prefix_tokens: list[str]
) -> DataFrame:
    """Return the blocks that contain a template prefix token, with their token ids in ascending order."""
    has_prefix_token = F.arrays_overlap("words", F.lit(prefix_tokens))
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - stride - 1, F.lit(0)), F.lit(stride)
    )
    block_structs = F.transform(
        starts,
        lambda start: F.struct(
            start.cast("long").alias("start"),
            F.slice("words", start + 1, 2 * stride).alias("words"),
        ),
    )
    blocks = (
        texts.filter(has_prefix_token)
        .select(*ROW_KEY, F.inline_outer(block_structs))
        .filter(has_prefix_token)
    )
    sorted_tokens = F.array_intersect(F.lit(token_order), "words")
    token_ids = F.transform(
        sorted_tokens,
        lambda token: (F.array_position(F.lit(token_order), token) - 1).cast("int"),
    )
    return with_optimizer_barrier(
        blocks.select(*ROW_KEY, "start", "words", token_ids.alias("tokens")), "tokens"
    )


def _match_templates(blocks: DataFrame, index: DataFrame) -> DataFrame:
    probes = blocks.select("*", F.posexplode("tokens").alias("place", "token"))
    min_overlap = F.col("required")
    shared_tokens = F.array_intersect("tokens", "template_tokens")
    length_filter = F.size("tokens") >= min_overlap
    positional_filter = (
        F.least(F.size("tokens") - F.col("place"), "template_left") >= min_overlap
    )
    candidates = lookup_join(probes, index, ["token"]).filter(
        length_filter & positional_filter
    )
    verified = candidates.filter(F.size(shared_tokens) >= min_overlap)
    block_text = F.concat_ws(" ", F.lit(""), "words", F.lit(""))
    matched_bigrams = F.filter(
        "word_pairs", lambda bigram: F.contains(block_text, bigram)
    )
    scored = verified.withColumn(
        "containment", F.size(shared_tokens) / F.size("template_tokens")
    )
    return scored.withColumn(
        "adjacency", F.size(matched_bigrams) / F.size("word_pairs")
    )
