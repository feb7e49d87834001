"""Licence scan: fixed phrases, and an exact set-similarity join with notice templates.

A text block (a sentence or paragraph, over line breaks) matches a template if it holds at least a given share
of the template's distinct words, among them those that tell its licence from others.  Template words are ordered from rare to frequent over
all documents.  A matching block must hold one of the first ``size - needed + 1`` words
(prefix filter), enough words in all (length filter), and of the words up to a position in
that order so many that those behind it can still fill the threshold (positional
filter); only then are the full sets compared.  The filters never lose a match.

Templates are few and constant, so they travel inside the plan: no shuffle, and only
built-in functions.

Defined results: null and wordless texts have no words, places or labels and score 0.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCK_ENDS = r"\n\s*\n|[.!?;]\s+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Phrases whose consecutive words name a licence.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Usual wordings of licence notices, by label.
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
)

#: Words that tell a label's short notices from those of other licences: a block must hold
#: all of them that the template has.
MARKS = {"mit": "mit", "apache": "apache", "gpl": "general public", "cc-by-nc": "nc", "cc-by-sa": "sa"}

CONTAINMENT = 0.8


def _folded(text: str) -> Column:
    return F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _UPPER.lower())


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORDS), F.lit(0))


def _literals(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def document_frequencies(documents: DataFrame, words: list[str], text: str = "text") -> dict[str, int]:
    """In how many documents each of the given words occurs, over all documents."""
    found = documents.select(F.explode(F.array_intersect(_words(_folded(text)), _literals(words))).alias("word"))
    return {word: 0 for word in words} | {row.word: row["count"] for row in found.groupBy("word").count().collect()}


def _containment(blocks: Column, ordered: list[str], marks: list[str], threshold: float) -> Column:
    """The largest share of a template's words that one block with its marks holds, if it can reach the threshold."""
    needed = math.ceil(threshold * len(ordered) - 1e-9)
    probed = len(ordered) - needed + 1 + (needed - 1) // 2
    after = len(ordered) - probed  # words behind the probed positions, which may all be there
    rare, every = _literals(ordered[:probed]), _literals(ordered)

    def share(block: Column) -> Column:
        possible = (F.size(block) >= needed) & (F.size(F.array_intersect(rare, block)) + after >= needed)
        possible = functools.reduce(Column.__and__, (F.array_contains(block, mark) for mark in marks if mark in ordered), possible)
        return F.when(possible, F.size(F.array_intersect(every, block)) / F.lit(float(len(ordered))))

    return F.coalesce(F.array_max(F.transform(blocks, share)), F.lit(0.0))


def scan_licenses(documents: DataFrame, text: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  phrases: dict[str, str] = PHRASES, threshold: float = CONTAINMENT, marks: dict[str, str] = MARKS) -> DataFrame:
    """Add the column ``licenses`` to the documents.

    Its fields: ``n_words``; ``n_base``, the places where a phrase stands; ``first_word``
    and ``last_word``, the smallest and largest word position of these; ``base_labels``
    and ``labels``, sorted and comma-joined; ``score``, the best containment in a
    template, or 1 where a phrase stands.
    """
    token_sets = [(label, list(dict.fromkeys(template.split()))) for label, template in templates]
    frequency = document_frequencies(documents, sorted({w for _, words in token_sets for w in words}), text)
    token_sets = [(label, sorted(words, key=lambda w: (frequency[w], w))) for label, words in token_sets]
    prefixes = sorted({w for _, words in token_sets for w in words[:len(words) - math.ceil(threshold * len(words) - 1e-9) + 1]})

    folded, words = F.col("licenses.folded"), F.col("licenses.words")

    def places(phrase: str) -> Column:
        """Positions of the phrase's first word; texts without its last word are not searched."""
        *before, last = phrase.split()

        def stands(i: Column) -> Column:
            return functools.reduce(Column.__and__, (F.get(words, i - back) == word for back, word in enumerate(reversed(before), 1)), F.lit(True))

        ends = F.filter(F.transform(words, lambda w, i: F.when(w == last, i)), lambda i: i.isNotNull())
        starts = F.transform(F.filter(ends, stands), lambda i: (i - len(before)).cast("long"))
        return F.when(F.contains(folded, F.lit(last)), starts).otherwise(F.array().cast("array<bigint>"))

    holds_prefix = rf"(?<![^\x00-\x2F\x3A-\x60\x7B-\x7F])({'|'.join(prefixes)})(?![^\x00-\x2F\x3A-\x60\x7B-\x7F])"
    blocks = F.when(
        F.arrays_overlap(words, _literals(prefixes)),
        F.transform(F.filter(F.split(folded, _BLOCK_ENDS), lambda b: b.rlike(holds_prefix)), lambda b: F.array_distinct(_words(b))),
    ).otherwise(F.array().cast("array<array<string>>"))

    def labels_of(named: list[tuple[str, Column]]) -> Column:
        return F.filter(F.array(*(F.when(found, F.lit(label)) for label, found in named)), lambda x: x.isNotNull())

    def joined(labels: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))

    out = F.col("licenses")
    base = labels_of([(label, F.size(out["starts"][k]) > 0) for k, label in enumerate(phrases)])
    similar = labels_of([(label, out["shares"][k] >= threshold - 1e-9) for k, (label, _) in enumerate(token_sets)])
    every = F.flatten(out["starts"])
    return (
        documents
        .withColumn("licenses", F.struct(_folded(text).alias("folded")))
        .withColumn("licenses", F.struct(folded.alias("folded"), _words(folded).alias("words")))
        .withColumn("licenses", F.struct(F.size(words).cast("long").alias("n_words"), F.array(*map(places, phrases.values())).alias("starts"), blocks.alias("blocks")))
        .withColumn("licenses", F.struct(out["n_words"].alias("n_words"), out["starts"].alias("starts"),
                                         F.array(*(_containment(out["blocks"], t, marks.get(label, "").split(), threshold) for label, t in token_sets)).alias("shares")))
        .withColumn("licenses", F.struct(
            out["n_words"].alias("n_words"),
            F.size(every).cast("long").alias("n_base"),
            F.array_min(every).alias("first_word"),
            F.array_max(every).alias("last_word"),
            joined(base).alias("base_labels"),
            joined(F.concat(base, similar)).alias("labels"),
            F.when(F.size(every) > 0, 1.0).otherwise(F.array_max(out["shares"])).alias("score"))))
