"""License scan by a positional index of rare words.

Every license template is a list of words with phrases that must occur. An index
holds the places of its words, and how many of the scanned documents have each. For a
template that shares most of its words with a document, the rarest shared ones are
looked up. Their places in both propose where the template would start; the proposals
may drift a little, as words may be added or missing. Where enough of them agree, the
words are aligned, and the label is given only if the template's key phrases stand
there. Of finds in the same place the closest wording counts.

Short phrases (``PHRASES``) are templates too: all their words must match, and
every place is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.llm.corpus import read_table, utf8

# Phrases and the license each one names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Usual wording of public licenses: label, text, phrases that must be in it.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files", ["permission is hereby granted", "free of charge"]),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
     ["in compliance with the license"]),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3", ["gnu general public license version 3"]),
    ("gpl-3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 "
              "of the License", ["gnu general public license", "version 3"]),
    ("gpl-2", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 "
              "of the License", ["gnu general public license", "version 2"]),
    ("lgpl-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
                 "version 2.1 of the License", ["gnu lesser general public license", "version 2 1"]),
    ("lgpl-3", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either "
               "version 3 of the License", ["gnu lesser general public license", "version 3"]),
    ("agpl-3", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either "
               "version 3 of the License", ["gnu affero general public license", "version 3"]),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     ["creative commons attribution", "international"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
     ["permission to use copy modify", "is hereby granted"]),
    ("unlicense", "This is free and unencumbered software released into the public domain", ["free and unencumbered software", "public domain"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met", ["source and binary forms", "conditions are met"]),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution ShareAlike", ["creative commons attribution sharealike"]),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     ["mozilla public license v 2"]),
]

# Rare words that a template is found by, and the share of its words that must match.
ANCHORS = 6
MIN_MATCH = 0.8
# Words added or missing between rare words that still count as one place.
DRIFT = 3

_SPLIT = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The text's words: runs of ASCII letters in lower case, digits and all
    characters outside ASCII."""
    return utf8(text).lower().translate(_SPLIT).split()


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    # Key phrases, each a tuple of words.
    required: tuple[tuple[bytes, ...], ...]
    exact: bool

    @classmethod
    def of(cls, label: str, text: str, required: list[str], exact: bool = False) -> Template:
        return cls(label, tuple(words_of(text)), tuple(tuple(words_of(p)) for p in required), exact)


def all_templates() -> list[Template]:
    return ([Template.of(label, phrase, [phrase], exact=True) for phrase, label in PHRASES.items()]
            + [Template.of(*t) for t in TEMPLATES])


def _phrase(words: tuple[bytes, ...]) -> re.Pattern[bytes]:
    """The words one after the other, with at most one more between two of them."""
    return re.compile(b" " + rb" (?:\S+ )?".join(map(re.escape, words)) + b" ")


class RareWordIndex:
    """Places of every template's words, rarest first."""

    def __init__(self, templates: list[Template], documents_with: dict[bytes, int]):
        self._phrases: dict[bytes, list[tuple[Template, int]]] = {}
        self._texts: list[tuple[Template, dict[bytes, list[int]], list[re.Pattern[bytes]]]] = []
        for template in templates:
            places: dict[bytes, list[int]] = {}
            for word in sorted(set(template.words), key=lambda w: (documents_with.get(w, 0), w)):
                places[word] = [at for at, w in enumerate(template.words) if w == word]
            if template.exact:
                rarest = next(iter(places))
                self._phrases.setdefault(rarest, []).extend((template, at) for at in places[rarest])
            else:
                self._texts.append((template, places, [_phrase(p) for p in template.required]))
        self._words = frozenset(self._phrases).union(*(places for _, places, _ in self._texts))

    def matches(self, words: list[bytes]) -> Iterator[tuple[Template, int, float]]:
        """Template, first word and share of matching words of every find."""
        present = self._words.intersection(words)
        near = [(template, [w for w in places if w in present][:ANCHORS], places, required) for template, places, required in self._texts
                if len(present.intersection(places)) >= MIN_MATCH * len(places)]
        wanted = present.intersection(self._phrases).union(*(rare for _, rare, _, _ in near))
        if not wanted:
            return
        where: dict[bytes, list[int]] = {}
        for at, word in enumerate(words):
            if word in wanted:
                where.setdefault(word, []).append(at)
        starts = {(at - place, template) for w in wanted for template, place in self._phrases.get(w, ()) for at in where[w] if at >= place}
        yield from ((t, start, 1.0) for start, t in starts if tuple(words[start : start + len(t.words)]) == t.words)
        # Of finds that overlap the closest wording counts.
        taken: list[tuple[int, int]] = []
        for share, start, end, template in sorted(_aligned(words, near, where), key=lambda f: (-f[0], f[1], f[3].label)):
            if all(end <= a or b <= start for a, b in taken):
                taken.append((start, end))
                yield template, start, share


def _aligned(words: list[bytes], near: list, where: dict[bytes, list[int]]) -> Iterator[tuple[float, int, int, Template]]:
    """Share of matching words, start and end of the places where a template's rare
    words stand about as far apart as in the template."""
    for template, rare, places, required in near:
        starts = sorted(at - place for w in rare for at in where[w] for place in places[w])
        size, needed, first = len(template.words), (len(rare) + 1) // 2, 0
        while first + needed <= len(starts):
            low, high = starts[first], starts[first + needed - 1]
            if high - low > DRIFT:
                first += 1
                continue
            begin = max(0, low - DRIFT)
            there = words[begin : high + size + DRIFT]
            blocks = SequenceMatcher(None, template.words, there, autojunk=False).get_matching_blocks()[:-1]
            if blocks:
                start, end = blocks[0].b, blocks[-1].b + blocks[-1].size
                share = sum(x.size for x in blocks) / max(size, end - start)
                joined = b" " + b" ".join(there[start:end]) + b" "
                if share >= MIN_MATCH and all(p.search(joined) for p in required):
                    yield share, begin + start, begin + end, template
            first = bisect_right(starts, high + DRIFT)


def count_documents_with(docs: DataFrame, vocabulary: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """In how many documents each word of the vocabulary occurs, over all
    documents. Tasks return one row per word of the vocabulary at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(vocabulary.intersection(words_of(text)))
        if seen:
            yield pd.DataFrame({"word": [w.decode() for w in seen], "n": list(seen.values())})

    parts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return {r[0].encode(): r[1] for r in parts.groupBy("word").agg(F.sum("n")).collect()}


RESULT = """n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double,
            matches array<struct<label:string,word:long,score:double>>"""


def scan(docs: DataFrame, templates: list[Template] | None = None, text_col: str = "text", out: str = "licenses") -> DataFrame:
    """All columns of ``docs`` and a struct ``out``:

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, smallest
    and largest first word of the places where a phrase stands; ``base_labels``
    and ``labels``: licenses found by phrases and by any template, sorted and
    joined by commas; ``score``: the best template's share of matching words;
    ``matches``: every find. Null and empty texts have no words and no finds.
    A column already named ``out`` is replaced.
    """
    templates = templates or all_templates()
    index = RareWordIndex(templates, count_documents_with(docs, {w for t in templates for w in t.words}, text_col))

    def row(text: str | None) -> tuple:
        words = words_of(text)
        found = list(index.matches(words))
        places = [start for template, start, _ in found if template.exact]
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted({t.label for t, _, _ in found if t.exact})), ",".join(sorted({t.label for t, _, _ in found})),
                max((share for _, _, share in found), default=0.0),
                [{"label": t.label, "word": start, "score": share} for t, start, share in found])

    names = re.findall(r"(\w+) (?:long|string|double|array)", RESULT)

    @F.pandas_udf(RESULT)
    def licenses(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = pd.DataFrame([row(t) for t in texts], columns=names)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(out, licenses.asNondeterministic()(F.col(text_col)))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    found = scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(f"licenses.{c}" for c in
                                    ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")))
