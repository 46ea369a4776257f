"""License scans: template text matched with a suffix automaton of words.

The templates are whole license texts (in the folder license_texts), headers and
one-line notices.  Their words form one generalised suffix automaton.  A
document streams through it once.  At each word the automaton gives the longest
run ending there that stands in some template (the matching statistics).  Long
runs are chained in order through one template at a time.  A chain shows the
license if it covers most of the template, or a passage of it almost word for
word.  Where chains overlap, the one that covers most words counts.  Fixed
phrases name a license on their own.

The automaton has at most two states per template word, so every task can hold it.
"""

from __future__ import annotations

import pkgutil
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.text import plain_words
from cardflow.sources.tables import read_table

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Whole texts, by the label they give.
TEXTS = {"mit": "mit", "apache-2.0": "apache", "gpl-2.0": "gpl", "gpl-3.0": "gpl",
         "lgpl-2.1": "lgpl", "lgpl-3.0": "lgpl", "bsd-2-clause": "bsd", "bsd-3-clause": "bsd",
         "mpl-2.0": "mpl", "epl-2.0": "epl", "isc": "isc", "unlicense": "unlicense", "cc0-1.0": "cc0"}

# Notices and headers as projects print them, by the label they give.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
               "this file except in compliance with the License. You may obtain a copy of the "
               "License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the "
             "terms of the GNU Lesser General Public License as published by the Free Software "
             "Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("epl", "This program and the accompanying materials are made available under the terms of the "
            "Eclipse Public License 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
]

# A run counts from this many words; a template is found from this share of its words.
MIN_RUN = 3
MIN_COVERAGE = 0.8
# A passage of a template is found from this many words, if they are at least this
# share of the document's words from its first to its last.
MIN_PASSAGE = 20
MIN_DENSITY = 0.8
# Runs further apart than this many words of the document belong to different chains.
MAX_GAP = 20


def whole_texts() -> list[tuple[str, str]]:
    """(label, text) of every license text that comes with the package."""
    return [(label, pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode())
            for name, label in TEXTS.items()]


@dataclass
class SuffixAutomaton:
    """Recognises every run of words that stands in one of the texts."""

    step: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    # Where a state's runs end: the last word's place in each text that has them.
    ends: list[dict[int, int]] = field(default_factory=lambda: [{}])

    def _state(self, length: int, link: int, step: dict[bytes, int]) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.step) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state that ``word`` leads to from ``state``, holding no longer runs than that."""
        old = self.step[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, self.link[old], dict(self.step[old]))
        self.link[old] = new
        while state >= 0 and self.step[state].get(word) == old:
            self.step[state][word] = new
            state = self.link[state]
        return new

    def add(self, number: int, words: list[bytes]) -> None:
        last = 0
        for place, word in enumerate(words):
            if word in self.step[last]:
                last = self._split(last, word)
            else:
                new = self._state(self.length[last] + 1, 0, {})
                state = last
                while state >= 0 and word not in self.step[state]:
                    self.step[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new
            self.ends[last].setdefault(number, place)

    def finish(self) -> SuffixAutomaton:
        """Pass the places on to shorter runs, longest first."""
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__, reverse=True):
            for number, place in self.ends[state].items():
                if self.link[state] > 0:
                    self.ends[self.link[state]].setdefault(number, place)
        return self

    def long_runs(self, words: list[bytes], least: int) -> list[tuple[int, int, int]]:
        """(end, length, state) of each run of ``least`` words or more that can't grow rightwards."""
        runs, state, size = [], 0, 0
        step, link, length = self.step, self.link, self.length
        for i, word in enumerate(words):
            after = step[state].get(word)
            if after is None:
                if size >= least:
                    runs.append((i, size, state))
                while state >= 0 and word not in step[state]:
                    state = link[state]
                if state < 0:
                    state = size = 0
                    continue
                size, after = length[state], step[state][word]
            state, size = after, size + 1
        if size >= least:
            runs.append((len(words), size, state))
        return runs


def build_automaton(templates: list[tuple[str, str]]) -> tuple[SuffixAutomaton, list[int]]:
    """The automaton of all templates and their lengths in words."""
    automaton, sizes = SuffixAutomaton(), []
    for number, (_, text) in enumerate(templates):
        words = plain_words(text)
        automaton.add(number, words)
        sizes.append(len(words))
    return automaton.finish(), sizes


@dataclass(frozen=True)
class Chain:
    """Runs of one template in its order: document words first to last, and how many it covers."""

    template: int
    first: int
    last: int
    place: int  # of its last word in the template
    covered: int


def chain_runs(automaton: SuffixAutomaton, runs: list[tuple[int, int, int]]) -> list[Chain]:
    """For every run and template that has it, the chain ending there that covers most words.

    An overlap with what the chain has covered counts once.
    """
    chains: list[Chain] = []
    near: dict[int, list[Chain]] = {}  # per template, chains that a next run may continue
    for end, size, state in runs:
        for number, place in automaton.ends[state].items():
            best = Chain(number, end - size, end - 1, place, size)
            near[number] = [c for c in near.get(number, []) if end - size - c.last <= MAX_GAP]
            for c in near[number]:
                covered = c.covered + min(size, place - c.place, end - 1 - c.last)
                if place > c.place and covered > best.covered:
                    best = Chain(number, c.first, end - 1, place, covered)
            near[number].append(best)
            chains.append(best)
    return chains


def license_spans(chains: list[Chain], sizes: list[int]) -> list[Chain]:
    """The chains that show a license, in document order, without overlaps."""
    shown = [c for c in chains if c.covered >= MIN_COVERAGE * sizes[c.template]
             or c.covered >= max(MIN_PASSAGE, MIN_DENSITY * (c.last - c.first + 1))]
    spans: list[Chain] = []
    taken: set[int] = set()
    for c in sorted(shown, key=lambda c: (-c.covered, sizes[c.template], c.template, c.first)):
        if taken.isdisjoint(range(c.first, c.last + 1)):
            spans.append(c)
            taken.update(range(c.first, c.last + 1))
    return sorted(spans, key=lambda c: c.first)


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase's words stand in a row."""
    found = []
    for phrase, label in phrases.items():
        wanted = phrase.encode().split()
        at = -1
        while True:
            try:
                at = words.index(wanted[0], at + 1)
            except ValueError:
                break
            if words[at:at + len(wanted)] == wanted:
                found.append((at, label))
    return found


def scan_licenses(docs: DataFrame, text: str = "text", out: str = "license",
                  templates: list[tuple[str, str]] | None = None,
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Input rows plus column ``out``: phrase places, labels, best template coverage, and spans.

    Spans are label:first:last, comma-joined, with the first and last document
    word of each license text found.  Without ``templates``, all whole texts and
    notices are searched for.  A text without words, null included, has no labels and score 0.
    """
    templates = [*NOTICES, *whole_texts()] if templates is None else templates
    automaton, sizes = build_automaton(templates)
    names = [label for label, _ in templates]

    def scan_text(value: str | None) -> tuple:
        words = plain_words(value)
        places = phrase_places(words, phrases)
        starts = [at for at, _ in places]
        base = {label for _, label in places}
        chains = chain_runs(automaton, automaton.long_runs(words, MIN_RUN))
        spans = license_spans(chains, sizes)
        full = {names[c.template] for c in spans}
        return (len(words), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | full)),
                max((c.covered / sizes[c.template] for c in chains), default=0.0),
                ",".join(f"{names[c.template]}:{c.first}:{c.last}" for c in spans))

    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score",
               "spans"]
    kinds = ["bigint"] * 4 + ["string"] * 2 + ["double", "string"]

    @F.pandas_udf(f"struct<{', '.join(map(': '.join, zip(columns, kinds)))}>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([scan_text(x) for x in texts], columns=columns)
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(out, scan(text))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases, labels, score and spans of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "license.*")
