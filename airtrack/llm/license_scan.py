"""Finding license wording in texts by matching marked-up templates word for word.

All templates are compiled into one automaton over words.  An optional region adds a way around it, a replaceable one
a number of steps that any word takes.  The automaton is made deterministic state by state, as texts first reach them.
It runs only from words where two words in a row can begin a template, which numpy finds for whole blocks of texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from airtrack.llm.text_bytes import blocks, byte_view, word_hashes

MARKUP = re.compile(r"<<(beginOptional|endOptional|var;[^>]*)>>")
WORDS_OF_VAR = re.compile(r"words=(\d+)-(\d+)")

_ANY = -1
_OTHER = 0  # a word that stands in no template

FOUND = (
    "struct<n_words:bigint,covered_words:bigint,"
    "notices:array<struct<template:int,label:string,first_word:bigint,n_words:bigint>>>"
)


class TemplateAutomaton:
    """Recognises every template of a list of (label, marked-up text) pairs."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.labels = [label for label, _ in templates]
        self.moves: list[dict[int, set[int]]] = [defaultdict(set)]
        self.ways_round: list[set[int]] = [set()]
        self.ends: dict[int, int] = {}
        parts = [self._parts(text) for _, text in templates]
        vocabulary = np.unique(np.concatenate([p for each in parts for p in each if isinstance(p, np.ndarray)]))
        self.vocabulary = vocabulary
        for number, each in enumerate(parts):
            self._compile(number, each)
        self.states: dict[frozenset[int], int] = {}
        self.members: list[frozenset[int]] = []
        self.steps: list[dict[int, int]] = []
        self.accepts: list[tuple[int, ...]] = []
        self.dead = self._state(frozenset())
        self.start = self._state(self._closed({0}))
        if self.accepts[self.start] or any(_ANY in self.moves[m] for m in self.members[self.start]):
            raise ValueError("a template must begin with a mandatory word or an optional one, and have a mandatory one")
        self.openings = self._openings()

    @staticmethod
    def _parts(text: str) -> list:
        """Hashes of plain words, and markup as text."""
        out = []
        for k, part in enumerate(MARKUP.split(text)):
            if k % 2:
                out.append(part)
            elif len(words := word_hashes(*byte_view(pa.array([part])))[0]):
                out.append(words)
        return out

    def _new(self) -> int:
        self.moves.append(defaultdict(set))
        self.ways_round.append(set())
        return len(self.moves) - 1

    def _compile(self, number: int, parts: list) -> None:
        at, opened = self._new(), []
        self.ways_round[0].add(at)
        for part in parts:
            if isinstance(part, np.ndarray):
                for token in self.tokens(part):
                    new = self._new()
                    self.moves[at][int(token)].add(new)
                    at = new
            elif part == "beginOptional":
                opened.append(at)
            elif part == "endOptional":
                self.ways_round[opened.pop()].add(at)
            else:
                least, most = map(int, WORDS_OF_VAR.search(part).groups())
                leaving = []
                for k in range(most + 1):
                    if k >= least:
                        leaving.append(at)
                    if k < most:
                        new = self._new()
                        self.moves[at][_ANY].add(new)
                        at = new
                for earlier in leaving[:-1]:
                    self.ways_round[earlier].add(at)
        self.ends[at] = number

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the words that templates use, 0 for all others."""
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place + 1, _OTHER)

    def _closed(self, members: set[int]) -> frozenset[int]:
        todo, out = list(members), set(members)
        while todo:
            for other in self.ways_round[todo.pop()] - out:
                out.add(other)
                todo.append(other)
        return frozenset(out)

    def _state(self, members: frozenset[int]) -> int:
        if members not in self.states:
            self.states[members] = len(self.members)
            self.members.append(members)
            self.steps.append({})
            self.accepts.append(tuple(sorted(self.ends[m] for m in members if m in self.ends)))
        return self.states[members]

    def step(self, state: int, token: int) -> int:
        """The state after one more word, worked out at its first use."""
        found = self.steps[state].get(token)
        if found is None:
            reached: set[int] = set()
            for member in self.members[state]:
                moves = self.moves[member]
                reached |= moves.get(token, set()) | moves.get(_ANY, set())
            found = self.steps[state][token] = self._state(self._closed(reached))
        return found

    def _openings(self) -> np.ndarray:
        """Whether a template can begin with these two tokens in a row."""
        size = len(self.vocabulary) + 1
        out = np.zeros((size, size), bool)
        firsts = {token for member in self.members[self.start] for token in self.moves[member]}
        for first in firsts:
            after = self.step(self.start, first)
            if self.accepts[after] or any(_ANY in self.moves[m] for m in self.members[after]):
                out[first] = True
            for member in self.members[after]:
                for second in self.moves[member]:
                    out[first, second] = True
        return out

    def openings_in(self, tokens: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Places where a template can begin; ``last`` marks the last word of each text."""
        return np.flatnonzero(self.openings[tokens, np.where(last, _OTHER, np.append(tokens[1:], _OTHER))])

    def matches(self, tokens: np.ndarray, begin: int, end: int) -> list[tuple[int, int]]:
        """(template, number of words) of each template that matches from ``begin`` on, at its longest."""
        state, longest = self.start, {}
        for place in range(begin, end):
            state = self.step(state, int(tokens[place]))
            if state == self.dead:
                break
            for template in self.accepts[state]:
                longest[template] = place + 1 - begin
        return sorted(longest.items())


def scan_texts(texts: pa.Array, automaton: TemplateAutomaton) -> list[dict]:
    """Number of words, words inside matches and the matches of each text; a null text counts as empty."""
    out = []
    for data, starts in blocks(*byte_view(texts)):
        hashes, rows = word_hashes(data, starts)
        tokens = automaton.tokens(hashes)
        begins = np.searchsorted(rows, np.arange(len(starts))).tolist()
        found = [{"n_words": end - begin, "covered_words": 0, "notices": []} for begin, end in zip(begins, begins[1:])]
        covered_to = 0
        for begin in automaton.openings_in(tokens, np.append(rows[1:] != rows[:-1], True)[: len(rows)]).tolist():
            row = int(rows[begin])
            for template, length in automaton.matches(tokens, begin, begins[row + 1]):
                found[row]["notices"].append({
                    "template": template, "label": automaton.labels[template],
                    "first_word": begin - begins[row], "n_words": length,
                })
                found[row]["covered_words"] += max(0, begin + length - max(begin, covered_to))
                covered_to = max(covered_to, begin + length)
        out += found
    return out


def license_notices(text: Column, templates: Sequence[tuple[str, str]]) -> Column:
    """License wording in each text: ``n_words``, ``covered_words`` and ``notices``.

    Words are runs of ASCII letters and digits and of characters beyond ASCII; the case of A-Z is ignored.  A notice
    has the number of its template in ``templates``, its label, its first word (from 0) and its length in words.
    ``covered_words`` counts words that stand in any notice once.  A null or empty text has none of either.
    Overlapping and repeated notices are all listed.
    """
    templates = tuple(templates)
    kind = pa.struct([
        ("n_words", pa.int64()), ("covered_words", pa.int64()),
        ("notices", pa.list_(pa.struct([
            ("template", pa.int32()), ("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
        ]))),
    ])

    @F.arrow_udf(FOUND)
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = TemplateAutomaton(templates)
        for texts in batches:
            yield pa.array(scan_texts(texts, automaton), kind)

    return scanned(text)
