"""Licence notices in texts, found with a suffix automaton of all known notices.

The automaton holds every run of words of every notice. A text streams through it once, and at each word it tells the
longest run that ends there and where that run stands in the notices (the text's matching statistics). Long runs that
follow each other in the text and in a notice are chained into one span, so a notice with some changed words is found too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrend.llm.license_texts import PHRASES, TEMPLATES
from snaptrend.llm.words import byte_table, split_words, text_runs

# Words of the runs that are chained, and most words of the text between two of them.
LEAST_RUN = 3
MOST_GAP = 8
# Share of a notice's words that a span must cover.
LEAST_COVERED = 0.75

# Words hold digits, letters and everything beyond ASCII.
TABLE = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


class SuffixAutomaton:
    """All runs of words of several lists of words. State 0 stands for no word."""

    def __init__(self, texts: Sequence[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        for text in texts:
            last = 0
            for word in text:
                last = self._grown(last, word)
        # the places (text, end) where the runs of each state stand
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for number, text in enumerate(texts):
            state = 0
            for end, word in enumerate(text, 1):
                state = suffix = self.next[state][word]
                while suffix > 0:
                    self.places[suffix].append((number, end))
                    suffix = self.link[suffix]

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _grown(self, last: int, word: int) -> int:
        """The state of ``last``'s longest run with ``word`` after it."""
        if word in self.next[last]:
            return self._fitting(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._fitting(state, word)
        return new

    def _fitting(self, state: int, word: int) -> int:
        """The state after ``state`` and ``word``, split if it also has longer runs that end elsewhere."""
        known = self.next[state][word]
        if self.length[known] == self.length[state] + 1:
            return known
        short = self._state(self.length[state] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = short
        while state >= 0 and self.next[state].get(word) == known:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def longest_runs(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """For each word the length and the state of the longest known run that ends there."""
        state, length = 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            yield length, state


@dataclass(slots=True)
class Chain:
    """Runs in order: the text's words from start to end, the word of the notice that is reached, and those covered."""

    start: int
    end: int
    reached: int
    covered: int
    extended: bool = False


class Notices:
    """Licence notices and phrases, ready to be looked for."""

    def __init__(self, templates: Sequence[tuple[str, str]], phrases: Sequence[tuple[str, str]]):
        self.labels = [label for label, _ in [*templates, *phrases]]
        texts = [text.encode().translate(TABLE).split() for _, text in [*templates, *phrases]]
        self.ids = {word: i for i, word in enumerate(sorted({word for text in texts for word in text}))}
        coded = [[self.ids[word] for word in text] for text in texts]
        self.lengths, self.templates = [len(text) for text in coded], len(templates)
        self.automaton = SuffixAutomaton(coded)
        self.pairs = np.zeros((len(self.ids) + 1,) * 2, dtype=bool)  # words that stand together; the last is any other word
        for text in coded:
            self.pairs[text[:-1], text[1:]] = True
        self.phrases = [self._phrases(state) for state in range(len(self.automaton.next))]

    def _phrases(self, state: int) -> list[int]:
        """Phrases that are whole at the end of a state's longest run."""
        found = set()
        while state > 0:
            longest = self.automaton.length[state]
            found |= {n for n, end in self.automaton.places[state] if n >= self.templates and end == self.lengths[n] <= longest}
            state = self.automaton.link[state]
        return sorted(found)

    def spans(self, words: np.ndarray) -> tuple[list[tuple[int, int, int, float]], float]:
        """Spans (notice, start, end, share of the notice) in numbered words, and the largest share met at all."""
        found, ended, chains = [], [], defaultdict(list)
        for start, end in _stretches(self.pairs[words[:-1], words[1:]]):
            runs = [*self.automaton.longest_runs(words[start:end].tolist()), (0, 0)]
            for i, (length, state) in enumerate(runs[:-1], start + 1):
                found += [(n, i - self.lengths[n], i, 1.0) for n in self.phrases[state] if self.lengths[n] <= length]
                if length >= LEAST_RUN and runs[i - start][0] <= length:
                    ended += self._chain(chains, i - length, i, state)
        ended += [(n, chain) for n, some in chains.items() for chain in some if not chain.extended]
        shares = sorted((n, chain.start, chain.end, chain.covered / self.lengths[n]) for n, chain in ended)
        largest = max([share for *_, share in [*found, *shares]], default=0.0)
        kept: list[tuple[int, int, int, float]] = []
        for span in shares:
            if span[3] >= LEAST_COVERED:
                if kept and kept[-1][0] == span[0] and kept[-1][2] > span[1]:  # two chains over the same words
                    kept[-1] = max(kept[-1], span, key=lambda s: s[3])
                else:
                    kept.append(span)
        return found + kept, largest

    def _chain(self, chains: dict[int, list[Chain]], start: int, end: int, state: int) -> list[tuple[int, Chain]]:
        """Adds a run of the text to the best open chain of each place in a notice; returns the chains that are over."""
        places, over = defaultdict(list), []
        for n, at in self.automaton.places[state]:
            if n < self.templates:
                places[n].append(at)
        for n, ends in places.items():
            over += [(n, chain) for chain in chains[n] if start - chain.end > MOST_GAP and not chain.extended]
            near = [chain for chain in chains[n] if start - chain.end <= MOST_GAP]
            chains[n] = list(near)
            for at in ends:
                new, best = Chain(start, end, at, end - start), None
                for chain in near:
                    if 0 < at - chain.reached <= end - start + MOST_GAP:
                        covered = chain.covered + min(end - start, end - chain.end, at - chain.reached)
                        if covered > new.covered:
                            new, best = Chain(chain.start, end, at, covered), chain
                if best:
                    best.extended = True
                chains[n].append(new)
        return over


def _stretches(joined: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of every stretch of two or more words in which each pair of neighbours is ``joined``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
    return [(start, end + 1) for start, end in edges.reshape(-1, 2).tolist()]


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, phrases: Sequence[tuple[str, str]] = PHRASES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence spans of every document: the id column, n_words, spans and score.

    ``spans`` has label, start and end (words from 0, end exclusive), share (of the notice's words, in order and with
    small gaps) and phrase (whether it is one of ``phrases``, which must stand there whole), by start. ``score`` is
    the largest share of any notice in the text, also of one too small for a span. Words are compared without regard
    to the case of a-z. Null and empty texts have no words, no spans and score 0; repeated rows come back each.
    """
    shared = docs.sparkSession.sparkContext.broadcast((list(templates), list(phrases)))  # some pages of text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = Notices(*shared.value)
        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64()), ("phrase", pa.bool_())]))
        for batch in batches:
            for part in text_runs(batch, "text"):
                ids, words, per_text = split_words(part.column("text"), TABLE)
                known = np.array([notices.ids.get(word, len(notices.ids)) for word in words], dtype=np.int64)
                spans, scores, ends = [], [], np.cumsum(per_text)
                for start, end in zip((ends - per_text).tolist(), ends.tolist()):
                    found, score = notices.spans(known[ids[start:end]]) if end > start else ([], 0.0)
                    scores.append(score)
                    spans.append([(notices.labels[n], a, b, share, n >= notices.templates) for n, a, b, share in sorted(found, key=lambda s: s[1:3])])
                named = [[dict(zip(("label", "start", "end", "share", "phrase"), span)) for span in own] for own in spans]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(per_text), pa.array(named, kind), pa.array(scores, pa.float64())], ["id", "n_words", "spans", "score"])

    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    span = "struct<label: string, start: long, end: long, share: double, phrase: boolean>"
    return narrow.mapInArrow(run, f"id {kind}, n_words long, spans array<{span}>, score double").withColumnRenamed("id", id_column)
