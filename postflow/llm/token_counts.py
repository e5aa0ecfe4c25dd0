"""Token counts by a finite-state transducer compiled from a SentencePiece vocabulary.

The transducer (``pieces``) reads characters. A transition carries how many
tokens the text's encoding gains, or loses where a longer piece takes the place
of several; the sum along a text's path is its token count.

Texts are cut into chunks of fixed length. A chunk's *map* says where it leads
from any state, and at what count; each entry is worked out once, when a text
first enters so. Behind the first place that no piece spans, state and count no
longer depend on the entry. Maps compose associatively, so a parallel prefix
scan (each map joined with the one 1, 2, 4, ... places before it) gives the
count at the end of every chunk, in time proportional to the text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.llm.pieces import MEMO_STATES, MEMO_WORDS, WORD_CHARS, PieceVocabulary

CHUNK_CHARS = 1 << 14


#: From the state before a chunk to the state behind it and the tokens gained.
ChunkMap = Callable[[int], tuple[int, int]]


def compose(first: ChunkMap, second: ChunkMap) -> ChunkMap:
    """The map of two neighbouring stretches of text."""

    @cache
    def both(entry: int) -> tuple[int, int]:
        middle, gained = first(entry)
        end, more = second(middle)
        return end, gained + more

    return both


class TokenCounter:
    def __init__(self, model: bytes):
        self.vocabulary = PieceVocabulary(model)
        self._words: dict[str, int] = {}

    def run(self, text: str, state: int = 0) -> tuple[int, int]:
        """State and tokens gained after ``text``."""
        vocabulary, total = self.vocabulary, 0
        moves = vocabulary.moves
        for char in text:
            move = moves[state].get(char)
            state, _, gain = move if move is not None else vocabulary.compile_move(state, char)
            total += gain
        return state, total

    def _word(self, segment: str) -> int:
        found = self._words.get(segment)
        if found is None:
            found = self.run(segment)[1]
            if len(segment) <= WORD_CHARS:
                if len(self._words) >= MEMO_WORDS:
                    self._words.clear()
                self._words[segment] = found
        return found

    def chunk_map(self, chunk: str) -> ChunkMap:
        head, *rest = self.vocabulary.cut(chunk)
        if not rest:
            return cache(lambda entry: self.run(head, entry))
        end, last = self.run(rest.pop())
        behind = sum(map(self._word, rest)) + last
        return cache(lambda entry: (end, self.run(head, entry)[1] + behind))

    def counts(self, text: str | None) -> list[int]:
        """Tokens of the text up to the end of each chunk; the last is its token count."""
        if len(self.vocabulary.states) >= MEMO_STATES:
            self.vocabulary.forget()
        normal = self.vocabulary.normalize(text)
        maps = [self.chunk_map(normal[at : at + CHUNK_CHARS]) for at in range(0, len(normal), CHUNK_CHARS)]
        step = 1
        while step < len(maps):
            maps = maps[:step] + [compose(maps[k - step], maps[k]) for k in range(step, len(maps))]
            step *= 2
        return [m(0)[1] for m in maps]


@lru_cache(maxsize=2)
def counter(model: bytes) -> TokenCounter:
    """One counter per worker and model, so that compiled states outlive a batch."""
    return TokenCounter(model)


def token_counts(text: Column, model: bytes) -> Column:
    """Tokens of each text up to the end of every ``CHUNK_CHARS`` normalised characters.

    The last entry is the token count, as the SentencePiece library gives it
    for a byte-pair ``model`` without added tokens. Null and empty texts have
    no chunk: an empty array.
    """

    @F.arrow_udf("array<int>")
    def count(texts: pa.Array) -> pa.Array:
        tokens = counter(model).counts
        return pa.array([tokens(t.as_py()) for t in texts], pa.list_(pa.int32()))

    return count(text)
