"""SentencePiece encoding and decoding of a text column by a streaming Viterbi search.

The search keeps, for each position of a window as long as the longest piece,
the one piece that can end there (see ``pieces``). Ids are committed as soon as
the paths back from all positions of the window meet in one boundary: whatever
follows, that boundary stays. Memory is thus bounded by the window, not by the
text. Segments that no piece can leave are searched on their own. Those of word
size fit the window as a whole: a batch's new ones are searched together, and remembered.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.llm.pieces import MEMO_STATES, SPACE, WORD_CHARS, PieceVocabulary

#: Remembered words are dropped beyond MEMO_BYTES, taking WORD_BYTES for what Python
#: needs for each beside its text and ids; pairs of pieces beyond MEMO_PAIRS.
MEMO_BYTES, WORD_BYTES, MEMO_PAIRS = 64 << 20, 220, 1 << 20
#: Bytes of that memory for each character of the texts worked on together, and new words searched at once.
BYTES_PER_CHAR, WORDS_TOGETHER = 64, 1 << 12


def committed(vocabulary: PieceVocabulary, text: str) -> Iterator[list[str]]:
    """The pieces of one normalised segment, given out as soon as they are certain."""
    moves, state, check = vocabulary.moves, 0, 4 * vocabulary.longest
    last: list[str] = []  # the last piece of the text up to each position not yet committed
    for at, char in enumerate(text, 1):
        move = moves[state].get(char)
        state, piece, _ = move if move is not None else vocabulary.compile_move(state, char)
        last.append(piece)
        if len(last) < check and at < len(text):
            continue
        # Paths lead back from every boundary at which a piece may still begin;
        # the furthest steps back until all stand on one boundary.
        ends = {len(last)} if at == len(text) else {len(last) - len(part) for part, _, _ in vocabulary.states[state]}
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(last[end - 1]))
        boundary = end = ends.pop()
        path = []
        while end > 0:
            path.append(last[end - 1])
            end -= len(last[end - 1])
        yield path[::-1]
        del last[:boundary]


class WordSearch:
    """The same search for many words at once, one array step for each character.

    Pieces are a tree of characters in sorted arrays. A word's open piece
    beginnings are nodes of the tree; where one ends a piece that holds after
    the survivor it began at, that is the survivor there.
    """

    #: Codes below OTHER are piece ids, those from there on characters outside the vocabulary.
    PIECE_BITS, CHAR_BITS = 20, 21
    OTHER, START = 1 << PIECE_BITS, (1 << 22) - 1

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.names = {i: piece for piece, i in vocabulary.ids.items()}
        parts = ["", *vocabulary.beginnings]
        number = {part: k for k, part in enumerate(parts)}
        edges = np.array([number[part[:-1]] << self.CHAR_BITS | ord(part[-1]) for part in parts[1:]])
        self.order = np.argsort(edges)
        self.edges = edges[self.order]
        self.piece = np.array([vocabulary.ids.get(part, -1) for part in parts])
        self.longer = np.array([True, *(longer for _, longer in vocabulary.beginnings.values())])
        self.known, self.holds = np.array([-1]), np.array([False])

    def _name(self, code: int) -> str | None:
        return None if code == self.START else self.names[code] if code < self.OTHER else chr(code - self.OTHER)

    def _hold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each right piece holds after the left one; pairs are worked out once."""
        pairs = left << self.PIECE_BITS | right
        at = np.minimum(np.searchsorted(self.known, pairs), len(self.known) - 1)
        new = np.unique(pairs[self.known[at] != pairs])
        if len(new):
            found = [self.vocabulary.check(self._name(p & (self.OTHER - 1)), self._name(p >> self.PIECE_BITS)) for p in new.tolist()]
            if len(self.known) >= MEMO_PAIRS:
                self.known, self.holds = np.array([-1]), np.array([False])
                return self._hold(left, right)
            where = np.searchsorted(self.known, new)
            self.known, self.holds = np.insert(self.known, where, new), np.insert(self.holds, where, found)
            at = np.searchsorted(self.known, pairs)
        return self.holds[at]

    def encode(self, words: list[str]) -> Iterator[bytes]:
        """Packed ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        longest, rows = int(sizes.max()), np.arange(len(words))
        chars = np.zeros((len(words), longest), np.int64)
        chars[np.arange(longest) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        last = np.full((len(words), longest + 1), self.START)
        begin = np.zeros((len(words), longest + 1), np.int64)
        word = node = start = np.zeros(0, np.int64)
        for end in range(1, longest + 1):
            # Of the open beginnings, those from earlier boundaries come first.
            going_on, new = sizes[word] >= end, rows[sizes >= end]
            word, node, start = (np.concatenate([x[going_on], y]) for x, y in ((word, new), (node, np.zeros_like(new)), (start, np.full_like(new, end - 1))))
            move = node << self.CHAR_BITS | chars[word, end - 1]
            at = np.minimum(np.searchsorted(self.edges, move), len(self.edges) - 1)
            known = self.edges[at] == move
            word, node, start = word[known], self.order[at[known]] + 1, start[known]
            last[:, end], begin[:, end] = self.OTHER + chars[:, end - 1], end - 1
            whole = np.flatnonzero(self.piece[node] >= 0)
            single = start[whole] == end - 1
            last[word[whole[single]], end] = self.piece[node[whole[single]]]
            # One piece holds at each position: the character's own, unless a longer one does.
            whole = whole[~single]
            right = self.piece[node[whole]]
            good = self._hold(last[word[whole], start[whole]], right)
            # The earliest beginning is written last and stays.
            taken, right = whole[good][::-1], right[good][::-1]
            last[word[taken], end], begin[word[taken], end] = right, start[taken]
            word, node, start = (x[self.longer[node]] for x in (word, node, start))
        ids, at = [], sizes.copy()
        while at.any():
            ids.append(np.where(at > 0, last[rows, at], -1))
            at = np.where(at > 0, begin[rows, at], 0)
        path = np.stack(ids[::-1], axis=1)
        packed, ends = path[path >= 0].astype(np.int32).tobytes(), np.cumsum((path >= 0).sum(axis=1)) * 4
        strange = (path >= self.OTHER).any(axis=1).tolist()
        for row, begins, ends in zip(strange, [0, *ends[:-1].tolist()], ends.tolist()):
            yield packed[begins:ends] if not row else b"".join(map(self._ids, np.frombuffer(packed[begins:ends], np.int32).tolist()))

    def _ids(self, code: int) -> bytes:
        ids = [code] if code < self.OTHER else self.vocabulary.token_ids(chr(code - self.OTHER))
        return np.array(ids, np.int32).tobytes()


class Codec:
    """Encodes texts to packed 32-bit ids and back."""

    def __init__(self, model: bytes, memo_bytes: int = MEMO_BYTES):
        self.vocabulary = PieceVocabulary(model)
        self._memo_bytes = memo_bytes
        self._search = WordSearch(self.vocabulary)
        self._words: dict[str, bytes] = {}
        self._held = 0
        self._pieces = {piece: np.int32(i).tobytes() for piece, i in self.vocabulary.ids.items()}
        sp = self.vocabulary.processor
        byte_of = {i: bytes([b]) for b, i in self.vocabulary.byte_ids.items()}
        self._bytes = [
            byte_of.get(i, b"" if sp.is_control(i) else sp.id_to_piece(i).replace(SPACE, " ").encode())
            for i in range(sp.get_piece_size())
        ]
        self._prefix = sp.normalize("a") != "a"  # the model puts a space before each text

    def _piece(self, piece: str) -> bytes:
        found = self._pieces.get(piece)
        return found if found is not None else np.array(self.vocabulary.token_ids(piece), np.int32).tobytes()

    def _streamed(self, segment: str) -> bytes:
        if len(self.vocabulary.states) >= MEMO_STATES:
            self.vocabulary.forget()
        return b"".join(self._piece(p) for pieces in committed(self.vocabulary, segment) for p in pieces)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text. Texts are taken together up to some length, so that new words are searched at once."""
        texts, more, known = iter(texts), True, self._words
        while more:
            cut, size = [], 0
            while size < self._memo_bytes // BYTES_PER_CHAR and (more := (text := next(texts, self)) is not self):
                cut.append(self.vocabulary.cut(self.vocabulary.normalize(text)))
                size += len(text or "")
            if self._held >= self._memo_bytes:
                known.clear()
                self._held = 0
            new = set().union(*cut).difference(known)
            words = sorted(w for w in new if len(w) <= WORD_CHARS)  # in order, like words look up the same places
            for k in range(0, len(words), WORDS_TOGETHER):
                known.update(zip(words[k : k + WORDS_TOGETHER], self._search.encode(words[k : k + WORDS_TOGETHER])))
            self._held += sum(WORD_BYTES + 2 * len(w) for w in words)
            long = new.difference(words)
            known.update((segment, self._streamed(segment)) for segment in long)
            for segments in cut:
                yield b"".join(map(known.__getitem__, segments))
            for segment in long:
                del known[segment]

    def decode(self, packed: bytes) -> str:
        text = b"".join(map(self._bytes.__getitem__, np.frombuffer(packed, np.int32).tolist()))
        return text[self._prefix and text[:1] == b" " :].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(model: bytes, memo_bytes: int = MEMO_BYTES) -> Codec:
    """One codec per worker and model, so that remembered words outlive a batch."""
    return Codec(model, memo_bytes)


def _lists(packed: Iterable[bytes]) -> pa.Array:
    """Packed ids as an array of lists, gathered in one buffer so that a batch is held once."""
    ids, ends = bytearray(), [0]
    for row in packed:
        ids += row
        ends.append(len(ids) // 4)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)]))


def encode(text: Column, model: bytes, memo_bytes: int = MEMO_BYTES) -> Column:
    """The ids the SentencePiece library gives for a byte-pair ``model``, without added tokens.

    Null and empty texts have no ids: an empty array. Each Python worker remembers
    words up to ``memo_bytes``; less saves memory and takes more time.
    """
    return F.arrow_udf(lambda texts: _lists(codec(model, memo_bytes).encode_all(t.as_py() for t in texts)), "array<int>")(text)


def round_trip(text: Column, model: bytes) -> Column:
    """A struct of ``ids``, as ``encode`` gives them, and ``text``, as ``decode`` gives it for them, from one encoding."""

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(texts: pa.Array) -> pa.Array:
        own, decoded = codec(model), []

        def packed() -> Iterator[bytes]:
            for row in own.encode_all(t.as_py() for t in texts):
                decoded.append(own.decode(row))
                yield row

        return pa.StructArray.from_arrays([_lists(packed()), pa.array(decoded, pa.string())], ["ids", "text"])

    return both(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of ``ids``; null for null.

    Gives back every text that ``encode`` was given, but for a literal space
    mark (U+2581), which comes back as a space.
    """

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        text = codec(model).decode
        return pa.array([text(x.values.to_numpy(zero_copy_only=False).astype(np.int32).tobytes()) if x.is_valid else None for x in lists], pa.string())

    return decoded(ids)
