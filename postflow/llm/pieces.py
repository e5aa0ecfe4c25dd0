"""Byte-pair SentencePiece vocabularies as a property of neighbouring pieces.

A byte-pair encoder merges the best-scoring pair of neighbouring symbols until
nothing merges. Whether a text is cut between two pieces depends on those two
alone: if merging the two pieces' own text never crosses the cut, no longer
text crosses it either, since every piece is built up independently of its
neighbours until a merge crosses a cut. So a segmentation is the encoder's
result exactly when every pair of neighbours *holds*, and each prefix of a text
has exactly one last piece. That turns merging into a left-to-right search with
one survivor per position, which is what the codec and the counter run. Its
steps are compiled into states when a text first needs them: texts whose open
piece beginnings agree go on alike.
"""

from __future__ import annotations

import re

import sentencepiece

SPACE = "▁"
#: What a worker remembers is dropped beyond these many words and compiled
#: states, to bound its memory; longer segments than WORD_CHARS aren't remembered.
MEMO_WORDS, MEMO_STATES, WORD_CHARS = 500_000, 250_000, 48


class PieceVocabulary:
    """Pieces, scores and neighbour rule of one byte-pair SentencePiece model."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.processor
        every = range(sp.get_piece_size())
        plain = [i for i in every if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.scores = {sp.id_to_piece(i): sp.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        #: Every beginning of a piece: whether it is a piece, and whether longer ones begin so.
        self.beginnings = {piece[:n]: (piece[:n] in self.ids, False) for piece in self.ids for n in range(1, len(piece) + 1)}
        self.beginnings |= {piece[:n]: (piece[:n] in self.ids, True) for piece in self.ids for n in range(1, len(piece))}
        self.byte_ids = {int(sp.id_to_piece(i)[3:5], 16): i for i in every if sp.is_byte(i)}
        self.unknown_id = sp.unk_id()
        # Where no piece holds a space mark after another character, every
        # space mark that follows one starts a new piece.
        cut = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self._segment = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if cut else r"(?s).+")
        self._built: dict[str, list[tuple[float, str, str]] | None] = {}
        self._holds: dict[tuple[str, str | None], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Drop the compiled states."""
        start = (("", None, 0),)
        self._numbers = {start: 0}
        #: Per state: the open piece beginnings, each with the piece before it
        #: and the token count there against the count here.
        self.states: list[tuple[tuple[str, str | None, int], ...]] = [start]
        #: Per state and character: next state, last piece, change of the token count.
        self.moves: list[dict[str, tuple[int, str, int]]] = [{}]

    def compile_move(self, state: int, char: str) -> tuple[int, str, int]:
        """The survivor after one more character, worked out once for all texts that go on alike."""
        ending, going_on = [], []
        for part, before, count in self.states[state]:
            part += char
            if part in self.beginnings:
                whole, longer = self.beginnings[part]
                if whole:
                    ending.append((part, before, count + 1))
                if longer:
                    going_on.append((part, before, count))
        piece, gain = next(
            ((part, count) for part, before, count in ending if self.holds(part, before)),
            (char, len(self.token_ids(char))),  # a character outside the vocabulary
        )
        after = (*((part, before, count - gain) for part, before, count in going_on), ("", piece, 0))
        number = self._numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
            self.moves.append({})
        self.moves[state][char] = number, piece, gain
        return number, piece, gain

    def normalize(self, text: str | None) -> str:
        return self.processor.normalize(text) if text else ""

    def cut(self, normal: str) -> list[str]:
        """Normalised text in segments that no piece can leave."""
        return self._segment.findall(normal)

    def token_ids(self, piece: str) -> list[int]:
        """Its id; for a character outside the vocabulary, its bytes' ids."""
        if piece in self.ids:
            return [self.ids[piece]]
        if self.byte_ids:
            return [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
        return [self.unknown_id]

    def holds(self, right: str, left: str | None) -> bool:
        """Whether the encoder cuts ``left + right`` into these two pieces."""
        known = self._holds.get((right, left))
        if known is None:
            if len(self._holds) >= MEMO_WORDS:
                self._holds.clear()
            known = self._holds[right, left] = self.check(right, left)
        return known

    def check(self, right: str, left: str | None) -> bool:
        """``holds``, worked out anew."""
        return self.built(right) is not None if left is None else self._never_crossed(left, right)

    def _never_crossed(self, left: str, right: str) -> bool:
        """Replay both pieces' merges, best first, and look for a better one across the cut."""
        of_left, of_right = self.built(left), self.built(right)
        if of_left is None or of_right is None:
            return False
        i = j = 0
        before, after, never = left[-1], right[0], float("-inf")
        while True:
            next_left = of_left[i][0] if i < len(of_left) else never
            next_right = of_right[j][0] if j < len(of_right) else never
            across = self.scores.get(before + after, never)
            if across > next_left and across >= next_right and across > never:  # ties go to the leftmost pair
                return False
            if next_left == next_right == never:
                return True
            if next_left >= next_right:
                before, i = of_left[i][2], i + 1
            else:
                after, j = of_right[j][1], j + 1

    def built(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Score, first and last symbol of each merge that builds it; None if merging ends elsewhere."""
        if piece not in self._built:
            if len(self._built) >= MEMO_WORDS:
                self._built.clear()
            symbols, merges = list(piece), []
            while len(symbols) > 1:
                pairs = [(self.scores[a + b], -k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.scores]
                if not pairs:
                    break
                score, k = max(pairs)
                symbols[-k : 2 - k] = [symbols[-k] + symbols[1 - k]]
                merges.append((score, symbols[0], symbols[-1]))
            self._built[piece] = merges if len(symbols) == 1 else None
        return self._built[piece]
