"""Token ids of many texts at once, by a table of the distinct stretches between white space."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import regex
from tokenizers import Tokenizer

from vitalstar.llm.bpe import CONTROLS, SPACES, STABLE, Encoder

#: Distinct stretches, and distinct pieces of them, that one Python worker remembers.
REMEMBERED = 500_000


class PieceTokens(dict):
    """Token ids of a piece, asked of the model when first looked up; a space has none."""

    def __init__(self, model, letters: dict[int, str]):
        super().__init__()
        self.model, self.letters = model, letters

    def __missing__(self, piece: str) -> tuple[int, ...]:
        written = piece if piece.isascii() and piece.isprintable() else "".join(
            [self.letters[b] for b in piece.encode()])
        found = self[piece] = () if piece == " " else tuple([token.id for token in self.model.tokenize(written)])
        return found


class ChunkTokens(Encoder):
    """Encodes texts with the tokenizers library's own model, each distinct stretch once.

    ``places`` numbers the stretches in the order in which they turn up;
    ``starts`` and ``lengths`` say where in ``tokens`` the ids of each one lie.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self.pieces_known = PieceTokens(Tokenizer.from_str(definition).model, self.letters)
        self.model = self.pieces_known.model
        self.pieces_or_space = regex.compile(self.pieces.pattern + "| ")
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = defaultdict(count().__next__)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.uint32)

    def _learn(self) -> None:
        """Add the ids of the stretches that ``places`` has numbered since the last call.

        Stretches whose letters lower-case alike everywhere are cut into pieces
        in one pass over all of them, the others one by one.
        """
        known = len(self.starts)
        new = list(islice(reversed(self.places), len(self.places) - known))[::-1]
        if not new:
            return
        if len(self.pieces_known) >= REMEMBERED:
            self.pieces_known.clear()
        alike = np.array([(c.isascii() or max(c) < STABLE) and c not in self.special for c in new])
        joined = " ".join([c for c, a in zip(new, alike) if a])
        pieces = self.pieces_or_space.findall(unicodedata.normalize("NFC", joined).replace("Σ", "σ").lower())
        ids = list(map(self.pieces_known.__getitem__, pieces))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        ends = np.append(np.flatnonzero(np.fromiter(map(" ".__eq__, pieces), bool, len(pieces))), len(pieces))
        up_to = np.append(0, np.cumsum(sizes))[ends]
        lengths = np.zeros(len(new), np.int64)
        lengths[alike] = np.diff(up_to, prepend=0)[:alike.sum()]
        others = [self._other(c) for c, a in zip(new, alike) if not a]
        lengths[~alike] = list(map(len, others))
        starts = np.zeros(len(new), np.int64)
        for group in (alike, ~alike):
            starts[group] = np.cumsum(lengths[group]) - lengths[group]
        starts[~alike] += sizes.sum()
        self.starts = np.append(self.starts, len(self.tokens) + starts)
        self.lengths = np.append(self.lengths, lengths)
        flat = np.fromiter(chain(chain.from_iterable(ids), chain.from_iterable(others)), np.uint32)
        self.tokens = np.append(self.tokens, flat)

    def _other(self, chunk: str) -> list[int]:
        if chunk in self.special:
            return [self.special[chunk]]
        return [token.id for piece in self._pieces(chunk) for token in self.model.tokenize(piece)]

    def _chunks(self, text: str) -> list[str]:
        """The text's stretches without white space; special tokens stand alone."""
        if self.specials and self.specials.search(text):
            parts = self.specials.split(text)
            return [c for p in parts for c in ([p] if p in self.special else self._chunks(p))]
        if CONTROLS.search(text):
            return [c for c in SPACES.split(text) if c]
        return text.split()

    def encode_all(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids (unsigned, 32 bits) of every whole text; null is the empty text."""
        if len(self.places) >= REMEMBERED:
            self._forget()
        place = self.places.__getitem__
        found = []
        for text in texts:
            chunks = self._chunks(text) if text else []
            found.append(np.fromiter(map(place, chunks), np.int64, len(chunks)))
        self._learn()
        return [self._gather(places) for places in found]

    def _gather(self, places: np.ndarray) -> np.ndarray:
        lengths = self.lengths[places]
        before = np.cumsum(lengths) - lengths
        return self.tokens[np.repeat(self.starts[places] - before, lengths) + np.arange(lengths.sum())]


@lru_cache(maxsize=2)
def chunk_tokens(definition: str) -> ChunkTokens:
    """One encoder per Python worker, so that what it has learnt serves all its tasks."""
    return ChunkTokens(definition)
