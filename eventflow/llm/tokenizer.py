"""Fast, exact text-to-id encoding with a saved byte-level BPE tokenizer.

Byte-level BPE never merges across a space that precedes a visible character, so a
text can be cut there and every piece encoded on its own. Most pieces are words
seen before; a memo of bounded size per Python worker answers those, and the
tokenizers library encodes the rest.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

MEMO_PIECES = 1_000_000
# Pieces joined into one text for the library, which has a fixed cost per text.
PIECES_PER_CALL = 256
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")  # a space that no visible character follows
_loaded: dict[str, PieceEncoder] = {}


class PieceEncoder:
    """Encodes texts to the bytes of their ids: little-endian, 2 bytes each where the vocabulary fits, else 4."""

    def __init__(self, definition: str, memo_pieces: int = MEMO_PIECES):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.typecode = f"<u{self.id_bytes}"
        self.memo_pieces = memo_pieces
        self.memo: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        # Byte-level vocabularies write a space as U+0120.
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        get = self.memo.get
        heads, tails, found = [], [], []
        for text in texts:
            head, *tail = _join_spaces(text.split(" ")) if LOOSE_SPACE.search(text) else text.split(" ")
            ids = list(map(get, tail))
            heads.append(head)
            tails.append(tail)
            found.append(ids)
        missing = list({p: None for tail, ids in zip(tails, found) if None in ids
                        for p, known in zip(tail, ids) if known is None})
        new = dict(zip(missing, self._encode_after_space(missing)))
        out = []
        for head, tail, ids in zip(self._encode_each(heads), tails, found):
            if None in ids:
                ids = [new[p] if known is None else known for p, known in zip(tail, ids)]
            out.append(head + b"".join(ids))
        if len(self.memo) < self.memo_pieces:
            self.memo.update(new)
        return out

    def _encode_each(self, pieces: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(e.ids, dtype=self.typecode).tobytes() for e in encoded]

    def _encode_after_space(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece with a space before it.

        Pieces without a space inside are encoded many at a time: exactly their
        first tokens start with a space, which tells them apart again.
        """
        plain = [p for p in pieces if " " not in p]
        ids: dict[str, bytes] = {}
        groups = [plain[at:at + PIECES_PER_CALL] for at in range(0, len(plain), PIECES_PER_CALL)]
        encoded = self.tokenizer.encode_batch_fast([" " + " ".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, encoded):
            flat = np.array(encoding.ids)
            starts = np.flatnonzero(self.after_space[flat]) * self.id_bytes
            data = flat.astype(self.typecode).tobytes()
            ends = [*starts[1:].tolist(), len(data)]
            ids.update((p, data[a:b]) for p, a, b in zip(group, starts.tolist(), ends, strict=True))
        spaced = [p for p in pieces if " " in p]
        ids.update(zip(spaced, self._encode_each([" " + p for p in spaced])))
        return [ids[p] for p in pieces]


def _join_spaces(pieces: list[str]) -> list[str]:
    """Undo the cuts that no visible character follows."""
    joined = [pieces[0]]
    for piece in pieces[1:]:
        if piece and not piece[0].isspace():
            joined.append(piece)
        else:
            joined[-1] += " " + piece
    return joined


def worker_encoder(definition: str) -> PieceEncoder:
    """One encoder per tokenizer and Python worker, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
    if definition not in _loaded:
        _loaded[definition] = PieceEncoder(definition)
    return _loaded[definition]
