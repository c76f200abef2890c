"""Token ids of whole texts, with each distinct piece of text tokenized only once per worker.

Byte-level tokenizers split a text before they merge bytes, and never merge across a single space
or line break between two visible characters.  Texts are therefore cut there, equal pieces are
found with an Arrow dictionary, and only pieces not seen before go to the tokenizer.  The ids are
those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from martlens.llm.buffers import text_slices

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# ASCII letters and digits, and the marks that never join them in a token (an apostrophe may).
_LETTER = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_MARK = np.array([33 <= b < 127 and b != 39 for b in range(256)]) & ~_LETTER
# First bytes of the characters among which Unicode has its other white space.
_UNSURE = np.zeros(256, dtype=bool)
_UNSURE[[0xC2, 0xE1, 0xE2, 0xE3]] = True
# Ids kept per worker before the store starts anew (a bound on memory, not on the input).
STORED_IDS = 8_000_000
STORED_PIECES = 1_000_000
# Pieces encoded in one call.
LEARNED_PIECES = 50_000


def solid_bytes(raw: np.ndarray) -> np.ndarray:
    """True for bytes that surely belong to no white space."""
    blank, unsure = _BLANK[raw], _UNSURE[raw]
    if unsure.any():
        lead = unsure.copy()
        unsure[1:] |= lead[:-1]
        unsure[2:] |= lead[:-2]
    return ~(blank | unsure)


def cut_points(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which texts may be cut without changing their tokens, text starts included."""
    blank, solid = _BLANK[raw], solid_bytes(raw)
    starts = np.zeros(len(raw) + 1, dtype=bool)
    starts[1:-2] = solid[:-2] & blank[1:-1] & solid[2:]  # at a single blank ...
    starts[1:] |= starts[:-1] & (raw == 0x0A)  # ... and behind a single line break
    word = _LETTER[raw]
    word[1:] |= (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)
    starts[1:-1] |= word[:-1] & _MARK[raw[1:]]  # at a mark that follows a letter or digit
    starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(starts[:-1])


def cut_outside(starts: np.ndarray, raw: np.ndarray, offsets: np.ndarray, strings: list[bytes]) -> np.ndarray:
    """Drop the cut points inside any of ``strings``, each of which the tokenizer takes as one token."""
    data, keep = raw.tobytes() if strings else b"", np.ones(len(starts), dtype=bool)
    for string in strings:
        at = data.find(string)
        while at >= 0:
            keep[slice(*np.searchsorted(starts, [at + 1, at + len(string)]))] = False
            at = data.find(string, at + 1)
    return starts if keep.all() else starts[keep | np.isin(starts, offsets)]


def distinct_pieces(raw: np.ndarray, at: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The different pieces among those starting at ``at``, and the number of each piece among them."""
    bounds = np.append(at, len(raw)).astype(np.int64)
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(raw))]
    ).dictionary_encode()
    return pieces.dictionary.to_pylist(), pieces.indices.to_numpy(zero_copy_only=False)


class PieceEncoder:
    """Encodes slices of text, remembering the ids of every piece met before.

    ``encode_pieces`` gives the ids of new pieces, ``cut`` the places where a text may be cut, and ``stored`` the
    number of pieces to remember.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[bytes]], list[list[int]]],
        cut: Callable[[np.ndarray, np.ndarray], np.ndarray] = cut_points,
        stored: int = STORED_PIECES,
    ):
        self.encode_pieces, self.cut, self.stored = encode_pieces, cut, stored
        self._clear()

    def _clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)  # of piece k - 1 at k

    def _learn(self, pieces: list[bytes]) -> None:
        ids = self.encode_pieces(pieces)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        count, end = len(self.known), int(self.ends[len(self.known)])
        while count + len(ids) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while end + sizes.sum() > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[end : end + int(sizes.sum())] = np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum()))
        self.ends[count + 1 : count + 1 + len(ids)] = end + np.cumsum(sizes)
        self.known.update(zip(pieces, range(count, count + len(ids)), strict=True))

    def encode(self, raw: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each closed by ``end_id``, and the number of each text's ids."""
        rows = len(offsets) - 1
        at = self.cut(raw, offsets) if len(raw) else np.zeros(0, np.int64)
        if not len(at):
            return np.full(rows, end_id, np.uint32), np.ones(rows, np.int64)
        if len(self.known) > self.stored or self.ends[len(self.known)] > STORED_IDS:
            self._clear()
        distinct, which = distinct_pieces(raw, at)
        new = [p for p in distinct if p not in self.known]
        for k in range(0, len(new), LEARNED_PIECES):
            self._learn(new[k : k + LEARNED_PIECES])
        slot = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        slot = slot[which]
        first, size = self.ends[slot], self.ends[slot + 1] - self.ends[slot]
        total = np.concatenate(([0], np.cumsum(size)))
        per_row = np.diff(total[np.searchsorted(at, offsets)])
        where = np.repeat(first - total[:-1], size) + np.arange(total[-1])
        out = np.full(int(total[-1]) + rows, end_id, np.uint32)
        keep = np.ones(len(out), dtype=bool)
        keep[np.cumsum(per_row + 1) - 1] = False
        out[keep] = self.ids[where]
        return out, per_row + 1


def load_tokenizer(tokenizer_file: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder of this worker process, kept between its tasks.

    As in the tokenizer itself, the string of a special token stands for that token.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    special = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]

    def encode_pieces(pieces: list[bytes]) -> list[list[int]]:
        found = tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in pieces], add_special_tokens=False)
        return [e.ids for e in found]

    def cut(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return cut_outside(cut_points(raw, offsets), raw, offsets, special)

    return PieceEncoder(encode_pieces, cut)


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_texts(texts: pa.Array, tokenizer_file: str, end_id: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and ids (closed by ``end_id``) of every text; a null text has the end id alone."""
    encoder = piece_encoder(tokenizer_file)
    for first, last, raw, offsets in text_slices(texts, limit=6_000_000, rows=20_000):
        ids, counts = encoder.encode(raw, offsets, end_id)
        ends = np.cumsum(counts)
        for row in range(last - first):
            yield first + row, ids[ends[row] - counts[row] : ends[row]]
