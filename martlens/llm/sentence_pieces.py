"""Encode texts with merge-type SentencePiece vocabularies, and decode the ids again.

A text starts as its characters.  An *agenda* holds every adjacent pair of symbols that the vocabulary has
as a piece, best score first and leftmost among equals; the best pair is merged, its new neighbours enter
the agenda, and this goes on until the agenda is empty.  Characters that are no piece become their bytes.

Two characters that no piece holds side by side can never be merged, so texts are cut between them (at most
spaces and punctuation marks, that is), and each different part is encoded once per worker.  Every part
that is encoded is also given to the sentencepiece library; a difference is an error.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.buffers import text_slices
from martlens.llm.tokens import PieceEncoder, default_tokenizer_file

SPACE = "▁"
# Parts kept per worker; its share of an executor's memory holds several workers.
STORED_PARTS = 200_000
# A private character between parts when they are compared with the library.
SEPARATOR = "\ue000"
# The decoder puts one replacement character for each byte that belongs to no character.
codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class MergeVocabulary:
    """Pieces and scores of a model file that has a piece for every byte."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model_file)
        every = range(self.library.get_piece_size())
        pieces = self.library.id_to_piece(list(every))
        self.begin, self.end, unknown = self.library.bos_id(), self.library.eos_id(), self.library.unk_id()
        self.bytes = {int(pieces[i][1:-1], 16): i for i in every if self.library.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError(f"{model_file} lacks pieces for single bytes")
        special = {*self.bytes.values(), unknown, *(i for i in every if self.library.is_control(i))}
        self.ids = {pieces[i]: i for i in every if i not in special}
        self.scores = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        # What each id stands for in a decoded text; control tokens stand for nothing.
        spelled_ids = [b"" if i in special else pieces[i].replace(SPACE, " ").encode() for i in every]
        for byte, i in self.bytes.items():
            spelled_ids[i] = bytes([byte])
        spelled_ids[unknown] = " ⁇ ".encode()
        self.spelling = Spelling(spelled_ids, np.array([i not in special and pieces[i][0] == SPACE for i in every]))
        # ASCII characters (a space stands for the word mark) that some piece holds side by side, and
        # whether any character may stand before a space in a piece.
        spelled = [piece.replace(SPACE, " ") for piece in self.ids]
        self.joined = np.zeros((128, 128), dtype=bool)
        for one, other in {pair for text in spelled for pair in pairwise(text) if max(pair) < "\x80"}:
            self.joined[ord(one), ord(other)] = True
        self.space_starts_pieces = not any(" " in text.lstrip(" ") for text in spelled)

    def cut(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte positions between characters that are never merged, text starts included."""
        starts = np.zeros(len(raw), dtype=bool)
        ascii_ = raw < 128
        starts[1:] = ascii_[:-1] & ascii_[1:] & ~self.joined[raw[:-1] & 127, raw[1:] & 127]
        if self.space_starts_pieces:
            starts[1:] |= (raw[1:] == 0x20) & (raw[:-1] != 0x20)
        starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        return np.flatnonzero(starts)

    def merge(self, text: str) -> list[str]:
        """The symbols that are left of ``text`` when no adjacent pair is a piece any more."""
        scores = self.scores
        if text in scores and len(text) == 1:
            return [text]
        symbols: list[str] = list(text)
        left, right = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
        agenda = [(scores[pair], at, pair) for at, pair in enumerate(map("".join, pairwise(text))) if pair in scores]
        heapify(agenda)
        while agenda:
            _, at, pair = heappop(agenda)
            after = right[at]
            # One side may have been merged with another neighbour since.
            if not symbols[at] or after == len(symbols) or symbols[at] + symbols[after] != pair:
                continue
            symbols[at], symbols[after] = pair, ""
            right[at] = after = right[after]
            if after < len(symbols):
                left[after] = at
                if (new := pair + symbols[after]) in scores:
                    heappush(agenda, (scores[new], at, new))
            if (before := left[at]) >= 0 and (new := symbols[before] + pair) in scores:
                heappush(agenda, (scores[new], before, new))
        return [symbol for symbol in symbols if symbol]

    def symbol_ids(self, symbol: str) -> list[int]:
        """The id of a piece; any other character becomes its bytes."""
        known = self.ids.get(symbol)
        return [self.bytes[b] for b in symbol.encode()] if known is None else [known]

    def encode_parts(self, parts: list[bytes]) -> list[list[int]]:
        """Ids of parts cut from texts, where a space stands for the word mark."""
        texts = [part.decode().replace(" ", SPACE) for part in parts]
        ids = [[i for symbol in self.merge(text) for i in self.symbol_ids(symbol)] for text in texts]
        self.check(texts, ids)
        return ids

    def check(self, texts: list[str], ids: list[list[int]]) -> None:
        """Compare the ids of all parts with the library's, in one call: no piece holds the separator."""
        first, *separator = self.library.encode(SEPARATOR)
        own = [first]
        for found in ids:
            own += separator
            own += found
        if own != self.library.encode(SEPARATOR + SEPARATOR.join(texts)):
            raise ValueError("the vocabulary needs other rules than merging by score")


class Spelling:
    """The bytes that each id stands for, kept as one array to decode many texts at once."""

    def __init__(self, spelled: list[bytes], word_starts: np.ndarray | None = None):
        self.data = np.frombuffer(b"".join(spelled), np.uint8)
        self.sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.word_starts = word_starts

    def spell(self, ids: np.ndarray) -> bytes:
        """The bytes of all ids, one after another."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of one document's ids, without the space that encoding put first."""
        shown = np.flatnonzero(self.sizes[ids])
        skip = len(shown) and int(self.word_starts[ids[shown[0]]])
        return self.spell(ids)[skip:].decode("utf-8", "each_byte")


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> tuple[MergeVocabulary, PieceEncoder]:
    """The vocabulary and the store of encoded parts of this worker process."""
    own = MergeVocabulary(model_file)
    return own, PieceEncoder(own.encode_parts, own.cut, STORED_PARTS)


def space_first(texts: pa.Array) -> pa.Array:
    """Texts with a space before their first character; null and empty ones are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    return pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))


def word_marked(texts: pa.Array) -> pa.Array:
    """Texts as the library prepares them: a space first, word marks written as spaces."""
    return pc.replace_substring(space_first(texts), SPACE, " ")


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Ids of whole texts between the begin and end ids: doc_id, ids (little-endian unsigned 32-bit integers).

    A null or empty text has the begin and end ids alone.  Every row gives one row, repeated ones and those
    without a doc_id too; further columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, encoder = vocabulary(model_file)
        begin = np.array([own.begin], "<u4").tobytes()
        for batch in batches:
            keys = batch.column("doc_id")
            for first, last, raw, offsets in text_slices(word_marked(batch.column("text")), limit=1_000_000, rows=20_000):
                ids, counts = encoder.encode(raw, offsets, own.end)
                data, ends = ids.astype("<u4").tobytes(), 4 * np.cumsum(counts)
                found = [begin + data[end - 4 * size : end] for size, end in zip(counts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([keys.slice(first, last - first), pa.array(found, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Texts of encoded documents, as the library decodes them: doc_id, ids, text.  Null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = vocabulary(model_file)[0].spelling
        for batch in batches:
            texts = [spelling.decode(np.frombuffer(ids or b"", "<u4")) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def document_pieces(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of all documents' ids and of the texts decoded from them."""
    model_file = model_file or default_tokenizer_file("piece_bpe_32k.model")
    encoded = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_file)
    return decode_documents(encoded, model_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
