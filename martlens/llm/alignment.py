"""Align the tokens of two tokenizers over the same texts, and score the links between them.

Tokens of both kinds are byte ranges of one text.  Where a token of each kind ends at the same byte, the text
has a *shared cut*; between two neighbouring cuts lies a *group* of tokens that belong together.  Cuts are
found by divide and conquer: look for a common end near the middle by bisection, then treat both halves
alike; an interval without a common end inside is a group.  Two tokens whose ranges overlap are *linked*.

Neither tokenizer joins two words over a single space, so texts are cut into words first and each different
word is aligned once per worker.  How often the links of a pair of ids occur is counted over the whole
corpus.  For that, documents are written in blocks that hold each of their pairs once: only these shorter
lists are shuffled, counted, and sent back to their blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.buffers import text_slices
from martlens.llm.sentence_pieces import Spelling, space_first, vocabulary
from martlens.llm.tokens import default_tokenizer_file, distinct_pieces, load_tokenizer, solid_bytes
from martlens.operators.lineage import written_table

# Text bytes of a block; a longer text is a block of its own.
BLOCK_BYTES = 500_000
# Words kept per worker before its store starts anew.
STORED_WORDS = 250_000
# Words aligned in one call.
LEARNED_WORDS = 20_000
BLOCKS = "pairs array<long>, counts array<long>, texts binary"
TOTALS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def shared_cuts(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the ends that ``b`` holds too, looking from ``low`` up to ``high`` in each interval.

    ``a`` and ``b`` are the rising ends of all tokens of many words; all intervals are searched side by side.
    """
    cuts = [np.zeros(0, np.int64)]
    while len(low):
        middle, at = (low + high) // 2, np.full(len(low), -1)
        open_, step = np.arange(len(low)), 0
        while True:  # from the middle outwards, until a common end is met or the interval is exhausted
            probe = middle[open_] + (step + 1) // 2 * (-1 if step % 2 else 1)
            inside = (probe >= low[open_]) & (probe < high[open_])
            open_, probe = open_[inside], probe[inside]
            if not len(open_):
                break
            common = b[np.minimum(np.searchsorted(b, a[probe]), len(b) - 1)] == a[probe]
            at[open_[common]] = probe[common]
            open_, step = open_[~common], step + 1
        cut = at >= 0
        cuts.append(at[cut])
        low, high = np.concatenate([low[cut], at[cut] + 1]), np.concatenate([at[cut], high[cut]])
    return np.sort(np.concatenate(cuts))


def gather(ends: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Places of all values of the lists ``which``, where list k ends at ``ends[k + 1]``."""
    sizes = ends[which + 1] - ends[which]
    last = np.cumsum(sizes)
    return np.repeat(ends[which] - last + sizes, sizes) + np.arange(last[-1] if len(last) else 0)


def list_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each list, where list k ends at ``ends[k]``."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, ends)])


def word_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Text starts, and single spaces between two visible characters: no token goes across them."""
    starts, solid = np.zeros(len(raw), dtype=bool), solid_bytes(raw)
    starts[1:-1] = solid[:-2] & (raw[1:-1] == 0x20) & solid[2:]
    starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(starts)


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, for U+0100 and on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class WordAligner:
    """Aligns words, remembering every word met before.

    A word begins with its space.  Words whose tokens of either kind don't spell them make ``sound`` false.
    """

    def __init__(self, byte_file: str, piece_file: str):
        self.byte_tokenizer = load_tokenizer(byte_file)
        self.byte_tokenizer.encode_special_tokens = True
        letters = byte_letters()
        tokens = sorted((i, token) for token, i in self.byte_tokenizer.get_vocab(with_added_tokens=False).items())
        spelled = [b""] * (tokens[-1][0] + 1)
        for i, token in tokens:
            spelled[i] = bytes(map(letters.__getitem__, token))
        pieces = vocabulary(piece_file)[0]
        self.library = pieces.library
        self.spellings = (Spelling(spelled), pieces.spelling)
        # Every id as it is written in a group: followed by another id, or as the last of its kind.
        self.digits = [
            Spelling([f"{i}{mark}".encode() for mark in (",", last) for i in range(len(spelling.sizes))])
            for last, spelling in zip("|;", self.spellings, strict=True)
        ]
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self.known: dict[bytes, int] = {}
        self.groups: list[bytes] = []  # of each word, closed by a semicolon
        self.sizes = np.zeros((4, 0), np.int64)  # tokens of both kinds, groups, links
        self.sound = np.zeros(0, bool)
        self.pairs = np.zeros(0, np.int64)
        self.pair_ends = np.zeros(1, np.int64)

    def encode(self, words: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        first = self.byte_tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        # The library puts the first space itself.
        return [e.ids for e in first], self.library.encode([w[1:].decode() for w in words], num_threads=1)

    def learn(self, words: list[bytes]) -> None:
        found = self.encode(words)
        sound = np.ones(len(words), bool)
        for ids, spelling in zip(found, self.spellings, strict=True):
            flat, counts = flatten(ids)
            text, ends = spelling.spell(flat), list_sums(spelling.sizes[flat], np.cumsum(counts)).cumsum().tolist()
            sound &= np.fromiter((text[i:j] == w for i, j, w in zip([0, *ends], ends, words, strict=False)), bool, len(words))
        (a, n_a), (b, n_b) = (flatten([x if good else [] for x, good in zip(ids, sound, strict=True)]) for ids in found)
        ends_a, ends_b = (np.cumsum(spelling.sizes[ids]) for ids, spelling in zip((a, b), self.spellings, strict=True))
        last_a, last_b = np.cumsum(n_a), np.cumsum(n_b)
        inner = shared_cuts(ends_a, ends_b, (last_a - n_a)[sound], last_a[sound] - 1)
        cuts = np.union1d(inner, last_a[sound] - 1)  # each word's end is common to both
        cuts_b = np.searchsorted(ends_b, ends_a[cuts])
        n_groups = np.diff(np.append(0, np.searchsorted(cuts, last_a)))
        # A link ends where either of its tokens does.
        link_ends = np.union1d(ends_a, ends_b)
        a_of, b_of = np.searchsorted(ends_a, link_ends), np.searchsorted(ends_b, link_ends)
        n_links = np.diff(np.append(0, np.searchsorted(a_of, last_a)))
        self.groups += self.written_groups((a, b), (cuts, cuts_b), (last_a, last_b))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.sizes = np.concatenate([self.sizes, [n_a, n_b, n_groups, n_links]], axis=1)
        self.sound = np.append(self.sound, sound)
        self.pairs = np.append(self.pairs, a[a_of] << 32 | b[b_of])
        self.pair_ends = np.append(self.pair_ends, self.pair_ends[-1] + np.cumsum(n_links))

    def written_groups(self, ids, cuts, lasts) -> list[bytes]:
        """The groups of each word as text; ``cuts`` are the last tokens of all groups, ``lasts`` the ends of words."""
        sides = []
        for own, cut, digits in zip(ids, cuts, self.digits, strict=True):
            marked = own.copy()
            marked[cut] += len(digits.sizes) // 2
            text, sizes = digits.spell(marked), np.cumsum(digits.sizes[marked])[cut].tolist()
            sides.append([text[i:j] for i, j in zip([0, *sizes], sizes, strict=False)])
        groups = [one + other for one, other in zip(*sides, strict=True)]
        ends = np.searchsorted(cuts[0], lasts[0]).tolist()
        return [b"".join(groups[i:j]) for i, j in zip([0, *ends], ends, strict=False)]

    def slots(self, words: list[bytes]) -> np.ndarray:
        """The number of each word in this store."""
        if len(self.known) > STORED_WORDS:
            self.clear()
        new = [w for w in words if w not in self.known]
        for k in range(0, len(new), LEARNED_WORDS):
            self.learn(new[k : k + LEARNED_WORDS])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def flatten(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All values one after another, and the length of each list."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


@lru_cache(maxsize=1)
def word_aligner(byte_file: str, piece_file: str) -> WordAligner:
    """The aligner of this worker process; its vocabularies are kept between tasks."""
    return WordAligner(byte_file, piece_file)


def describe_block(aligner: WordAligner, raw: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
    """What is known of a block's texts before links are counted over the corpus.

    Lists of lists are kept flat, with the end of each inner list: ``words`` numbers the words of each text,
    ``links`` the ``pairs`` of each of these words; ``counts`` says how often each pair is linked.
    """
    rows = len(offsets) - 1
    at = word_starts(raw, offsets)
    distinct, which = distinct_pieces(raw, at)
    slot = aligner.slots(distinct)[which]
    row = np.searchsorted(offsets, at, side="right") - 1
    unsound = np.bincount(row[~aligner.sound[slot]], minlength=rows) > 0
    slot, row = slot[~unsound[row]], row[~unsound[row]]
    words = np.bincount(row, minlength=rows)
    ends = np.cumsum(words)
    used, local = np.unique(slot, return_inverse=True)
    sizes = aligner.pair_ends[used + 1] - aligner.pair_ends[used]
    pairs, links = np.unique(aligner.pairs[gather(aligner.pair_ends, used)], return_inverse=True)
    times = np.repeat(np.bincount(local, minlength=len(used)), sizes)
    texts = [aligner.groups[k] for k in slot.tolist()]
    sums = [
        hashlib.sha256(b"".join(texts[end - count : end])[:-1]).hexdigest() if count else ""
        for count, end in zip(words.tolist(), ends.tolist(), strict=True)
    ]
    return {
        **{name: list_sums(one[slot], ends) for name, one in zip(("n_a", "n_b", "n_groups", "n_links"), aligner.sizes, strict=True)},
        "groups_sha256": sums,
        "words": local.astype(np.int32),
        "word_ends": ends,
        "links": links.astype(np.int32),
        "link_ends": np.cumsum(sizes),
        "pairs": pairs,
        "counts": np.bincount(links, times, len(pairs)).astype(np.int64),
    }


def packed(columns: dict[str, object]) -> bytes:
    """Arrays of any lengths as one compressed value, which Spark moves as it is."""
    arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()]
    row = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in arrays], list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(row)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> dict[str, pa.Array]:
    row = pa.ipc.open_stream(data).read_next_batch()
    return {name: row.column(name)[0].values for name in row.schema.names}


def aligned_blocks(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align all texts and keep the results in blocks, each with the pairs of ids that it links and their counts."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(byte_file, piece_file)
        for batch in batches:
            keys = batch.column("doc_id")
            for first, last, raw, offsets in text_slices(space_first(batch.column("text")), limit=BLOCK_BYTES, rows=20_000):
                texts = {"doc_id": keys.slice(first, last - first)} | describe_block(aligner, raw, offsets)
                pairs, counts = texts.pop("pairs"), texts.pop("counts")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([pairs]), pa.array([counts]), pa.array([packed(texts)], pa.binary())], ["pairs", "counts", "texts"]
                )
        # The worker stays while later stages run, which need the memory.
        aligner.clear()
        pa.default_memory_pool().release_unused()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, BLOCKS)


def align_documents(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align the byte-level tokens (A) and SentencePiece tokens (B) of whole texts, with a space put first.

    Per row: doc_id, n_a and n_b (tokens), n_groups, n_links, ``count_sum`` (how often each link's pair of ids is
    linked in the corpus, summed), ``n_best`` (links whose pair is the most frequent one of its B id) and
    ``groups_sha256`` of the groups, written as ``a1,a2|b1;a3|b2,b3``.  Texts that are null, empty or not
    spelled by their tokens have none: zeros and an empty string.  Repeated rows count repeatedly.
    """
    aligned = aligned_blocks(documents, byte_file, piece_file).withColumn("block", F.monotonically_increasing_id())
    blocks = written_table(aligned, group_rows=32)
    entries = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "entry"))
    entries = entries.select("block", "place", F.col("entry.pairs").alias("pair"), F.col("entry.counts").alias("n"))
    totals = written_table(entries.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)))
    scored = totals.join(totals.groupBy("b").agg(F.max("total").alias("highest")), "b").select(
        "pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best")
    )
    worth = entries.join(scored, "pair").select(F.col("block").alias("of_block"), "place", "total", "best")
    return blocks.select("block", "texts").groupBy("block").cogroup(worth.groupBy("of_block")).applyInArrow(add_up, TOTALS)


def add_up(block: pa.Table, worth: pa.Table) -> pa.Table:
    """Results of a block's texts, from the corpus-wide numbers of its pairs."""
    texts = unpacked(block.column("texts")[0].as_py())
    words, word_ends, links, link_ends = (texts[c].to_numpy() for c in ("words", "word_ends", "links", "link_ends"))
    worth = worth.sort_by("place")
    for name, column in (("count_sum", "total"), ("n_best", "best")):
        per_word = list_sums(worth.column(column).to_numpy()[links], link_ends)
        texts[name] = pa.array(list_sums(per_word[words], word_ends))
    return pa.table({name: texts[name] for name in (field.split()[0] for field in TOTALS.split(", "))})


def document_alignment(
    spark: SparkSession, sf_dir: str, byte_file: str | None = None, piece_file: str | None = None
) -> DataFrame:
    """Align a byte-level and a SentencePiece tokenizer over all documents."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return align_documents(
        documents, byte_file or default_tokenizer_file(), piece_file or default_tokenizer_file("piece_bpe_32k.model")
    )
