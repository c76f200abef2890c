"""Pack token sequences: fill sequences of a fixed capacity with whole documents, as few as possible.

Only the histogram of piece lengths decides the plan, so the driver holds one number per length,
whatever the corpus size.  A *configuration* is a set of lengths that fit one sequence.  The linear
program "use each configuration some fractional number of times so that every length is served, with
the fewest sequences" is solved by multiplicative weights: lengths served less than others gain
weight, and a knapsack dynamic program finds the best configuration under the current weights.  The
fractional uses are rounded down, and the pieces left over are placed by best fit.  Each piece then finds its place from its rank among the pieces of
its length, in parallel.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.tokens import default_tokenizer_file, encoded_texts
from martlens.operators.lineage import reliable_checkpoint
from martlens.operators.ranking import global_row_number

CAPACITY = 1024
END_ID = 2
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_lengths(total: int, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of a document's pieces: all full but the first, which takes the remainder."""
    first = (total - 1) % capacity + 1
    starts = np.concatenate(([0], np.arange(first, total, capacity)))
    return starts, np.diff(np.append(starts, total))


def document_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Cut each document's token ids (closed by ``end_id``) into pieces of at most ``capacity`` ids.

    A null or empty text is one piece, the end id alone; rows without a doc_id are left out.
    ``with_ids`` adds the ids themselves, for writing the packed sequences.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_id").to_numpy()
            rows, ids_of = [], []
            for row, ids in encoded_texts(batch.column("text"), tokenizer_file, end_id):
                data = ids.astype("<u4")
                for piece, (start, length) in enumerate(zip(*cut_lengths(len(ids), capacity), strict=True)):
                    part = data[start : start + length]
                    rows.append((keys[row], piece, start, length, zlib.crc32(part)))
                    if with_ids:
                        ids_of.append(part.astype(np.int32))
            columns = list(np.array(rows, np.int64).reshape(-1, 5).T)
            arrays = [pa.array(c, pa.int32() if k == 1 else pa.int64()) for k, c in enumerate(columns)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays, names = [*arrays, pa.array(ids_of, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    known = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    return known.mapInArrow(cut, PIECES + (", ids array<int>" if with_ids else ""))


def best_configuration(lengths: np.ndarray, value: np.ndarray, capacity: int) -> Counter:
    """Knapsack: the lengths (with repetition) of greatest total value that fit one sequence."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = int(np.searchsorted(lengths, room, side="right"))
        best[room], choice[room] = best[room - 1], -1
        if fits:
            gain = best[room - lengths[:fits]] + value[:fits]
            k = int(gain.argmax())
            if gain[k] > best[room]:
                best[room], choice[room] = gain[k], k
    picked, room = Counter(), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            picked[int(choice[room])] += 1
            room -= int(lengths[choice[room]])
    return picked


def fractional_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int, steps: int) -> list[tuple[Counter, float]]:
    """Approximate solution of the configuration linear program that serves no length too often."""
    served = np.zeros(len(lengths))
    uses: dict[frozenset, float] = {}
    for _ in range(steps):
        weight = np.exp(-4.0 * (served - served.min()))
        config = best_configuration(lengths, lengths / capacity * weight, capacity)
        which = np.fromiter(config, np.int64)
        times = np.fromiter(config.values(), np.int64)
        amount = 0.5 * float((counts[which] / times).min())
        served[which] += amount * times / counts[which]
        key = frozenset(config.items())
        uses[key] = uses.get(key, 0.0) + amount
    scale = 1 / max(1.0, served.max())
    return [(Counter(dict(key)), amount * scale) for key, amount in uses.items()]


def best_fit(left: dict[int, int], capacity: int) -> Counter:
    """Place pieces (their number by length), longest first, where they leave the least room.

    Sequences that hold the same lengths are handled together, so the work does not grow with the
    number of pieces.
    """
    done: Counter = Counter()
    open_: dict[int, Counter] = {capacity: Counter()}  # by room left: held lengths, number of sequences
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            room = min((r for r in open_ if r >= length and (open_[r] or r == capacity)), default=capacity)
            copies = min(room // length, count)
            held, found = open_[room].popitem() if room < capacity else ((), count)
            used = min(found, count // copies)
            if found > used and room < capacity:
                open_[room][held] = found - used
            count -= used * copies
            held, room = held + (length,) * copies, room - length * copies
            if room:
                open_.setdefault(room, Counter())[held] += used
            else:
                done[held] += used
    for groups in open_.values():
        done += groups
    return done


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY, steps: int = 300) -> list[tuple[tuple[int, ...], int]]:
    """Configurations (their lengths) and how many sequences use each, serving ``histogram`` exactly."""
    plan: Counter = Counter()
    left = dict(histogram)
    if full := left.pop(capacity, 0):
        plan[(capacity,)] = full
    if left:
        lengths = np.array(sorted(left))
        counts = np.array([left[x] for x in lengths])
        for config, amount in fractional_plan(lengths, counts, capacity, steps):
            if times := int(amount):
                plan[tuple(int(lengths[k]) for k in sorted(config) for _ in range(config[k]))] += times
                for k, n in config.items():
                    left[int(lengths[k])] -= n * times
        plan += best_fit({x: n for x, n in left.items() if n}, capacity)
    return sorted(plan.items())


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length, ...), packed without gaps.

    Equal rows must not occur; no pieces give no sequences.
    """
    ranked = global_row_number(pieces, [F.col("length"), F.col("doc_id"), F.col("piece")], "_rank").drop("_rows")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    before = np.zeros(capacity + 2, np.int64)
    for length, count in histogram.items():
        before[length + 1] = count
    before = np.cumsum(before)
    # One line per configuration and distinct length: the ranks that it serves, and where they go.
    lines, sequence, served = [], 0, dict.fromkeys(histogram, 0)
    for config, times in packing_plan(histogram, capacity):
        offset = 0
        for length, copies in sorted(Counter(config).items()):
            lines.append((before[length] + served[length], copies, length, sequence, offset))
            served[length] += copies * times
            offset += copies * length
        sequence += times
    table = np.array(sorted(lines), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy() - 1
            first, copies, length, sequence, offset = table[np.searchsorted(table[:, 0], rank, side="right") - 1].T
            turn, slot = np.divmod(rank - first, copies)
            kept = [k for k, name in enumerate(batch.schema.names) if name != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in kept), pa.array(sequence + turn), pa.array(offset + slot * length)],
                [*(batch.schema.names[k] for k in kept), "sequence_id", "offset"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Where every piece of every document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return place_pieces(reliable_checkpoint(document_pieces(documents, tokenizer_file, capacity, end_id)), capacity)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: ``ids`` of each ``sequence_id``, from placed pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def document_packing(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(documents, tokenizer_file or default_tokenizer_file())
