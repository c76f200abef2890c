"""Token files: every document an independent Zstandard frame, with a seek table at the end of the file.

Layout of a file, all integers little-endian:

* one Zstandard frame per document: its ids as unsigned 32-bit integers;
* a skippable frame with the documents' ids as signed 64-bit integers, in frame order;
* a skippable frame with the seek table of the public seekable Zstandard format: per frame its
  compressed size, decompressed size and a CRC-32 of the decompressed bytes, then the number of
  frames, a flag byte and the magic number.

Any Zstandard tool can decompress a whole file.  A reader that wants a few documents reads the end
of the file, then only those documents' frames.

Files are written by the tasks of a range-partitioned job, in ascending document order.  Each
attempt writes under a name of its own, and only the files of successful attempts enter the
manifest, so lost executors and repeated tasks leave the result whole.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlens.llm.tokens import default_tokenizer_file, encoded_texts
from martlens.operators.lineage import checkpoint_root, reliable_checkpoint

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("crc", "<u4")])
# A new file begins once this many compressed bytes are written.
FILE_BYTES = 128_000_000


MANIFEST = pa.schema(
    {"path": pa.string(), "first_doc": pa.int64(), "last_doc": pa.int64(), "documents": pa.int64(), "tokens": pa.int64()}
)


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder given as a path or URI."""
    if ":/" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def write_file(out, documents: Iterable[tuple[int, np.ndarray]], limit: int = FILE_BYTES) -> tuple[int, int, int, int] | None:
    """Write documents (id, token ids) to an open file until it is full.

    Returns its first and last document id, number of documents and number of tokens.
    """
    pack = zstandard.ZstdCompressor(level=1, write_checksum=False, write_content_size=True)
    keys, entries, written = [], [], 0
    for key, ids in documents:
        data = ids.astype("<u4").tobytes()
        frame = pack.compress(data)
        out.write(frame)
        keys.append(key)
        entries.append((len(frame), len(data), zlib.crc32(data)))
        written += len(frame)
        if written >= limit:
            break
    if not keys:
        return None
    table = np.array(entries, ENTRY)
    index = np.array(keys, "<i8").tobytes()
    out.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
    out.write(struct.pack("<II", SKIPPABLE, table.nbytes + 9) + table.tobytes())
    out.write(struct.pack("<IBI", len(table), 0, SEEKABLE))
    return keys[0], keys[-1], len(keys), int(table["size"].astype(np.int64).sum()) // 4


def read_table(source) -> tuple[np.ndarray, np.ndarray]:
    """Document ids and seek table of an open file."""
    size = source.size()
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the file")
    start = size - 9 - count * ENTRY.itemsize - 8 - count * 8
    source.seek(start)
    block = source.read(count * 8 + 8 + count * ENTRY.itemsize)
    return np.frombuffer(block, "<i8", count), np.frombuffer(block, ENTRY, count, count * 8 + 8)


def read_documents(source, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Ids of each document, or of the wanted ones only; a damaged frame raises ``ValueError``."""
    keys, table = read_table(source)
    starts = np.cumsum(table["packed"].astype(np.int64)) - table["packed"]
    chosen = range(len(keys)) if wanted is None else np.flatnonzero(np.isin(keys, list(wanted)))
    unpack = zstandard.ZstdDecompressor()
    at = 0
    source.seek(0)
    for k in chosen:
        if at != starts[k]:
            source.seek(int(starts[k]))
        data = unpack.decompress(source.read(int(table["packed"][k])), max_output_size=int(table["size"][k]))
        at = starts[k] + table["packed"][k]
        if zlib.crc32(data) != table["crc"][k]:
            raise ValueError(f"document {keys[k]}: its checksum differs")
        yield int(keys[k]), np.frombuffer(data, "<u4")


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Encode ``documents`` (doc_id, text) into token files under ``folder``, a path or URI all tasks reach.

    Returns the manifest, one row per file in document order: path, first_doc, last_doc, documents,
    tokens and start (the tokens of all files before it).  A null or empty text is its end id alone;
    rows without a doc_id are left out; repeated ids are kept as they are; no rows give no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)

        def rows() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                keys = batch.column("doc_id").to_numpy()
                for row, ids in encoded_texts(batch.column("text"), tokenizer_file, end_id):
                    yield int(keys[row]), ids

        source = rows()
        while (first := next(source, None)) is not None:
            path = f"{root}/{uuid.uuid4().hex}.tok.zst"
            with store.open_output_stream(path, compression=None) as out:
                # A chain leaves its source open when a full file stops reading; the next file goes on from there.
                done = write_file(out, chain([first], source), file_bytes)
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (path, *done)], schema=MANIFEST)

    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    ordered = (
        documents.select("doc_id", "text")
        .where(F.col("doc_id").isNotNull())
        .repartitionByRange(_partitions(documents.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id")
    )
    files = reliable_checkpoint(
        ordered.mapInArrow(write, "path string, first_doc long, last_doc long, documents long, tokens long")
    )
    before = W.orderBy("first_doc", "last_doc", "path").rowsBetween(W.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Read token files back, whole: doc_id, start, n_tokens and ids_crc32 of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with store.open_input_file(path) as source:
                    found = [(key, len(ids), zlib.crc32(ids)) for key, ids in read_documents(source)]
                keys, sizes, sums = (np.array(x, np.int64) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (keys, start + np.cumsum(sizes) - sizes, sizes, sums)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = manifest.select("path", "start").repartition(_partitions(manifest.sparkSession))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared checkpoint folder and report what the files hold."""
    folder = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    manifest = write_token_files(documents, folder, tokenizer_file or default_tokenizer_file())
    return read_token_files(manifest, folder)
