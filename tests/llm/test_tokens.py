"""Token files and packed sequences against the tokenizer itself."""

import io
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martlens.llm import packing, token_files
from martlens.llm.tokens import encoded_texts
from text_fixtures import texts, tokenizer_file

ODD = [None, "", " ", "\n", "a\n", "\na", "a \nb", "a\n\nb", "it's  x", "é a  b", "<|endoftext|> hi", "a <|endoftext|> b", "a<|endoftext|>b<|endoftext", "a.\n<|endoftext|>\n<|endoftext|>,",
       "trail ", "x's 're", "漢字 b, c.", "a,b;;c", "word " * 3000]


def plain(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text, end: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet="aé漢 \n\t,.'19-s  \u0085X×", max_size=30), min_size=1, max_size=5))
def test_cut_texts_have_the_tokens_of_whole_ones(texts):
    import os

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = plain(file)
    for row, ids in encoded_texts(pa.array(texts), file, 0):
        assert ids.tolist() == encode(texts[row], 0).tolist()


def test_files_hold_every_document_in_order(spark, texts, tokenizer_file, tmp_path):
    rows = [(k * 7 % 31, t) for k, t in enumerate(ODD)]
    manifest = token_files.write_token_files(texts(rows), str(tmp_path), tokenizer_file, file_bytes=200)
    got = {r.doc_id: r for r in token_files.read_token_files(manifest, str(tmp_path)).collect()}
    start, encode = 0, plain(tokenizer_file)
    for key, text in sorted(rows):
        ids = encode(text, 0)
        assert (got[key].start, got[key].n_tokens, got[key].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert manifest.count() > 1
    assert token_files.read_token_files(token_files.write_token_files(texts([]), str(tmp_path), tokenizer_file), str(tmp_path)).collect() == []


def test_full_files_are_followed_by_further_ones(texts, tokenizer_file, tmp_path):
    rows = [(k, f"text number {k}") for k in range(400)]
    manifest = token_files.write_token_files(texts(rows), str(tmp_path), tokenizer_file, file_bytes=200)
    assert manifest.count() > 16  # several files for each of the tasks
    assert sorted(r.doc_id for r in token_files.read_token_files(manifest, str(tmp_path)).collect()) == list(range(400))


def test_reader_picks_documents_and_notices_damage():
    out = io.BytesIO()
    token_files.write_file(out, [(k, np.arange(k * 10, dtype=np.uint32)) for k in (3, 5, 9)])
    data = bytearray(out.getvalue())
    assert [(k, len(ids)) for k, ids in token_files.read_documents(pa.BufferReader(bytes(data)), [5])] == [(5, 50)]
    table = token_files.read_table(pa.BufferReader(bytes(data)))[1]
    data[int(table["packed"][0]) - 2] ^= 1
    with pytest.raises(Exception):
        list(token_files.read_documents(pa.BufferReader(bytes(data)), [3]))


def test_plan_serves_the_histogram_with_few_sequences():
    lengths = np.minimum(1023, np.random.default_rng(0).lognormal(5.5, 1, 30_000).astype(int) + 1)
    histogram = Counter(lengths.tolist()) + Counter({1024: 17})
    plan = packing.packing_plan(histogram)
    served = Counter()
    for config, times in plan:
        assert sum(config) <= 1024
        for length in config:
            served[length] += times
    assert served == histogram
    assert sum(times for _, times in plan) <= 1.005 * sum(k * n for k, n in histogram.items()) / 1024 + 1
    assert packing.packing_plan({}) == []


def test_pieces_lie_gapless_in_sequences(texts, tokenizer_file):
    placed = packing.place_pieces(packing.document_pieces(texts(list(enumerate(ODD))), tokenizer_file, with_ids=True)).collect()
    encode = plain(tokenizer_file)
    for key, text in enumerate(ODD):
        own = sorted((r for r in placed if r.doc_id == key), key=lambda r: r.piece)
        assert [i for r in own for i in r.ids] == encode(text, 2).tolist()
        assert all(r.length == 1024 for r in own[1:])
    ends = Counter()
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 1024
    assert packing.pack_documents(texts([]), tokenizer_file).collect() == []
