"""Merging by score against the sentencepiece library."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martlens.llm import sentence_pieces
from martlens.llm.buffers import text_slices
from text_fixtures import texts

# Made-up texts with odd spaces, bytes without a piece, and the strings of special tokens.
ODD = [None, "", " ", "a  b", " a ", "a▁b", "ﬁ Å Å", "a\nb\tc\x00d", " x", "é", "<s> </s> <unk> <0x0A>",
       "漢字😀\U000e0001", "\r\n};\r\n", "﻿x", "", "▁", " ▁ ▁", "a" * 5000, "word, " * 5000]


@pytest.fixture
def model_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="aeinst é漢▁ \n\r;.'(){}1", max_size=40), min_size=1, max_size=4))
def test_merging_gives_the_ids_of_the_library(rows):
    own, encoder = sentence_pieces.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = []
    for _, _, raw, offsets in text_slices(sentence_pieces.word_marked(pa.array(rows))):
        ids, counts = encoder.encode(raw, offsets, own.end)
        found += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == own.library.encode(rows, add_eos=True)


def test_decoding_equals_the_library(model_file):
    own, _ = sentence_pieces.vocabulary(model_file)
    choose = random.Random(3)
    for _ in range(5000):
        ids = [1] * choose.randrange(2) + [choose.choice([0, choose.randrange(3, 259), choose.randrange(259, 32_000)]) for _ in range(choose.randrange(7))]
        assert own.spelling.decode(np.array(ids, np.uint32)) == own.library.decode(ids), ids


def test_digests_of_whole_documents(spark, texts, model_file, tmp_path):
    rows = [*enumerate(ODD), (3, "again"), (3, "again"), (None, "no id")]
    texts(rows).write.parquet(f"{tmp_path}/documents.parquet")
    library = sentence_pieces.vocabulary(model_file)[0].library
    expected = []
    for key, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        sums = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), library.decode(ids).encode())]
        expected.append((key, len(ids), *sums))
    got = [tuple(r) for r in sentence_pieces.document_pieces(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sentence_pieces.encode_documents(texts([]), model_file).collect() == []
