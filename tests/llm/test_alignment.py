"""Token alignment against a plain version that walks over the bytes of each text."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from martlens.llm import alignment
from martlens.llm.sentence_pieces import vocabulary
from martlens.llm.tokens import load_tokenizer
from text_fixtures import texts, tokenizer_file

# Made-up texts; the one with a word mark is not spelled by its tokens.
ODD = [None, "", " ", "  two  spaces ", "word", "a▁b", "naïve 漢字, 😀!", "a\nb\tc\x00d", "<|endoftext|> <s> x", "it's 1234 e f", "internationalisation " * 2000]


def plain(rows, byte_file, piece_file):
    """Expected results of all rows (doc_id, text)."""
    tokenizer, own = load_tokenizer(byte_file), vocabulary(piece_file)[0]
    tokenizer.encode_special_tokens = True
    letters = alignment.byte_letters()
    documents, counts = [], Counter()
    for key, text in rows:
        whole = f" {text}".encode() if text else b""
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = own.library.encode(text) if text else []
        spelled = [[bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]]
        spelled.append([bytes([int(p[3:5], 16)]) if own.library.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [own.library.id_to_piece(i)]])
        if any(b"".join(side) != whole for side in spelled):
            a, b, spelled = [], [], [[], []]
        ranges = []
        for side in spelled:
            ends = [*accumulate(map(len, side))]
            ranges.append(list(zip([0, *ends], ends)))
        owner = [[k for k, (start, end) in enumerate(side) for _ in range(start, end)] for side in ranges]
        links = sorted(set(zip(*owner)))
        shared = sorted({end for _, end in ranges[0]} & {end for _, end in ranges[1]})
        groups = [
            "|".join(",".join(str(i) for i, (_, e) in zip(ids, side) if start < e <= end) for ids, side in zip((a, b), ranges))
            for start, end in zip([0, *shared], shared)
        ]
        pairs = [(a[i], b[j]) for i, j in links]
        counts.update(pairs)
        documents.append((key, len(a), len(b), groups, pairs))
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for key, n_a, n_b, groups, pairs in documents:
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield key, n_a, n_b, len(groups), len(pairs), sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs), digest


@given(st.sets(st.integers(1, 30)), st.sets(st.integers(1, 30), min_size=1), st.integers(0, 30))
def test_cuts_are_the_common_ends(a, b, split):
    a, b = sorted(a), sorted(b)
    middle = sum(x < split for x in a)
    cuts = alignment.shared_cuts(np.array(a, int), np.array(b), np.array([0, middle]), np.array([middle, len(a)]))
    assert cuts.tolist() == [a.index(x) for x in a if x in b]


def test_alignment_of_whole_documents(spark, texts, tokenizer_file, tmp_path):
    piece_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [*enumerate(ODD), (4, "word"), (4, "word"), (None, "no id"), *((100 + k, f"word number {k * k}, {text}") for k in range(40) for text in ODD[3:7])]
    texts(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in alignment.document_alignment(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(plain(rows, tokenizer_file, piece_file), key=str)
    assert alignment.align_documents(texts([]), tokenizer_file, piece_file).collect() == []
    assert [r.n_a for r in alignment.align_documents(texts([(1, None)]), tokenizer_file, piece_file).collect()] == [0]
