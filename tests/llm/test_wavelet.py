import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tracklake.llm.bpe import tokenizer_file
from tracklake.llm.wavelet import WaveletMatrix, _encoder, read_documents, write_shards


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(tokenizer_file())


@pytest.mark.parametrize("top,n", [(1, 1), (1, 700), (5, 2000), (50_257, 3000), (1 << 20, 1500), (50_257, 0)])
def test_file_answers_like_the_sequence(top, n):
    ids = np.random.default_rng(n).integers(0, top, n).astype(np.uint32)
    ids[::3] = top // 2
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert matrix.ids().tolist() == ids.tolist()
    pick = random.Random(n)
    for _ in range(60 if n else 0):
        at = pick.randrange(n)
        value = int(ids[at])
        assert matrix.access(at) == value
        assert matrix.rank(value, at) == int((ids[:at] == value).sum())
        assert matrix.select(value, matrix.rank(value, at)) == at
    assert matrix.count(top + 7) == int((ids == top + 7).sum())
    with pytest.raises(IndexError):
        matrix.select(top // 2, n)


def test_documents_read_back_in_order(spark):
    pick = random.Random(8)
    rows = [(pick.randrange(10**12), " ".join(pick.choices(["été", "the", "\n", "  ", "stone"], k=pick.randint(0, 90))))
            for _ in range(200)]
    rows += [(rows[0][0], rows[0][1]), (rows[1][0], "another text"), (None, "last"), (3, None), (4, "<|endoftext|> x")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int").repartition(7)
    got = read_documents(write_shards(docs, tokenizer_file(), shard_tokens=500)).orderBy("start").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for doc, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
    start = 0
    for r in got:
        assert r.start == start
        start += r.n_tokens
    order = [r.doc_id if r.doc_id is not None else 2**63 for r in got]
    assert order == sorted(order)
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted([(r.doc_id, r.n_tokens, r.ids_crc32) for r in got], key=key) == sorted(want, key=key)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_documents(write_shards(docs, tokenizer_file())).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \n\t'stre!é1<|>\x1c\x85"), st.characters(codec="utf-8")), max_size=30), max_size=4))
def test_chunks_encode_like_whole_texts(library, texts):
    texts = [*texts, "a <|endoftext|> b<|endoftext|>c \n d", " x", "x ", "x \n", "x\n y"]
    for _ in range(2):
        got = [np.frombuffer(b, np.uint32).tolist() for b in _encoder(tokenizer_file())(texts)]
        assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]
