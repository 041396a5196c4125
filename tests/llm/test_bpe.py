import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tracklake.llm.bpe import Codec, decoded, encoded, tokenizer_file


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def codec():
    return Codec(tokenizer_file())


ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n\n a", "it's I'LL we'll", "aaaaaaaaaaaaa", "ééé ßß",
       "x<|endoftext|>y", "<|endoftext|>", " <|endoftext|> a  <|endoftext|>\n", "<|endoftext", " a  b",
       "\x1c a\x1f\x1f b \x85c", "日本語 テキスト", "👩‍👩‍👧 ok", "1234 56７８", "a\tb\r\nc", "z" * 3000, "\0 \0\0"]


def test_matches_the_library_on_odd_texts(library, codec):
    for text, ids in zip(ODD, codec.encode(ODD)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert codec.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t'stre!é1<|>"), st.characters(codec="utf-8")), max_size=40))
def test_matches_the_library_on_any_text(library, codec, text):
    ids, = codec.encode([text])
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_table_round_trip(spark):
    pick = random.Random(2)
    texts = [None, *ODD, *[" ".join(pick.choices(["the", "stone,", "été", "\n", "river."], k=50)) for _ in range(30)]]
    docs = spark.createDataFrame([(i % 20, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_tokens string")
    out = encoded(docs, tokenizer_file())
    for r in out.collect():
        assert r.n_tokens == len(r.ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    back = decoded(out.drop("text"), tokenizer_file())
    assert sorted(r.text for r in back.collect()) == sorted(t or "" for t in texts)


def test_empty_table(spark):
    assert encoded(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file()).count() == 0
