import hashlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tracklake.llm import alignment
from tracklake.llm.bpe import byte_symbols, tokenizer_file

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def tokens(text):
    """Ids and bytes of both sides for a whole text, straight from the libraries."""
    a = Tokenizer.from_str(tokenizer_file())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=alignment.piece_model())
    codes = byte_symbols()
    left = a.encode(" " + text, add_special_tokens=False)
    right = b.encode(text)
    pieces = [b.id_to_piece(i) for i in right]
    return (list(zip(left.ids, [bytes(codes[c] for c in t) for t in left.tokens])),
            list(zip(right, [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
                             for p in pieces])))


def spans(side):
    at = 0
    for i, data in side:
        yield i, at, at + len(data)
        at += len(data)


def expected(texts):
    """Compare every token of one side with every token of the other."""
    docs, total = [], Counter()
    for text in texts:
        a, b = tokens(text) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            docs.append(None)
            continue
        a, b = list(spans(a)), list(spans(b))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {f for _, _, f in b})
        groups = [",".join(str(i) for i, _, e in a if s < e <= t) + "|" + ",".join(str(j) for j, _, e in b if s < e <= t)
                  for s, t in zip([0, *cuts], cuts)]
        docs.append((len(a), len(b), links, groups))
        total.update(links)
    top = Counter()
    for (_, j), n in total.items():
        top[j] = max(top[j], n)
    return [(0, 0, 0, 0, 0, 0, "") if d is None else
            (d[0], d[1], len(d[3]), len(d[2]), sum(total[p] == top[p[1]] for p in d[2]), sum(total[p] for p in d[2]),
             hashlib.sha256(";".join(d[3]).encode()).hexdigest()) for d in docs]


TEXTS = ["", None, "a", " ", "  ", "\n", "hello world", " hello  world \n\n x\ty\n", "naïve café 東京タワー 🎉🎉", "it's <s> </s> <|endoftext|>",
         "a▁b", "x　y\xa0z   q", "tab\t\tend ", "\x1c\x1d a\x1cb", "the the the the the", "don't stop", "\r\n\r\nline", "f();\r\n  g(x);\r\r\n", "end;\r",
         "1234567 89.5%", "\x00 nul", "word " * 40]


@pytest.mark.parametrize("chars", [1 << 20, 8])
def test_equals_comparing_all_tokens(spark, monkeypatch, chars):
    monkeypatch.setattr(alignment, "PIECE_CHARS", chars)
    monkeypatch.setattr(alignment, "BLOCK_CHARS", chars * 10)
    monkeypatch.setattr(alignment, "HELD_LINKS", chars)
    texts = TEXTS + TEXTS[5:9]
    rows = [(i // 2, t, "kept", 7) for i, t in enumerate(texts)]  # ids repeat, and a column is named like an added one
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string, n_a int").repartition(3)
    out = alignment.aligned(docs, tokenizer_file(), alignment.piece_model())
    assert out.columns == ["doc_id", "pair", *COLUMNS]
    want = sorted((i // 2, *e) for i, e in enumerate(expected(texts)))
    assert sorted(tuple(r) for r in out.drop("pair").collect()) == want


def test_counts_of_pairs(spark):
    docs = spark.createDataFrame([(i, "one two " * (i % 5) + "three") for i in range(200)], "doc_id long, text string").coalesce(1)
    _, postings = alignment.indexed(docs, tokenizer_file(), alignment.piece_model())
    assert {r.dense for r in postings.collect()} == {True}
    pairs = alignment.pair_counts(postings, 32000).collect()
    assert sorted((r.links, r.docs) for r in pairs) == [(200, 200), (400, 160), (400, 160)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.aligned(docs, tokenizer_file(), alignment.piece_model()).collect() == []
