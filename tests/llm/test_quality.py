import random
import re
from collections import Counter

from tracklake.llm.quality import clean_documents, judged


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered), failed)


def prose(pick, n):
    pool = ["tree", "Über", "river", "stone,", "ñandú", "walks", "slowly", "green.", "light", "under", "water"]
    pool += ["".join(pick.choices("abcdefghijk", k=pick.randint(2, 9))) for _ in range(400)]
    return " ".join(pick.choices(pool, k=n))


def made_up_documents():
    """Clean prose, and corrupted text made up for the test: symbols, shouting, tables."""
    pick = random.Random(3)
    rows = [(prose(pick, pick.randint(60, 400)), True) for _ in range(160)]
    for kind in range(3):
        for _ in range(12):
            words = prose(pick, 120).split()
            rows.append(([" ".join(w + "***" for w in words), " ".join(w.upper() + "!!" for w in words),
                          " | ".join(words)][kind], False))
    return rows


def test_measures_match_a_plain_count(spark):
    pick = random.Random(9)
    texts = [None, "", " ", "a", "a b", "a b c", "a a a a", "x y z x y z", "a b c\n\na b c\n \n \nd", "\v\fa\r\n",
             "   b", "line\nline\nline", "<a|b> #1 $5 &", "z " * 5000]
    texts += ["\n".join(" ".join(pick.choices(["a", "b", "c", "É", "$x"], k=pick.randint(0, 9)))
                        for _ in range(pick.randint(1, 12))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = judged(docs).orderBy("doc_id").collect()
    assert [(*r.measures[:5], r.verdict.base_failed) for r in got] == [by_hand(t) for t in texts]


def test_votes_together_find_junk(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, i) for i, (t, _) in enumerate(rows)], "doc_id long, text string, votes int")
    kept = clean_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, (_, good) in enumerate(rows) if good]


def test_only_clean_documents(spark):
    pick = random.Random(4)
    docs = spark.createDataFrame([(i, prose(pick, 90)) for i in range(50)], "doc_id long, text string")
    assert clean_documents(docs).count() == 50


def test_empty_table(spark):
    assert judged(spark.createDataFrame([], "doc_id long, text string")).count() == 0
