import random

import numpy as np
import xxhash

from tracklake.llm.simhash import _reach, near_duplicates, near_links, one_of_each


def simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, prints, distance=3):
    label = list(ids)
    moved = True
    while moved:
        moved = False
        for i in range(len(ids)):
            for j in range(len(ids)):
                if (prints[i] ^ prints[j]).bit_count() <= distance and label[j] < label[i]:
                    label[i], moved = label[j], True
    return label


def made_up_texts(seed=5):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeÉß", k=pick.randint(1, 6))) for _ in range(300)]
    bases = [pick.choices(words, k=pick.randint(40, 300)) for _ in range(12)]
    texts = [None, "", " \n", "one", "One", "a b", "A  B", "a b c"]
    for _ in range(90):
        text = list(pick.choice(bases))
        for _ in range(pick.choice([0, 0, 1, 1, 2, 8])):
            text[pick.randrange(len(text))] = pick.choice(words)
        texts.append(" ".join(text))
    return texts


def test_matches_brute_force(spark):
    texts = made_up_texts()
    ids = [7 * i + 1 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, fingerprint long")
    prints = [simhash(t) for t in texts]
    want = smallest_reachable(ids, prints)
    got = near_duplicates(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, f"{p:016x}", c) for i, p, c in zip(ids, prints, want)]
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


def test_links_connect_chains_and_crowds(spark):
    pick = random.Random(1)
    prints = {0, (1 << 64) - 1}
    for _ in range(6):
        centre = pick.getrandbits(64)
        for _ in range(60):
            centre ^= sum(1 << b for b in pick.sample(range(64), pick.choice([1, 2, 3, 4])))
            prints.add(centre)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    parent = {p: p for p in signed}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        parent[root(a)] = root(b)
    want = smallest_reachable(list(range(len(prints))), prints)
    same = {}
    for p, w in zip(signed, want):
        assert same.setdefault(w, root(p)) == root(p)
    assert len(set(same.values())) == len(same)


def test_reach_needs_no_pair_list():
    crowd = np.arange(64, dtype=np.uint64)
    (root, members), = _reach(crowd, 3)
    assert root == 0 and sorted(members.tolist()) == list(range(1, 64))


def test_repeated_rows_and_missing_ids(spark):
    rows = [(5, "x y z"), (5, "x y z"), (5, "other words here now"), (None, "x y z"), (None, "alone at last, here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs).collect()
    assert len(got) == 5
    assert sorted((r.doc_id is None, r.component_id is None) for r in got) == [
        (False, False), (False, False), (False, False), (True, False), (True, True)]
    assert one_of_each(docs).count() == 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    assert one_of_each(docs).count() == 0


def test_keeps_texts_without_an_id_apart(spark):
    rows = [(None, "plumless"), (None, "buckeroo")]  # both have the same 32-bit checksum
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in one_of_each(docs).collect()) == ["buckeroo", "plumless"]
