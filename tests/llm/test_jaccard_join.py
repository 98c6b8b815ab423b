"""The similarity join against a brute-force comparison of all pairs."""

import random

import pytest

from riskloom.llm import jaccard_join
from riskloom.llm.jaccard_join import similar_documents


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()


def brute_force(rows, size, similarity):
    num, den = similarity
    sets = [shingle_set(t, size) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both, either = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            if both and den * both >= num * either:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    first = {}
    for (doc_id, _), at in zip(rows, label):
        first[at] = min(first.get(at, doc_id), doc_id)
    return sorted((d, len(s), first[at]) for (d, _), s, at in zip(rows, sets, label))


def edited_copies(seed, groups=6, copies=25):
    """Made-up texts: groups of copies with a few changed words, some of them copies of copies."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(groups):
        texts = [[f"w{rnd.randrange(400)}" for _ in range(rnd.choice([4, 9, 30, 80, 200]))]]
        for _ in range(copies):
            words = list(rnd.choice(texts))
            for _ in range(rnd.choice([0, 0, 1, 1, 2, 3, 6])):
                at = rnd.randrange(len(words))
                words[at:at + rnd.choice([0, 1])] = [f"w{rnd.randrange(400)}"]
            texts.append(words)
        rows += [" ".join(t) for t in texts]
    rnd.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("seed,size,similarity", [(1, 3, (90, 100)), (2, 5, (80, 100))])
def test_components_equal_brute_force(spark, seed, size, similarity):
    rows = edited_copies(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = similar_documents(docs, shingle_words=size, similarity=similarity)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, size, similarity)


def test_derived_answers_in_long_lists(spark, monkeypatch):
    """With lists of more than four sets counting as long, members are linked by their differences from the leader."""
    monkeypatch.setattr(jaccard_join, "SHORT_LIST", 4)
    rows = edited_copies(5)
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, similarity=(90, 100))
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 3, (90, 100))


def test_a_large_index_is_cut_into_parts(spark, monkeypatch):
    rows = edited_copies(7)
    steps, write = [], jaccard_join.written
    monkeypatch.setattr(jaccard_join, "written", lambda table, name: steps.append(name) or write(table, name))
    monkeypatch.setattr(jaccard_join, "KEYS_AT_ONCE", 500)
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, similarity=(90, 100))
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 3, (90, 100))
    assert 1 < steps.count("shared_keys") <= jaccard_join.MOST_KEY_PARTS


def test_parts_of_a_large_index_repeat_no_join(spark, monkeypatch):
    plans, write = [], jaccard_join.written

    def noted(table, name):
        if name == "shared_keys":
            plans.append(table._jdf.queryExecution().analyzed().toString())
        return write(table, name)

    monkeypatch.setattr(jaccard_join, "written", noted)
    monkeypatch.setattr(jaccard_join, "KEYS_AT_ONCE", 500)
    similar_documents(spark.createDataFrame(edited_copies(7), "doc_id long, text string"), shingle_words=3, similarity=(90, 100))
    assert len(plans) > 1 and not any("Join" in plan for plan in plans)


def test_sets_longer_than_a_short_sketch(spark):
    rnd = random.Random(9)
    shared = [f"s{i}" for i in range(900)]
    rows = []
    for i in range(24):
        words = shared[: rnd.choice([0, 300, 900])] + [f"w{i // 3}.{k}" for k in range(rnd.choice([500, 1100, 1180]))]
        for _ in range(rnd.choice([0, 20, 60])):
            words[rnd.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = brute_force(rows, 5, (80, 100))
    assert sorted(map(tuple, got.collect())) == expected
    assert 0 < sum(first != doc for doc, _, first in expected) < 20


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one "), (6, "one two"), (7, "ONE\ttwo"), (7, "one two"),
            (8, "x " * 50_000), (9, "long" * 50_000), (None, "one")]
    docs = spark.createDataFrame([(i, t, 0, "a") for i, t in rows], "doc_id long, text string, n int, node string")
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs, shingle_words=3).collect()}
    assert got == {(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 6), (8, 1, 8), (9, 1, 9),
                   (None, 1, 4)}


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
