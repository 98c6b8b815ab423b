"""Near words and forms equal those of a comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from riskloom.llm.spelling import Acceptor, group_variants, near_words


def one_edit(x, y):
    """Whether x and y differ by exactly one inserted, deleted or replaced character."""
    if len(x) > len(y):
        x, y = y, x
    if len(y) - len(x) > 1 or x == y:
        return False
    i = next((i for i, (a, b) in enumerate(zip(x, y)) if a != b), len(x))
    return x[i + (len(x) == len(y)):] == y[i + 1:]


def made_up_words(n, letters="abé", lengths=(6, 7, 8, 11)):
    rnd = random.Random(n)
    return sorted({"".join(rnd.choices(letters, k=rnd.choice(lengths))) for _ in range(n)})


def test_acceptor_composition_finds_every_pair_once():
    words = made_up_words(300, lengths=(0, 1, 2, 3, 4, 5))
    pairs = list(Acceptor(words).one_edit_pairs())
    assert len({frozenset(p) for p in pairs}) == len(pairs)
    assert {frozenset(p) for p in pairs} == {frozenset((x, y)) for x in words for y in words if one_edit(x, y)}
    assert all(len(x) <= len(y) for x, y in pairs)


def test_acceptor_shares_equal_endings():
    assert len(Acceptor(sorted(a + b for a in "xyz" for b in ("ing", "ings"))).arcs) < 24
    assert len(set(Acceptor(["aing", "bing"]).arcs[0].values())) == 1


@pytest.mark.parametrize("half_words", [20_000, 7])
def test_near_words_equal_a_comparison_of_all_pairs(spark, half_words):
    words = made_up_words(700)
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = [tuple(r) for r in near_words(table, half_words=half_words).collect()]
    assert sorted(got) == sorted((x, y, i) for x in words for i, y in enumerate(words) if one_edit(x, y))


def expected_variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    out = {}
    for w in n:
        near = sorted((-n[o], o) for o in n if one_edit(w, o))
        form = near[0][1] if near and -near[0][0] >= 5 * n[w] else None
        out[w] = [form, w, n[w], len(near), n.get(form)]
    for w, row in out.items():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return sorted((w, *row) for w, row in out.items())


def test_variants_equal_brute_force(spark):
    rnd = random.Random(3)
    # Made up: chains of ever rarer misspellings, in mixed case and with other characters between the words.
    chain = ["straßenbahn", "strassenbahn", "Strasenbahn", "STRASENBAN", "trasenban", "ÉTUDES", "études", "étude"]
    words = [w for i, w in enumerate(chain) for _ in range(5 ** (4 - i % 5))] + made_up_words(200, "ab") * 6
    rnd.shuffle(words)
    texts = [rnd.choice([" ", "\n", "9", "-", "漢"]).join(words[i:i + 40]) for i in range(0, len(words), 40)]
    texts += [None, "", "  ", "abcdefg" * 2000, "word " * 10]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    assert sorted(map(tuple, group_variants(docs).collect())) == expected_variants(texts)


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "text string")).count() == 0
    assert group_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
