"""Runs found through synchronising sets equal those of a plain search over all periods."""

import hashlib
import random

import pytest

from riskloom.llm.hashing import exact_word_hashes
from riskloom.llm.periodic_runs import collapse_runs, describe_runs, find_runs

DOCS = "doc_id long, text string"


def plain_runs(words):
    out = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j - i + p >= max(6, 4 * p):
                out.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((s, n, p) for (s, n), p in out.items())


def plain_collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def made_up_texts():
    """Random words with planted repeats of all lengths, nested repeats and near misses."""
    rnd = random.Random(11)
    for _ in range(400):
        words = []
        for _ in range(rnd.randrange(1, 6)):
            unit = [rnd.choice("abcdefgh"[: rnd.choice([1, 2, 8])]) for _ in range(rnd.choice([1, 2, 3, 7, 8, 9, 20, 33, 64]))]
            if rnd.random() < 0.3:
                unit = (unit * 5)[: rnd.randrange(1, 60)] + [rnd.choice("xyz")]
            words += (unit * rnd.randrange(1, 9))[: rnd.randrange(1, 400)]
            words += [str(rnd.randrange(9)) for _ in range(rnd.randrange(3))]
        yield words


def test_runs_equal_a_plain_search():
    texts = list(made_up_texts())
    found = find_runs([exact_word_hashes(" ".join(t).encode()) for t in texts])
    expected = [plain_runs(t) for t in texts]
    assert [[tuple(r) for r in f.tolist()] for f in found] == expected
    assert max(p for runs in expected for _, _, p in runs) > 60


def test_collapsed_texts_and_odd_rows(spark):
    rows = [(i, "\n ".join(t)) for i, t in enumerate(list(made_up_texts())[:60])]
    odd = [(-1, None), (-2, ""), (-3, " \n\t"), (-4, "A a A a A a A a"), (-4, "A a A a A a A a"), (None, "w " * 30_000),
           (-6, "y" * 100_000), (-7, "           ")]
    docs = spark.createDataFrame([(*r, 1) for r in rows + odd], DOCS + ", runs int").repartition(3)
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows + odd)
    for r in got:
        words = [w.decode() for w in (r.text or "").encode().split()]
        assert [tuple(x) for x in r.runs] == (expected := plain_runs(words) if r.doc_id is not None else [(0, 30_000, 1)])
        assert r.collapsed == (plain_collapsed(words, expected) if r.doc_id is not None else "w")
    assert collapse_runs(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize(("text", "best", "lines"), [
    ("a a a a a a b c b c b c b c", (0, 6, 1, 6000), "0,6,1\n6,8,2\n"),
    ("b c b c b c b c b x x x x x x", (9, 6, 1, 6000), "0,9,2\n9,6,1\n"),
    (None, (None,) * 4, "")])
def test_description(spark, text, best, lines):
    row = describe_runs(spark.createDataFrame([(1, text)], DOCS)).first()
    assert (row.start, row.length, row.period, row.exponent_milli) == best
    assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
