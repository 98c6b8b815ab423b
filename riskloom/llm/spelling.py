"""Grouping of spelling variants by composing finite-state machines.

The vocabulary, as a minimal acceptor, is composed with a transducer that makes
exactly one edit and with the acceptor again. Every accepted path reads a word
on one side and a near word on the other.

The composed machine is split by initial state. One edit leaves the first or
the last half of the shorter word as it is, so two near words share a half at
the same end. Each half is the initial state of one part, which holds only the
rests of the words with that half. Parts are packed into tasks of bounded
size, and a half that very many words share is dealt out over several tasks.
"""

from __future__ import annotations

import os.path
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import discard, written

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_CHARS = 6
MIN_COUNT = 5
# A variant's form occurs at least this many times as often.
FORM_RATIO = 5
# Rests of words that one task holds, on average, and words that one part of a shared half holds, on average.
TASK_ROWS = 50_000
HALF_WORDS = 20_000
# Different words that a counting task holds before it passes them on.
_HELD_WORDS = 200_000


class Acceptor:
    """The smallest deterministic machine that accepts exactly the given words, which come sorted and distinct."""

    def __init__(self, words: Iterable[str]):
        self.arcs: list[dict[str, int]] = [{}]
        self.final = [False]
        self._known: dict[tuple, int] = {}
        path, last = [0], ""
        for word in words:
            common = len(os.path.commonprefix((last, word)))
            self._share(path, last, common)
            for letter in word[common:]:
                self.arcs[path[-1]][letter] = len(self.arcs)
                path.append(len(self.arcs))
                self.arcs.append({})
                self.final.append(False)
            self.final[path[-1]] = True
            last = word
        self._share(path, last, 0)

    def _share(self, path: list[int], word: str, keep: int) -> None:
        """Replace the states of ``word`` beyond ``keep`` letters by equal ones that exist."""
        for depth in range(len(word), keep, -1):
            state = path.pop()
            same = self._known.setdefault((self.final[state], *self.arcs[state].items()), state)
            self.arcs[path[-1]][word[depth - 1]] = same

    def _both(self, a: int, b: int, not_first: str = "") -> Iterator[str]:
        """Everything accepted from state ``a`` and from state ``b``, but for what begins with ``not_first``."""
        stack = [(a, b, "")]
        while stack:
            a, b, read = stack.pop()
            if self.final[a] and self.final[b]:
                yield read
            other = self.arcs[b]
            for letter, state in self.arcs[a].items():
                if letter in other and (read or letter != not_first):
                    stack.append((state, other[letter], read + letter))

    def one_edit_pairs(self) -> Iterator[tuple[str, str]]:
        """Every pair of accepted words that differ by one edit, once, the shorter or smaller word first.

        Up to the edit both acceptors read the same letters, so they are in the
        same state. An inserted letter counts at the last place that gives the word.
        """
        stack = [(0, "")]
        while stack:
            state, read = stack.pop()
            arcs = list(self.arcs[state].items())
            for i, (letter, after) in enumerate(arcs):
                for rest in self._both(state, after, letter):
                    yield read + rest, read + letter + rest
                for other, beside in arcs[i + 1:]:
                    for rest in self._both(after, beside):
                        yield read + letter + rest, read + other + rest
                stack.append((after, read + letter))


def count_words(docs: DataFrame, *, text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``word`` and ``n``: how often each run of ``min_chars`` letters or more occurs, with A-Z lower-cased."""
    find = re.compile(f"{LETTERS}{{{min_chars},}}").findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def pass_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())],
                                             names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                counts.update(find((text.as_py() or b"").lower().decode()))
                if len(counts) > _HELD_WORDS:
                    yield pass_on()
        yield pass_on()

    texts = docs.select(F.col(text_col).cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _halves(words: DataFrame, min_chars: int) -> DataFrame:
    """Each word under its own halves, and under those that a word one letter shorter could share with it."""
    chars = F.char_length("word")
    found = []
    for length in (chars, chars - 1):
        first = F.floor(length / 2).cast("int")
        found += [F.struct(length.alias("length"), F.lit(True).alias("first"), F.left("word", first).alias("half")),
                  F.struct(length.alias("length"), F.lit(False).alias("first"), F.right("word", length - first).alias("half"))]
    return (words.select("word", "n", F.explode(F.array(*found)).alias("key"))
            .select("word", "n", "key.*").filter(F.col("length") >= min_chars))


def near_words(words: DataFrame, *, min_chars: int = MIN_CHARS, half_words: int = HALF_WORDS) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced character, in both directions.

    ``words`` has distinct ``word`` values of at least ``min_chars`` characters, and ``n``. Returns ``word``,
    ``other`` and ``other_n``.
    """
    key = ["length", "first", "half"]
    rests = _halves(words, min_chars)
    shared = rests.groupBy(*key).agg(F.count("*").alias("holders")).filter(F.col("holders") > half_words)
    parts = F.coalesce(F.floor(F.col("holders") / half_words) + 1, F.lit(1)).cast("int")
    own, other = F.col("own"), F.col("other")
    # A pair of words meets where the pair of their parts does: once.
    dealt = (rests.join(shared, key, "left").withColumn("parts", parts)
             .withColumn("own", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("place", F.struct(*key, F.least(own, other).alias("a"), F.greatest(own, other).alias("b"))))
    tasks = words.count() * 4 // TASK_ROWS + 1

    def run(table: pa.Table) -> pa.Table:
        places = defaultdict(list)
        for row in zip(*[table[c].to_pylist() for c in ("length", "first", "half", "a", "b", "own", "word", "n")],
                       strict=True):
            places[row[:5]].append(row[5:])
        out: list[tuple[str, str, int]] = []
        for (length, first, half, a, b), held in places.items():
            if len(held) == 1:
                continue
            known = {word[len(half):] if first else word[:-len(half)][::-1]: (own, word, n) for own, word, n in held}
            for x, y in Acceptor(sorted(known)).one_edit_pairs():
                (x_part, x_word, x_n), (y_part, y_word, y_n) = known[x], known[y]
                # The pair belongs to the shorter word's halves, and to the last half only if the first ones differ.
                if len(x_word) == length and (a == b or x_part != y_part) and (
                        first or x_word[:length // 2] != y_word[:length // 2]):
                    out += [(x_word, y_word, y_n), (y_word, x_word, x_n)]
        word, other, n = zip(*out, strict=True) if out else ([], [], [])
        return pa.table({"word": pa.array(word, pa.string()), "other": pa.array(other, pa.string()),
                         "other_n": pa.array(n, pa.int64())})

    return (dealt.select("word", "n", "own", "place.*", F.pmod(F.xxhash64("place"), F.lit(tasks)).alias("task"))
            .groupBy("task").applyInArrow(run, "word string, other string, other_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Every round doubles the steps that a word has taken."""
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        step = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                       "spelling_roots")
        discard(roots)
        roots = step


def group_variants(docs: DataFrame, *, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                   form_ratio: int = FORM_RATIO) -> DataFrame:
    """The words of a corpus, each with the more frequent spelling that it is a variant of.

    A word is a longest run of Latin letters with A-Z lower-cased, of ``min_chars`` letters
    and ``min_count`` occurrences at least. Its ``form`` is the near word that occurs most often (of
    equals the first in code-point order), if that one is ``form_ratio`` times as frequent, else null. ``root`` is
    the end of the chain of forms, the word itself if it has none. ``n``, ``n_near`` and ``form_n`` count
    occurrences, near words and the form's occurrences. Null and empty texts have no words; other columns are ignored.
    """
    words = written(count_words(docs, text_col=text_col, min_chars=min_chars).filter(F.col("n") >= min_count), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), "other"))
    near = near_words(words, min_chars=min_chars).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= form_ratio * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "spelling_forms")
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
