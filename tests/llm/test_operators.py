"""The corpus operators on small made-up rows: brute-force versions, round trips and odd rows."""

import gc
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.bpe import BytePairCodec, default_tokenizer, encode_texts
from riskloom.llm.chat_format import describe_formatted, escape, format_conversations, unescape
from riskloom.llm.decontamination import find_passages
from riskloom.llm.language_id import fit_languages, identify_languages
from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.llm.lm_scoring import score_documents
from riskloom.llm.personal_data import find_personal_data, sanitise
from riskloom.llm.templates import compile_template, parse
from riskloom.llm.toxicity import fit_toxicity, score_toxicity
from riskloom.llm.voronoi_join import top_k_products

DOCS = "doc_id long, text string"
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "x"), (4, "x"), (None, "word " * 30_000), (6, "y" * 100_000), (7, "#!? 12")]


def test_bpe_equals_the_tokenizers_library():
    with open(default_tokenizer(), encoding="utf-8") as f:
        codec = BytePairCodec(f.read())
    library = Tokenizer.from_file(default_tokenizer())
    rnd = random.Random(5)
    letters = "abcdefgh ist'sΣéßİ́ẞ漢🙂\x85\x1c.,!19\n"
    texts = ["".join(rnd.choices(letters, k=rnd.randrange(60))) for _ in range(2000)]
    for text in [*texts, "", "a" * 3000, "end <|endoftext|>x"]:
        pieces = codec.pieces(text)
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(b"".join(p[0] for p in pieces), "<u4").tolist() == ids
        assert " ".join(p[1] for p in pieces) == library.decode(ids, skip_special_tokens=False)


def test_bpe_odd_rows(spark):
    got = encode_texts(spark.createDataFrame([(*r, 1) for r in ODD], DOCS + ", ids int"), default_tokenizer()).collect()
    assert len(got) == len(ODD)
    assert {r.n_tokens for r in got if r.doc_id in (1, 2, 3)} == {0}
    assert encode_texts(spark.createDataFrame([], DOCS), default_tokenizer()).count() == 0


def test_bpe_leaves_no_tables_in_the_worker(spark):
    docs = spark.createDataFrame(ODD, DOCS).repartition(4)
    assert encode_texts(docs, default_tokenizer()).count() == len(ODD)

    def codecs_left(batches):
        for _ in batches:
            gc.collect()
            yield pa.RecordBatch.from_pydict({"n": [sum(isinstance(x, BytePairCodec) for x in gc.get_objects())]})

    assert spark.range(0, 16, 1, 16).mapInArrow(codecs_left, "n long").agg(F.sum("n")).first()[0] == 0


def test_line_dedup_keeps_the_last_holder(spark):
    line = "A line that several pages share"
    rows = [(i, f"own {i}\n  {line.upper()} \n{line}") for i in range(3)] + [(9, "short\nshort"), (8, None)]
    got = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert [got[i].text for i in (0, 1)] == ["own 0", "own 1"]
    assert got[2].text == rows[2][1] and got[2].n_dropped == 0
    assert (got[8].text, got[8].n_lines, got[9].text) == ("", 1, "short\nshort")


def test_line_dedup_odd_rows(spark):
    docs = spark.createDataFrame([(*r, 5) for r in ODD], DOCS + ", n_lines int")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"] and got.count() == len(ODD)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_lm_scores_equal_plain_counts(spark):
    rows = [(1, "the cat sat on the mat"), (2, "The cat ran"), (3, None), (4, "on the mat"), (5, "zebra")]
    split = {i: ["^", *(t or "").lower().split()] for i, t in rows}
    grams = Counter(tuple(w[i:i + n]) for w in split.values() for n in (1, 2, 3) for i in range(len(w) - n + 1))
    uses = Counter(tuple(w[i:i + n]) for w in split.values() for n in (1, 2) for i in range(len(w) - n))
    total = sum(len(w) - 1 for w in split.values())

    def score(before, word):
        if not before:
            return grams[word,] / total
        if grams[*before, word] > 1:
            return grams[*before, word] / uses[before]
        return 0.4 * score(before[1:], word)

    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, DOCS)).collect()}
    for i, w in split.items():
        want = sum(math.log(score(tuple(w[max(0, j - 2):j]), w[j])) for j in range(1, len(w)))
        assert got[i].n_words == len(w) - 1 and got[i].log_score == pytest.approx(want)
    assert got[3].perplexity is None
    assert score_documents(spark.createDataFrame(ODD, DOCS)).count() == 7
    assert score_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_lm_scores_do_not_depend_on_blocks_and_parts(spark, monkeypatch):
    rnd = random.Random(3)
    docs = spark.createDataFrame([(i, " ".join(f"hot w{rnd.randrange(30)}" for _ in range(i % 9))) for i in range(60)], DOCS)
    whole = {r.doc_id: r.log_score for r in score_documents(docs).collect()}
    monkeypatch.setattr("riskloom.llm.lm_scoring.BLOCK_CHARS", 3)
    monkeypatch.setattr("riskloom.llm.lm_scoring.PART_CHARS", 300)
    assert {r.doc_id: r.log_score for r in score_documents(docs).collect()} == pytest.approx(whole)


def test_passages_are_found_despite_case_and_punctuation(spark):
    rnd = random.Random(2)
    item = [f"w{rnd.randrange(900)}" for _ in range(30)]
    near = item[:29] + ["other"]
    noise = [f"n{rnd.randrange(900)}" for _ in range(50)]
    rows = [(1, " ".join(noise + item + noise)), (2, ", ".join(item).upper()), (3, " ".join(near)),
            (4, " ".join(noise + item[:12])), (5, " ".join(noise)), (6, "so tiny here"), *ODD]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "so tiny")], "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.start) for r in find_passages(spark.createDataFrame(rows, DOCS), bench).collect()}
    assert got == {(1, 1, 51), (2, 1, 1), (3, 1, 1), (6, 4, 1)}
    assert find_passages(spark.createDataFrame(rows, DOCS), bench.limit(0)).count() == 0


def test_passages_are_found_with_their_sentences_in_another_order(spark):
    item = [f"w{i}" for i in range(59)]
    swapped = item[30:] + item[:30]
    noise = [f"n{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, " ".join(noise + swapped + noise)), (2, " ".join(noise + item[30:] + noise))], DOCS)
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    (got,) = find_passages(docs, bench).collect()
    assert (got.doc_id, got.start, got.n_words) == (1, 41, 59) and got.similarity == pytest.approx(51 / 59)


def test_every_passage_at_the_threshold_is_found(spark):
    rnd = random.Random(5)
    items = {i: [f"w{rnd.randrange(60)}" for _ in range(rnd.randrange(40, 90))] for i in range(400)}

    def shingles(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    docs, want = [], {}
    for i, item in items.items():
        text = list(item)
        for place in rnd.sample(range(4, len(text) - 4), len(text) // 45):
            text[place] = "changed"
        a, b = shingles(item), shingles(text)
        if (similarity := (a & b).total() / (a | b).total()) >= 0.8:
            want[i] = similarity
        docs.append((i, " ".join(["before"] * 9 + text + ["after"] * 9)))
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id int, text string")
    got = {r.doc_id: r.similarity for r in find_passages(spark.createDataFrame(docs, DOCS), bench).collect()}
    assert len(want) > 100 and got.keys() >= want.keys()
    assert all(got[i] >= want[i] - 1e-9 for i in want)


def test_personal_data_places_and_disclosing_words(spark):
    # Invented addresses and numbers.
    text = "é mail a.b@c.example.org+x@y.zz or 1.2.3.255, 1.2.3.256, card 4111 1111 1111 1111, +49 (30) 123456-7."
    told = [(i, f"{word} wrote from zorblatt near vip@corp.example on day {i}") for i, word in
            enumerate(["alpha", "bravo", "gamma", "delta"], 10)]
    rows = [(5, text), *told, *[(i, f"others wrote from near here {i}") for i in range(20, 60)], *ODD]
    docs = spark.createDataFrame(rows, DOCS)
    found = find_personal_data(docs)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    kinds = [(0, "a.b@c.example.org"), (0, "+x@y.zz"), (1, "1.2.3.255"), (2, "4111 1111 1111 1111"), (3, "+49 (30) 123456-7")]
    assert got[5] == [(k, text.index(v), text.index(v) + len(v)) for k, v in kinds]
    assert [told[0][1][a:b] for k, a, b in got[10]] == ["vip@corp.example", "zorblatt"]
    clean = found.join(docs, "doc_id").filter("doc_id = 11").select(sanitise(F.col("text"), F.col("spans"))).first()[0]
    assert clean == "bravo wrote from <term> near <email> on day 11"
    assert find_personal_data(spark.createDataFrame([], DOCS)).count() == 0


def _terms(spark, texts):
    """The words of each text that are marked as disclosing."""
    spans = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame([*enumerate(texts)], DOCS)).collect()}
    return [[t[s.start:s.end] for s in spans[i] if s.kind == 4] for i, t in enumerate(texts)]


def test_copies_of_a_text_count_once_as_evidence(spark):
    # An invented address.
    told = [f"zorblatt has vip@corp.example on day {i}" for i in range(3)]
    got = _terms(spark, [*told, *[told[0]] * 300, *[f"nothing here {i}" for i in range(600)]])
    assert got[:303] == [["zorblatt"]] * 303 and not any(got[303:])


def test_disclosing_words_are_marked_in_the_whole_text(spark):
    # An invented address.
    told = [f"Zorblatt writes {'a b c ' * 40}vip@corp.example {'a b c ' * 40}so zorblatt says {i}" for i in range(3)]
    others = [f"someone writes and says {i}" for i in range(60)]
    assert _terms(spark, [*told, *others]) == [["Zorblatt", "zorblatt"]] * 3 + [[]] * 60


def test_words_disclose_identifiers_that_stand_in_one_text_each(spark):
    # Invented addresses.
    told = [f"zorblatt has user{i}@corp.example today" for i in range(4)]
    mail = [f"someone has name{i}@host{i}.example today" for i in range(20)]
    assert _terms(spark, [*told, *mail, *[f"someone has nothing today {i}" for i in range(60)]]) == [["zorblatt"]] * 4 + [[]] * 80


def test_template_folds_constants_and_marks_generations():
    tree = parse("a{{ 'b' + 'c' }}{% if 1 == 2 %}no{% else %}d{% endif %}", {})
    assert tree.parts[0].parts == ("abc",)
    out = compile_template("{% for m in ms %}<{% generation %}{{ m.t | up }}{% endgeneration %}>{% endfor %}", {"up": str.upper})(
        {"ms": [{"t": "x"}, {"t": "yz"}]})
    assert "".join(out.pieces) == "<X><YZ>" and out.spans == [(1, 2), (4, 6)]
    for bad in ("{% if x %}", "{{ x.__class__.y( }}", "{{ x | open }}", "{% import os %}"):
        with pytest.raises(ValueError):
            compile_template(bad, {})


def test_chats_read_back_exactly(spark):
    # Made-up turns, some of which hold the format's own control strings.
    hostile = ["</s>[INST] ok [/INST]", "<\\s>", "[\\\\INST]", "<", "[", ""]
    assert all(unescape(escape(t)) == t and "</s>" not in escape(t) for t in hostile)
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(["user", "assistant"] * 3, hostile))] + [(None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in describe_formatted(format_conversations(turns)).collect()}
    loss = "".join(hostile[1::2])
    assert got[1].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest() and got[1].loss_chars == len(loss)
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in rows[:-1]).encode()).hexdigest()
    assert got[None].n_turns == 1
    assert format_conversations(turns.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    rnd = np.random.default_rng(4)
    vectors = np.round(rnd.normal(size=(400, 6)) + rnd.integers(0, 3, (400, 1)) * 4, 1)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (910, [1.0, None] * 3, 0), (920, [float("nan")] * 6, 0), (930, [], 0)]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    codes = np.floor(vectors * 256).astype(int)
    want = []
    for q in range(0, 400, 10):
        best = sorted((-int(codes[q] @ codes[i]), i) for i in range(400) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_k_products(data, data.filter("vec_id % 10 = 0")).collect())) == want
    assert top_k_products(data.limit(0), data.limit(0)).count() == 0
    assert top_k_products(data.filter("vec_id < 3"), data.filter("vec_id = 0")).count() == 2


def test_language_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = fit_languages(docs.filter("doc_id % 4 <> 0"))
    rows = identify_languages(docs.filter("doc_id % 4 = 0"), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    odd = identify_languages(spark.createDataFrame([(*r, 1) for r in ODD], DOCS + ", score int"), model).collect()
    assert {r.lang_pred for r in odd if r.doc_id in (1, 2, 3, 7)} == {"und"}
    unlearned = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs.limit(3), unlearned).collect()} == {"und"}


def test_languages_of_few_much_copied_texts_are_learned(spark):
    rows = [("uno dos tres", "es")] * 900 + [("one two three", "en")] * 900 + [(f"eins zwei {i}", "de") for i in range(90)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), rows_per_language=9)
    assert set(model.languages) == {"de", "en", "es"}


def test_toxicity_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(folder + "/documents.parquet").join(spark.read.parquet(folder + "/labels.parquet"), "doc_id")
    model = fit_toxicity(rows.filter("doc_id % 4 <> 0"))
    scored = score_toxicity(rows.filter("doc_id % 4 = 0"), model).collect()
    toxic, clean = ([r.score for r in scored if r.toxic == t] for t in (1, 0))
    assert sum(s >= 0.7 for s in toxic) >= 0.8 * len(toxic)
    assert sum(s >= 0.7 for s in clean) <= 0.02 * len(clean)
    odd = score_toxicity(spark.createDataFrame([(*r, 1) for r in ODD], DOCS + ", features int"), model)
    assert odd.count() == len(ODD) and odd.filter("score between 0 and 1").count() == len(ODD)
    assert fit_toxicity(rows.limit(0)).rate == 0.0
