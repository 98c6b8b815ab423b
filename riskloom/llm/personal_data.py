"""Personal data in texts: direct identifiers, and the words beside them that give them away.

E-mail and IP addresses, card and phone numbers are found by pattern. Each
value found is a protected entity, and so are its domain or number prefix and
its kind, because most values stand in too few texts to tell what goes with
them. An entity has an information content, log2 of texts over texts that hold
it. A word of the same text reveals it as far as their
co-occurrence over the corpus tells (pointwise mutual information). Words that reveal more
than a set share of the entity's information are marked too, and the cleaned
text puts a general label in place of every marked span. All of it runs as SQL
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.storage import written
from riskloom.sources.tables import read_table

# Possessive quantifiers and the look-behinds keep the search linear on long runs; they don't change what is found.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WORD = r"\p{L}{4,}+"

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Share of an entity's information above which a word discloses it, and texts that must hold both.
DISCLOSURE = 0.8
MIN_TEXTS = 3
# What a word's texts must tell about a domain, prefix or kind, in bits: common ones meet rare words by accident.
MIN_BITS = 10

_SPAN = "struct<start: int, end: int, value: string>"


def located(text: Column, pattern: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """Matches of ``pattern`` as an array of (start, end, value), in characters from 0, end exclusive.

    With ``wanted``, only those whose value it holds for.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(f"array<{_SPAN}>").alias("spans"))
    empty = F.array().cast(f"array<{_SPAN}>")

    def add(state: Column, pair: Column) -> Column:
        first = state["at"] + F.length(pair["gap"])
        last = first + F.length(pair["value"])
        span = F.struct(first.alias("start"), last.alias("end"), pair["value"].alias("value"))
        spans = F.concat(F.coalesce(state["spans"], empty), F.array(span))
        if wanted:
            spans = F.when(wanted(pair["value"]), spans).otherwise(state["spans"])
        return F.struct(last.alias("at"), spans.alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                       lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    return F.coalesce(F.aggregate(pairs, start, add, lambda s: s["spans"]), empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a number, given as its digits, is right."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_ip(value: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)


def _entities(text: Column) -> Column:
    """All direct identifiers as (kind, start, end, value, order); failing matches are dropped."""
    search = [
        (F.contains(text, F.lit("@")), EMAIL, None),
        (text.rlike(r"[0-9]\.[0-9]"), IP, _is_ip),
        (text.rlike("[0-9]"), CARD, _is_card),
        (F.contains(text, F.lit("+")), PHONE, lambda v: F.length(_digits(v)).between(9, 15)),
    ]
    return F.concat(*[_checked(text, i, *how) for i, how in enumerate(search)])


def _checked(text: Column, kind: int, possible: Column, pattern: str, holds: Callable[[Column], Column] | None) -> Column:
    """The spans of one kind, searched only in texts where ``possible`` holds."""
    spans = located(text, pattern)
    if holds:
        spans = F.filter(spans, lambda s: holds(s["value"]))
    spans = F.when(possible, spans).otherwise(F.array().cast(f"array<{_SPAN}>"))
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` for every row: (kind, start, end), by kind as in KINDS, then terms, then start.

    ``kind`` is the place in KINDS, or len(KINDS) for a word that discloses an
    entity of the same text. Places are characters from 0, end exclusive. Null texts
    count as empty. Copies of a text count once as evidence, and get the same
    spans. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    found = source.select("doc_id", "text", _entities(F.col("text")).alias("entities"))

    base = written(found.select("doc_id", F.xxhash64("text").alias("text_key"), F.transform(
        "entities", lambda e: F.struct(e["kind"].alias("kind"), e["start"].alias("start"), e["end"].alias("end")))
        .alias("spans")), "entities")
    # The longest part of a text's row is the text, so it is stored once, and only where it holds an entity.
    held = written(found.filter(F.size("entities") > 0).select(
        F.xxhash64("text").alias("text_key"), F.array_distinct(F.flatten(F.transform("entities", _protected))).alias("entities"),
        _blanked(F.col("text"), F.col("entities")).alias("rest")).dropDuplicates(["text_key"]), "entity_texts")
    terms = _disclosing_words(base, held, found.filter(F.size("entities") == 0).select("text"))
    added = F.transform(F.coalesce("terms", F.array().cast("array<struct<start: int, end: int>>")), lambda t: F.struct(
        F.lit(len(KINDS)).alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    return base.join(terms, "text_key", "left").select("doc_id", F.concat("spans", added).alias("spans"))


def _protected(found: Column) -> Column:
    """What an identifier gives away: its value, its domain or number prefix, and its kind."""
    value, digits = found["value"], _digits(found["value"])
    kind = F.element_at(F.array(*[F.lit(k) for k in KINDS]), found["kind"] + 1)
    group = (F.when(kind == "email", F.lower(F.substring_index(value, "@", -1))).when(kind == "ip", F.substring_index(value, ".", 2))
             .when(kind == "card", F.substring(digits, 1, 6)).otherwise(F.substring(digits, 1, 5)))
    return F.array(*[F.struct(F.lit(exact).alias("exact"), kind.alias("kind"), name.alias("name"))
                     for exact, name in ((True, value), (False, group), (False, F.lit("")))])


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with blanks in place of the spans, so that all other characters keep their places."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, s: Column) -> Column:
        first, last = F.greatest(state["at"], s["start"]), F.greatest(state["at"], s["end"])
        return F.struct(last.alias("at"), F.concat(state["out"], F.substring(text, state["at"] + 1, first - state["at"]),
                                                   F.repeat(F.lit(" "), last - first)).alias("out"))

    return F.aggregate(ordered, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def _terms(text: str) -> Column:
    """The different words of a text, lower-cased."""
    return F.array_distinct(F.transform(F.split(text, r"[^\p{L}]+"), F.lower))


def _once_each(texts: DataFrame, base: DataFrame) -> DataFrame:
    """The different texts of ``texts``. Only those that have copies are shuffled."""
    copied = written(base.groupBy("text_key").count().filter("count > 1").select("text_key"), "copied_texts")
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    return keyed.join(copied, "text_key", "left_anti").select("text").union(
        keyed.join(copied, "text_key", "left_semi").dropDuplicates(["text_key"]).select("text"))


def _disclosing_words(base: DataFrame, held: DataFrame, plain: DataFrame) -> DataFrame:
    """(text_key, terms): all places of the words that disclose an entity of their text; ``plain`` texts hold none."""
    entities = held.select("text_key", F.explode("entities").alias("entity"))
    # Entities of fewer texts can't share enough of them with any word.
    holders = entities.groupBy("entity").agg(F.count("*").alias("entity_texts")).filter(F.col("entity_texts") >= MIN_TEXTS)
    words = held.select("text_key", F.explode(_terms("rest")).alias("term")).filter(F.length("term") >= 4)
    beside = entities.join(holders, "entity").join(words, "text_key")
    both = written(beside.groupBy("entity", "entity_texts", "term").agg(F.count("*").alias("together")).filter(
        F.col("together") >= MIN_TEXTS), "entity_terms")
    # Every text's words are counted, so that common words are known as such.
    spread = (held.select("rest").union(_once_each(plain, base)).select(F.explode(_terms("rest")).alias("term"))
              .filter(F.length("term") >= 4).groupBy("term").agg(F.count("*").alias("term_texts")))
    total = base.select("text_key").distinct().count()
    information = F.log2(F.lit(float(max(total, 1))) / F.col("entity_texts"))
    revealed = information + F.log2(F.col("together") / F.col("term_texts"))
    sure = F.col("entity.exact") | (F.col("together") * information >= MIN_BITS)
    risky = written(both.join(spread, "term").filter((information > 0) & (revealed >= DISCLOSURE * information) & sure)
                    .select("entity", "term"), "disclosing_terms")
    marked = entities.join(words, "text_key").join(risky, ["entity", "term"]).groupBy("text_key").agg(
        F.collect_set("term").alias("marked"))
    places = located(F.col("rest"), WORD, lambda w: F.array_contains(F.col("marked"), F.lower(w)))
    return held.join(marked, "text_key").select("text_key", F.transform(
        places, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))).alias("terms"))


def sanitise(text: Column, spans: Column) -> Column:
    """``text`` with a general label such as <email> in place of every span; overlapping spans share the first's."""
    labels = F.array(*[F.lit(f"<{k}>") for k in (*KINDS, TERM)])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, s: Column) -> Column:
        label = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]),
                         F.element_at(labels, s["kind"] + 1))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] < state["at"], state["out"]).otherwise(label).alias("out"))

    return F.aggregate(ordered, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of direct identifiers in every document, a digest of their places, and all marked spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    names = F.array(*[F.lit(k) for k in (*KINDS, TERM)])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [counted(i) for i in range(len(KINDS))]
    direct = F.filter("spans", lambda s: s["kind"] < len(KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(direct).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
