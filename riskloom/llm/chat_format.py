"""Conversations rendered as training text, with the spans that the loss is taken on."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.templates import compile_template

# The control strings of the format. Texts can't hold them: one that does gets a backslash after its first character.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")

CHAT_TEMPLATE = (
    "{% for turn in turns %}<s>{{ turn.role | escape }}[INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}[/INST]</s>{% endfor %}"
)

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")
_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings; :func:`unescape` gives it back exactly."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``, the [start, end) characters of assistant texts.

    Needs the columns ``conv_id``, ``turn``, ``role`` and ``text``; ignores
    others. Turns are ordered by number, null first; rows that tie on it by
    role and text, and repeated rows stay. A null role or text counts as empty,
    and rows with a null id form one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape, "trim": str.strip})
        for batch in batches:
            outputs = [render({"turns": t.as_py()}) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(["".join(o.pieces) for o in outputs], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in o.spans] for o in outputs],
                          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["conv_id", "formatted", "loss_spans"])

    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text"), F.lit("")).alias("text"))
    gathered = turns.groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.mapInArrow(
        run, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """Read every formatted conversation back: its turns, and the text that the loss is taken on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*batch.columns, strict=True):
                text, turns = text.as_py(), read_turns(text.as_py())
                loss = "".join([unescape(text[s["start"]:s["end"]]) for s in spans.as_py()])
                rows.append((conv_id.as_py(), len(turns), _digest("".join([f"{r}\n{t}\n" for r, t in turns])), len(loss),
                             _digest(loss), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
