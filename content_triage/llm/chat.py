"""Conversations as training text, with a mask of what the model shall learn.

A conversation becomes blocks, one for each role that speaks::

    <|im_start|>user<|im_sep|>text<|im_end|><|im_start|>assistant<|im_sep|>text<|im_end|>

Adjacent turns of one role share a block, where ``<|im_sep|>`` stands before each
text. Control strings inside roles and texts get a backslash after their first
character, so they can neither open nor close a turn, and the texts can be had
back exactly. Everything is done with Spark's own functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """The control strings of a chat format. Those in ``reserved`` mean something to
    other formats or to tokenizers; they are not used here, but kept out of texts.

    Each must be longer than one character, and the first character of any of them
    must not occur later in one: only then is escaping reversible.
    """

    start: str = "<|im_start|>"
    sep: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learnt: str = "assistant"

    def __post_init__(self) -> None:
        first = {c[:1] for c in self._control} | {"\\"}
        if any(len(c) < 2 or first & set(c[1:]) for c in self._control) or any(c[0] == "\\" for c in self._control):
            raise ValueError("control strings must not hold each other's first characters")

    @property
    def _control(self) -> tuple[str, ...]:
        return (self.start, self.sep, self.end, *self.reserved)

    def _broken(self, backslash: str) -> str:
        """Matches a control string's first character and the backslashes after it."""
        starts = "".join(sorted({re.escape(c[0]) for c in self._control}))
        return rf"([{starts}]){backslash}(\\*)(?={'|'.join(re.escape(c[1:]) for c in self._control)})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._broken(""), r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._broken(r"\\"), "$1$2")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(turns: Column) -> Column:
    """Arrays of adjacent ``turns`` of one role."""
    first = F.filter(F.sequence(F.lit(0), F.size(turns) - 1), lambda i: (i == 0) | (turns[i]["role"] != F.get(turns, i - 1)["role"]))
    return _with(first, lambda at: F.transform(at, lambda i, k: F.slice(turns, i + 1, F.coalesce(F.get(at, k + 1), F.size(turns)) - i)))


def format_chats(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, segments) for each conversation of ``conversations`` (conv_id, turn, role, text).

    The training text is the ``text`` of all segments, one after another; a model
    learns only from those where ``learn`` is true, the texts of the template's
    ``learnt`` role. Turns go by ``turn``, those without one first, and ties by escaped role
    and text. Repeated rows are repeated turns. Null roles and texts are empty.
    Rows without a conv_id belong to no other, so each stays a conversation of its
    own (equal ones together). Other columns are ignored. A conversation must fit
    into one row.
    """
    said = [template.escape(F.coalesce(F.col(c).cast("string"), F.lit(""))).alias(c) for c in ("role", "text")]
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).alias("alone")
    rows = conversations.select("conv_id", alone, F.struct("turn", *said).alias("said"))
    talks = rows.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def block(turns: Column) -> Column:
        role = turns[0]["role"]
        learnt = role == template.learnt
        texts = turns["text"]
        start, sep, end = (F.lit(x) for x in (template.start, template.sep, template.end))
        apart = F.flatten(F.transform(texts, lambda x: F.array(segment(sep, F.lit(False)), segment(x, F.lit(True)))))
        whole = F.array(segment(F.concat(sep, F.array_join(texts, template.sep)), F.lit(False)))
        return F.concat(F.array(segment(F.concat(start, role), F.lit(False))), F.when(learnt, apart).otherwise(whole), F.array(segment(end, F.lit(False))))

    return talks.select("conv_id", _with(F.col("turns"), lambda turns: F.flatten(F.transform(_blocks(turns), block))).alias("segments"))


def training_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def learnt_text(segments: Column, template: Template = Template()) -> Column:
    """The original texts under the mask, one after another."""
    learnt = F.filter(segments, lambda s: s["learn"])
    return F.array_join(F.transform(learnt, lambda s: template.unescape(s["text"])), "")


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The turns of a training text, as an array of (role, text)."""
    blocks = F.split(text, re.escape(template.end))

    def turns(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(template.start) + 1)), re.escape(template.sep))
        return _with(parts, lambda p: F.transform(F.slice(p, F.lit(2), F.size(p) - 1), lambda x: F.struct(template.unescape(p[0]).alias("role"), template.unescape(x).alias("text"))))

    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), turns))
