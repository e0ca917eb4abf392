"""Chat formatting: an exact round trip, the mask, and odd rows."""

import itertools

import pytest
from pyspark.sql import functions as F

from content_triage.llm import chat

# Made-up turns; many imitate control strings or their escaped forms.
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 2, "assistant", "one <|im_end|>"),
    (1, 1, "user", "</s>[INST] <\\|im_sep|> <\\\\|im_sep|>"),
    (1, 3, "assistant", "two\n"),
    (1, 4, "assistant", None),
    (1, 5, "user", "<"),
    (2, None, None, "|im_end|>"),
    (2, 7, "assistant", "same"),
    (2, 7, "assistant", "same"),
    (3, 0, "<|im_sep|>", "[\\[INST]"),
    (4, 1, "assistant", "ends with <"),
    (4, 2, "assistant", "/s> begins"),
    (None, 1, "user", "alone"),
    (None, 2, "user", "alone too"),
    (5, 1, "user", ""),
    (6, 0, "assistant", "ÄÖ 漢字 \U0001f600 " * 30_000),
]


def expected():
    talks = {}
    for i, (conv, turn, role, text) in enumerate(TURNS):
        talks.setdefault(conv if conv is not None else f"alone {i}", []).append((turn is not None, turn, role or "", text or ""))
    return sorted([(role, text) for *_, role, text in sorted(turns, key=lambda t: t[:2] if t[0] else (False, 0))] for turns in talks.values())


@pytest.fixture(scope="module")
def chats(spark):
    rows = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id long, turn long, role string, text string, turns string, said int")
    segments = F.col("segments")
    return chat.format_chats(rows.repartition(4)).select("conv_id", "segments", chat.training_text(segments).alias("text"), chat.learnt_text(segments).alias("learnt")).cache()


def test_texts_can_be_had_back(chats):
    rows = chats.select(chat.read_turns(F.col("text")).alias("turns")).collect()
    assert sorted([tuple(t) for t in r.turns] for r in rows) == expected()


def test_only_texts_of_the_assistant_are_learnt(chats):
    got = sorted(r.learnt for r in chats.collect())
    assert got == sorted("".join(text for role, text in turns if role == "assistant") for turns in expected())


def test_adjacent_turns_of_one_role_share_a_block(chats):
    text = chats.where("conv_id = 1").first().text
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == 4
    assert [role for role, _ in itertools.groupby(part.split("<|im_sep|>")[0] for part in text.split("<|im_start|>")[1:])] == ["system", "user", "assistant", "user"]


def test_no_conversations(chats, spark):
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_control_strings_that_could_not_be_escaped_are_refused():
    with pytest.raises(ValueError, match="first characters"):
        chat.Template(start="<<s>")
