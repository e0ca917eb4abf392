"""The keyword that decided a label, and the passage around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from content_triage.operators.classify import classify
from content_triage.schemas import BENIGN

#: The only letter whose lower-case form has more characters: two.
LONGER_IN_LOWER_CASE = "\u0130"


def original_position(text: Column, at: Column) -> Column:
    """Where the character at ``at`` of the lower-cased text (from 0) is in ``text``."""

    def add(state: Column, piece: Column) -> Column:
        letter = state["letter"] + F.length(piece)
        return F.struct((letter + 2).alias("letter"), (state["extra"] + (letter < at).cast("int")).alias("extra"))

    start = F.struct(F.lit(0).alias("letter"), F.lit(0).alias("extra"))
    return F.aggregate(F.split(text, LONGER_IN_LOWER_CASE), start, add, lambda state: at - state["extra"])


def excerpt(text: Column, keyword: Column, around: int = 40) -> Column:
    """The first occurrence of the lower-case ``keyword``, with up to ``around`` characters
    on both sides, as ``text`` has them."""
    found = F.position(keyword, F.lower(text)) - 1
    start = F.greatest(original_position(text, found) - around, F.lit(0))
    end = original_position(text, found + F.length(keyword) - 1) + 1 + around
    return F.substring(text, start + 1, end - start)


def flagged_passages(items: DataFrame, text_col: str, ranked: list[tuple[int, str, str]]) -> DataFrame:
    """Flagged rows of ``items`` with ``category``, ``keyword`` and ``excerpt``."""
    flagged = classify(items, text_col, ranked).where(F.col("category") != BENIGN)
    # Labelling each rule by its own keyword tells which one decided.
    decided = classify(flagged, text_col, [(priority, keyword, keyword) for priority, keyword, _ in ranked], output="keyword")
    return decided.withColumn("excerpt", excerpt(F.col(text_col), F.col("keyword")))
