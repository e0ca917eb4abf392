"""Labelling text with ranked keyword rules.

An item's category is that of the rule with the smallest priority whose
keyword occurs anywhere in the lower-cased text; with no match it is
``'Unknown'``. Where or how often a keyword occurs does not matter, matches
inside longer words count, and nothing is trimmed, folded or re-spaced.

Three interchangeable methods:

``expression``  one ``CASE WHEN`` over ``contains`` tests, evaluated in the
                JVM inside whole-stage code generation. The default; best for
                short text and tens of rules.
``automaton``   an Aho-Corasick automaton in an Arrow-batched pandas UDF
                (needs ``pyahocorasick``); one pass per text whatever the
                number of rules, so it suits whole documents and large rule
                sets.
``join``        an equality join of the distinct texts' passages to the keywords
                (see :mod:`content_triage.operators.watchlist`), then ``min_by``
                per text. For rule sets too large for one automaton.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from content_triage.operators.watchlist import find_names
from content_triage.schemas import BENIGN


def rule_list(rules: DataFrame) -> list[tuple[int, str, str]]:
    """The ranked rules of one taxonomy document, for a matcher."""
    rows = rules.select("priority", "keyword", "category").collect()
    out = sorted((int(r.priority), r.keyword, r.category) for r in rows)
    for _, keyword, _ in out:
        if keyword is None or keyword.strip(" ") == "":
            raise ValueError("rules must not hold NULL, empty or blank keywords")
    return out


def category_expression(text: Column, rules: list[tuple[int, str, str]]) -> Column:
    """The label of ``text`` (already lower-cased) as one CASE WHEN expression."""
    if not rules:
        return F.lit(BENIGN)
    expr = None
    for _, keyword, category in rules:
        test = text.contains(F.lit(keyword))
        expr = F.when(test, F.lit(category)) if expr is None else expr.when(test, F.lit(category))
    return expr.otherwise(F.lit(BENIGN))


def classify(
    df: DataFrame,
    text_col: str,
    rules: DataFrame | list[tuple[int, str, str]],
    method: str = "expression",
    output: str = "category",
) -> DataFrame:
    """``df`` with an ``output`` column holding the category of ``text_col``."""
    ranked = rules if isinstance(rules, list) else rule_list(rules)
    if method == "expression":
        lowered = "__lowered_text"
        return df.withColumn(lowered, F.lower(F.col(text_col))).withColumn(
            output, category_expression(F.col(lowered), ranked)
        ).drop(lowered)
    if method == "automaton":
        from content_triage.operators.automaton import first_rule_udf

        return df.withColumn(output, first_rule_udf(ranked)(F.col(text_col)))
    if method == "join":
        return classify_by_join(df, text_col, ranked, output)
    raise ValueError(f"unknown classification method {method!r}")


def _rules_frame(df: DataFrame, ranked: list[tuple[int, str, str]]) -> DataFrame:
    return df.sparkSession.createDataFrame(ranked, "priority int, keyword string, category string")


def classify_by_join(
    df: DataFrame, text_col: str, ranked: list[tuple[int, str, str]], output: str = "category"
) -> DataFrame:
    """Join the passages of the distinct lower-cased texts to the rules' keywords.

    A label depends only on the text, so each distinct text is matched once
    (a text repeated by many rows costs one match), the smallest priority
    wins, and the labels are joined back on the text.
    """
    lowered = "__lowered_text"
    keyed = df.withColumn(lowered, F.lower(F.col(text_col)))
    texts = keyed.select(lowered).where(F.col(lowered).isNotNull()).distinct()
    rules = _rules_frame(df, ranked).withColumnRenamed("keyword", "name")
    matches = find_names(texts.select(F.col(lowered).alias("item"), F.col(lowered).alias("text")), rules).join(rules, "name").withColumnRenamed("item", lowered)
    best = matches.groupBy(lowered).agg(F.min_by("category", "priority").alias(output))
    return (
        keyed.join(best, lowered, "left")
        .withColumn(output, F.coalesce(F.col(output), F.lit(BENIGN)))
        .drop(lowered)
    )


def _rule_array(ranked: list[tuple[int, str, str]]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(p).cast("int").alias("priority"),
                F.lit(k).alias("keyword"),
                F.lit(c).alias("category"),
            )
            for p, k, c in ranked
        ]
    )


def keyword_matches(
    df: DataFrame,
    text_col: str,
    rules: DataFrame | list[tuple[int, str, str]],
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per (row, rule) whose keyword occurs in the lower-cased text.

    Each pair appears once however often the keyword occurs; rows matching
    nothing (or with NULL text) give no row. The rules are an inlined array,
    so this is a per-row generator with no join or shuffle.
    """
    ranked = rules if isinstance(rules, list) else rule_list(rules)
    if not ranked:
        return df.select(*keep, F.lit(None).cast("int").alias("priority"),
                         F.lit(None).cast("string").alias("keyword"),
                         F.lit(None).cast("string").alias("category")).limit(0)
    lowered = F.lower(F.col(text_col))
    hits = F.filter(_rule_array(ranked), lambda r: lowered.contains(r["keyword"]))
    return df.select(*keep, F.explode(hits).alias("m")).select(*keep, "m.priority", "m.keyword", "m.category")


def keyword_hits(df: DataFrame, text_col: str, ranked: list[tuple[int, str, str]], output: str) -> DataFrame:
    """(priority, output): how many rows contain the keyword of each rule that occurs."""
    matches = keyword_matches(df.select(text_col), text_col, ranked)
    return matches.groupBy("priority").agg(F.count(F.lit(1)).alias(output))
