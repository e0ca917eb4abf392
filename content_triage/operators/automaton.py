"""Aho-Corasick keyword matching in Python workers.

The automaton is built once per worker process for a given rule list and
each text is scanned once; the smallest matching priority wins. The module
is pickled by value, so executors need only ``pyahocorasick`` and pandas.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

BENIGN_LABEL = "Unknown"
_AUTOMATA: dict[tuple, object] = {}


def build_automaton(ranked: tuple[tuple[int, str, str], ...]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for priority, keyword, category in ranked:
        automaton.add_word(keyword, (priority, category))
    automaton.make_automaton()
    return automaton


def first_rule(automaton, text: str | None) -> str:
    if not text:
        return BENIGN_LABEL
    best = None
    for _, (priority, category) in automaton.iter(text.lower()):
        if best is None or priority < best[0]:
            best = (priority, category)
    return BENIGN_LABEL if best is None else best[1]


def first_rule_udf(ranked: list[tuple[int, str, str]]):
    key = tuple(ranked)

    @pandas_udf("string")
    def label(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _AUTOMATA.get(key)
        if automaton is None:
            automaton = _AUTOMATA[key] = build_automaton(key)
        for batch in texts:
            yield batch.map(lambda t: first_rule(automaton, t) if isinstance(t, str) else BENIGN_LABEL)

    return label


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
