"""Token ids of whole texts."""

from __future__ import annotations

import os
from array import array

import numpy as np
from pyspark.sql import SparkSession

from content_triage.llm.text import REMEMBERED_WORDS, of_worker

#: Appended to every document.
END_ID = 1


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """The tokenizer's JSON, read once on the Spark driver and sent along with the
    tasks. ``path`` defaults to the word-level vocabulary in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if "://" in path:
        return "\n".join(row.value for row in spark.read.text(path, wholetext=True).collect())
    with open(path, encoding="utf-8") as file:
        return file.read()


#: Punctuation that closes a word.
CLOSING = b",.;:!?"


class WordEncoder:
    """Encodes texts word by word, and remembers the ids of the first words it meets.

    For tokenizers that ignore case, drop white space and split punctuation from
    letters, as the word-level BPE vocabularies do: there the ids of a text are
    those of its words, one after another, and closing punctuation has ids of
    its own.
    """

    def __init__(self, tokenizer_json: str, end_id: int = END_ID):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end = np.array([end_id], "<u4").tobytes()
        self._known: dict[bytes, bytes] = {}

    def __call__(self, text: bytes) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        words = text.split()
        new = self._encode(set(words).difference(self._known))
        if len(self._known) < REMEMBERED_WORDS:
            self._known |= new
            new = {}
        known = self._known
        return b"".join([*((new[w] if w in new else known[w] for w in words) if new else map(known.__getitem__, words)), self._end])

    def _encode(self, words: set[bytes]) -> dict[bytes, bytes]:
        parts = {word: _parts(word) for word in words}
        new = list({part for both in parts.values() for part in both}.difference(self._known))
        found = self._tokenizer.encode_batch_fast([x.decode("utf-8", "replace") for x in new], add_special_tokens=False)
        ids = dict(zip(new, (array("I", x.ids).tobytes() for x in found), strict=True))
        if len(self._known) < REMEMBERED_WORDS:
            self._known |= ids
        return {word: b"".join([ids[x] if x in ids else self._known[x] for x in both]) for word, both in parts.items()}


def _parts(word: bytes) -> tuple[bytes, ...]:
    """An ASCII word in lower case and its closing punctuation; others whole, since
    their last letter may combine with what follows."""
    if not word.isascii() or b"<" in word:
        return (word,)
    word = word.lower()
    body = word.rstrip(CLOSING)
    return (body, word[len(body) :]) if body != word and body[-1:].isalnum() else (word,)


def encoder(tokenizer_json: str, end_id: int = END_ID) -> WordEncoder:
    """The worker's encoder, with the words that it knows from earlier tasks."""
    return of_worker(("encoder", hash(tokenizer_json), end_id), lambda: WordEncoder(tokenizer_json, end_id))
