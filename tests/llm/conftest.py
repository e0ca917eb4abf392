import os
import random

import pytest

SCHEMA = "doc_id long, text string, component string, n long"


def invented(seed: int, n: int) -> list[str]:
    """Invented words, made up for the tests."""
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(3, 8))) for _ in range(n)]


def _rows() -> list[tuple]:
    base, other = invented(1, 200), invented(2, 300)
    near = base[:100] + ["changed"] + base[101:]
    texts = {
        1: " ".join(base),
        2: " ".join(near),
        3: " ".join(base),
        4: " ".join(other[:120] + base[40:110] + other[120:]),
        5: None,
        6: "",
        7: " \n\t ",
        8: "two words",
        9: "Two words",
        10: "\n".join([" ".join(base[:30]), " ".join(other[:30]), "", " ".join(other[:30])]),
        11: "ÄÖ ünï 漢字 \U0001f600 " + " ".join(invented(3, 6000)),
        12: " ".join(other[:29] + ["x"]) + "\nmore",
    }
    # Extra columns that bear names which the operators use themselves.
    rows = [(doc_id, text, "c", 7) for doc_id, text in texts.items()]
    return rows + [rows[0], (None, "no id at all", None, None)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
