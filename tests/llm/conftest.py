import os
import random

import pytest

from hoptrace.llm.encoding import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string"


@pytest.fixture(scope="session")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return vocabulary_path


def made_up_text(seed: int, n_words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ra", "to", "mi", "sel", "vun", "é"]) for _ in range(draw.randint(1, 4))) for _ in range(n_words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, an empty text, copies, a repeated row, very long texts, and a column that clashes with inner names."""
    base = made_up_text(1, 300)
    texts = [base, base, base.replace(" ", " x ", 1), made_up_text(2, 200) + " " + " ".join(base.split()[50:120]), None, "", " \n ",
             "one", "the " * 90, made_up_text(3, 30_000), "a<|endoftext|>  b", *(made_up_text(n, 40 * n) for n in range(4, 24))]
    rows = [(i, t, [None, "en", "de"][i % 3], None, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
