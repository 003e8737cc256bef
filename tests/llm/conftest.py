"""Small made-up documents with every oddity that the operators promise to handle."""

import os
import random

import pytest


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeinorst") for _ in range(draw.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    shared = prose(1, 60)
    return [
        (1, shared + " " + prose(2, 90)),
        (2, prose(3, 40) + "\n" + shared + "\n" + prose(4, 30)),
        (3, None),
        (4, ""),
        (5, " \t\n "),
        (6, "one two"),
        (7, "la " * 70),
        (8, prose(5, 9000)),
        (9, shared + " " + prose(2, 90)),
        (9, shared + " " + prose(2, 90)),
        (None, prose(6, 80)),
        (None, None),
        (2**60 + 1, shared + " " + prose(2, 89) + " Ünïcode 😀"),
        (-5, "x" * 5000),
    ]


@pytest.fixture
def odd_docs(spark, odd_rows):
    """The rows with columns whose names the operators use themselves."""
    rows = [(i, t, "part", 7, None) for i, t in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, run string, fingerprint int, places string").repartition(3)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
