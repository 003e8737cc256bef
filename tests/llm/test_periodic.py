"""Periodic runs against a search over every lag and place."""

import random

import pytest

from pingcast.llm.periodic import collapse_repetition, periodic_runs


def plain_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    smallest = {}
    for lag in range(1, len(words) // 2 + 1):
        at = lag
        while at < len(words):
            start = at
            while at < len(words) and words[at] == words[at - lag]:
                at += 1
            if at - start + lag >= max(least, 2 * lag):
                smallest.setdefault((start - lag, at), lag)
            at += 1
    return sorted((start, end - start, lag) for (start, end), lag in smallest.items())


def fibonacci_word(size: int) -> list[str]:
    shorter, longer = "b", "a"
    while len(longer) < size:
        shorter, longer = longer, longer + shorter
    return list(longer[:size])


@pytest.mark.parametrize("least", [8, 12, 20])
def test_runs_of_random_words(least):
    draw = random.Random(least)
    for _ in range(400):
        words = []
        while len(words) < draw.randint(0, 150):
            words += [draw.choice("ab") for _ in range(draw.randint(1, 12))] * draw.randint(1, 8)
            if draw.random() < 0.4:
                words += words[-draw.randint(1, len(words)) :]
        assert periodic_runs(words, least) == plain_runs(words, least)


def test_words_with_runs_inside_runs():
    inside = (["la"] * 14 + ["x", "y"]) * 3 + ["z"]
    shifted = (["a", "b"] * 20 + ["a"]) * 3
    for words in (inside, shifted, fibonacci_word(300), ["la"] * 500, list(range(50)) * 3, []):
        assert periodic_runs(words) == plain_runs(words)


def test_very_long_texts_of_few_words_end_soon():
    half = ["la"] * 60_000
    assert periodic_runs(half + ["x"] + half) == [(0, 60_000, 1), (60_001, 60_000, 1)]


def test_collapsed_texts(spark, odd_docs, odd_rows, no_docs):
    found = {(r.doc_id, r.text) for r in collapse_repetition(odd_docs).collect()}
    want = {(i, "la" if i == 7 else " ".join((t or "").split())) for i, t in odd_rows}
    assert found == want
    assert collapse_repetition(no_docs).count() == 0
    text = "one two\nthree four " * 4 + "five"
    row = collapse_repetition(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(0, 16, 4)] and row.text == "one two three four five"
