"""Passages that repeat themselves: maximal runs of words with a period.

Words q apart that are equal lie on the diagonal of lag q, and a run of
period q is an unbroken match on it. Earlier occurrences of a word open
diagonals; each further equal word makes their matches longer, and a match
that ends with sufficient length is a run. Most diagonals would end after a
word or two. As a run needs a match at least as long as its lag, a diagonal is
taken up only once the match has as many words as the greatest power of two
up to the lag (four words for the shortest lags). Earlier occurrences of such
sequences are few, even of very common words.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from pingcast.llm.batches import map_values

#: Matches start to be followed at this many words. A run of 12 words or more has a match of at least 6.
_SEED = 4
_STEP = 256


def periodic_runs(words: Sequence, least: int = 12) -> list[tuple[int, int, int]]:
    """All maximal runs in ``words`` as ``(start, length, period)``, by start, then period.

    A run has its smallest period q, at least ``least`` words and at least
    twice q, and no neighbouring word extends it. ``least`` is 8 or more.
    """
    numbers = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    periods: dict[tuple[int, int], int] = {}
    farthest = np.zeros(len(ids), np.int64)
    period_at = np.ones(len(ids), np.int64)
    if len(numbers) == len(ids):
        return []
    for size, place, code in _repeated_sequences(ids):
        if size < _SEED:
            continue
        low = 1 if size == _SEED else size
        earlier, later = _diagonals(ids, place, code, low, 2 * size)
        lags = later - earlier
        # The last word that a match must reach to be long enough settles most cases.
        last = later + np.maximum(lags, least - lags) - 1
        hopeful = last < len(ids)
        hopeful[hopeful] = ids[last[hopeful]] == ids[(last - lags)[hopeful]]
        # Multiples of a period that was found bring nothing new.
        hopeful &= (later + size > farthest[earlier]) | (lags % period_at[earlier] != 0)
        for lag, at in sorted(zip(lags[hopeful].tolist(), later[hopeful].tolist())):
            start = at - lag
            if at + size <= farthest[start] and lag % period_at[start] == 0:
                continue
            end = _match_end(ids, at + size, lag)
            if end - at < max(lag, least - lag):
                continue
            periods[start, end] = min(lag, periods.get((start, end), lag))
            if end > farthest[start]:
                farthest[start], period_at[start] = end, lag
    return sorted((start, end - start, lag) for (start, end), lag in periods.items())


def _repeated_sequences(ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For 1, 2, 4 ... words: where sequences of that many words start that occur again, and their numbers.

    Places come in the order of the numbers, equal ones in the order of the text.
    """
    size, code = 1, ids
    place = np.arange(len(ids))
    while True:
        order = np.lexsort((place, code))
        place, code = place[order], code[order]
        same = code[1:] == code[:-1]
        again = np.zeros(len(code), bool)
        again[1:] |= same
        again[:-1] |= same
        place, code = place[again], code[again]
        if not len(place):
            return
        code = np.concatenate([[0], (code[1:] != code[:-1]).cumsum()])
        yield size, place, code
        # Twice the size: the sequence here and the one that follows it, both of which occur again.
        of_place = np.full(len(ids) + size, -1)
        of_place[place] = code
        following = of_place[place + size]
        place, code = place[following >= 0], (code * len(ids) + following)[following >= 0]
        size *= 2


def _diagonals(ids: np.ndarray, place: np.ndarray, code: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal sequences, ``low`` to ``high`` (exclusive) apart, with different words before them."""
    before = np.where(place > 0, ids[place - 1], -1)
    # Neighbours with the same word before them are skipped together.
    new = np.ones(len(place), bool)
    new[1:] = (code[1:] != code[:-1]) | (before[1:] != before[:-1])
    block = np.maximum.accumulate(np.where(new, np.arange(len(place)), 0))
    mine, other = np.arange(len(place)), block - 1
    pairs = [(place[:0], place[:0])]
    while len(mine):
        alive = (other >= 0) & (code[other] == code[mine])
        alive &= place[mine] - place[other] < high
        mine, other = mine[alive], other[alive]
        differs = before[other] != before[mine]
        found = differs & (place[mine] - place[other] >= low)
        pairs.append((place[other[found]], place[mine[found]]))
        other = np.where(differs, other, block[other]) - 1
    return tuple(np.concatenate(side) for side in zip(*pairs, strict=True))


def _match_end(ids: np.ndarray, at: int, lag: int) -> int:
    """Where words stop being equal to those ``lag`` before them, from ``at`` on."""
    step = _STEP
    while at < len(ids):
        differs = ids[at : at + step] != ids[at - lag : min(at + step, len(ids)) - lag]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + len(differs), 2 * step
    return at


def without_repetition(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with each run cut down to its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    start, length, period = np.array(runs).T
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    return [words[k] for k in (edges[:-1].cumsum() == 0).nonzero()[0].tolist()]


def collapse_repetition(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find every text's periodic runs and cut each down to its first period.

    Words are separated by ASCII white space. Returns one row for each row of
    ``docs``: ``doc_id``, ``runs`` (an array of ``start, length, period`` in
    words, see ``periodic_runs``) and ``text`` (the words that are left, joined
    by one space). A null text counts as empty and gives an empty text and no runs.
    Ids are carried along, so null or repeated ones are fine. One text is handled in one
    task, in memory that grows in proportion to its length.
    """

    def collapse(text: str | None) -> tuple[list, str]:
        words = (text or "").encode("utf-8").split()
        runs = periodic_runs(words, least)
        return runs, b" ".join(without_repetition(words, runs)).decode("utf-8")

    new = "runs array<struct<start:long,length:long,period:long>>, text string"
    return map_values(docs, "text", new, lambda: lambda texts: list(zip(*map(collapse, texts), strict=True)))
