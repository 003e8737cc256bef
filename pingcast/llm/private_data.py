"""Personal data in texts: fixed formats, and what boosted trees add to them.

E-mail and IP addresses, card and phone numbers that keep their format are
always found. Formats miss data that runs into its neighbours, such as two
card numbers in a row. So generous generators also propose overlapping spans,
gradient-boosted trees rate each by its format and context, and a limit
calibrated for each kind decides which ones to add.

Texts don't say what is personal in them. So the trees learn from copies of
what the fixed formats find: each span is written in other usual ways, which are
personal data too, and turned into things that only look alike, which are not. A
copy's label says how it was made, and the trees see only the result.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingcast.llm.batches import map_values, replace_text
from pingcast.llm.storage import Scratch

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_NUMBER = re.compile(r"[0-9][0-9 ().-]{5,}[0-9]")
# How each kind is usually written; cards in one piece, in blocks of four, or as six and thirteen digits.
_CARD_LAYOUT = re.compile(r"[0-9]{16,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{1,3})?|[0-9]{6}[ -][0-9]{13}")
_ADDRESS = re.compile(r"[\w.%+-]{1,64}@[\w-]+(?:\.[\w-]+)*")
# Phone numbers with and without a country code; groups of three alone could be a quantity.
_CALL = re.compile(
    r"(?<![0-9A-Za-z])(?<![0-9][.,+/-])(?:"
    r"(?:\+[0-9]{1,3}[ .-]?|1[ .-]?)?\([0-9]{3}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
    r"|(?:\+?1[ .-])?[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}"
    r"|(?:\(0[1-9][0-9]{1,3}\) ?|0[1-9][0-9]{1,3}[ /-])[0-9]{3,4}[ -]?[0-9]{2,5}"
    r"|(?<![0-9] )0[1-9]([ .-])[0-9]{2}(?:\2[0-9]{2}){3}(?!\2[0-9])"
    r"|\+[0-9](?:[ ().-]{0,2}[0-9]){7,14}"
    r")(?![0-9]|[.-][0-9])"
)
_LAYOUTS = (re.compile(r"[^@]+@[\w-]+(?:\.[\w-]+)+"), _IP, _CARD_LAYOUT, re.compile(f"{_PHONE.pattern}|{_CALL.pattern}"))
_PART = re.compile(r"[^ ]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")
# Made-up data of every kind, so that the trees know all of them whatever the texts hold.
_EXAMPLES = "a.b@example.com, 10.0.0.1, 4539578763621486, +1 (555) 010-0000"
# Words that announce a phone number, a card number or some other number.
_CUES = (
    "call phone tel telephone mobile cell fax dial whatsapp sms telefon mobil téléphone appelez teléfono móvil llame telefono",
    "card visa mastercard maestro credit debit karte kreditkarte carte tarjeta carta",
    "order invoice page pages version isbn item serial id no nr ref article part ticket token total bestellung facture pedido",
)
_CUE = {word: n for n, words in enumerate(_CUES, 1) for word in words.split()}
_WORD = re.compile(r"[^\W\d_]+")
_BEFORE = 30
_BINS = 64
_STEPS = 1000
_UNIT = 1e6


class Span(NamedTuple):
    """Characters ``start`` up to but without ``end`` of a text; ``kind`` counts through ``KINDS``."""

    kind: int
    start: int
    end: int


class Covered:
    """The parts of a text that spans cover, in order and apart from each other.

    Looking one up takes few steps however many there are.
    """

    def __init__(self, spans: Iterable[Span]):
        self.starts, self.ends = [], []
        for _, start, end in sorted(spans, key=lambda s: s.start):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, span: Span) -> bool:
        """Whether ``span`` shares a character with a covered part."""
        at = bisect_right(self.ends, span.start)
        return at < len(self.starts) and self.starts[at] < span.end

    def add(self, span: Span) -> None:
        """Cover a span that meets nothing yet."""
        at = bisect_right(self.ends, span.start)
        self.starts.insert(at, span.start)
        self.ends.insert(at, span.end)


def outermost(spans: Iterable[Span]) -> list[Span]:
    """The spans that lie in no longer one, by start."""
    out, reach = [], -1
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.end > reach or out and span[1:] == out[-1][1:]:
            out.append(span)
            reach = span.end
    return out


def luhn_valid(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _fits(kind: int, found: str) -> bool:
    digits = _NOT_DIGIT.sub("", found)
    return (
        kind == 0
        or kind == 1 and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.split("."))
        or kind == 2 and 16 <= len(digits) <= 19 and luhn_valid(digits)
        or kind == 3 and 8 <= len(digits) <= 15
    )


def well_formed(kind: int, found: str) -> bool:
    """Whether this is how data of the kind is usually written, check digits and limits included."""
    return bool(_LAYOUTS[kind].fullmatch(found)) and _fits(kind, found)


def formatted_spans(text: str) -> list[Span]:
    """Spans in a fixed format, by kind and start. Per kind they don't overlap, and the leftmost counts."""
    spans, at, end = [], text.find("@"), 0
    while at >= 0:
        local = at - end - len(text[end:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            spans.append(Span(0, at - local, domain.end()))
        end = domain.end() if domain else at + 1
        at = text.find("@", end)
    if _DIGIT.search(text):
        for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
            spans += [Span(kind, m.start(), m.end()) for m in pattern.finditer(text) if _fits(kind, m[0])]
    return spans


def proposals(text: str) -> Iterator[Span]:
    """Everything that could be personal data; spans may overlap."""
    if "@" in text:
        yield from (Span(0, m.start(), m.end()) for m in _ADDRESS.finditer(text))
    for m in _NUMBER.finditer(text):
        start = m.start() - text.startswith("+", m.start() - 1) if m.start() else 0
        whole = Span(_likely_kind(text[start : m.end()]), start, m.end())
        yield whole
        parts = [Span(_likely_kind(p[0]), m.start() + p.start(), m.start() + p.end()) for p in _PART.finditer(m[0]) if len(p[0]) >= 7]
        yield from (part for part in parts if part[1:] != whole[1:])
    cards = [s for m in _CARD.finditer(text) if m.end() - m.start() > 16 for s in card_runs(text, m.start(), m.end())]
    yield from cards
    taken = Covered(s for s in cards if well_formed(2, text[s.start : s.end]))
    calls = (Span(3, m.start(), m.end()) for m in _CALL.finditer(text))
    yield from (call for call in calls if not taken.meets(call))


def card_runs(text: str, start: int, end: int) -> Iterator[Span]:
    """Each run of neighbouring digit groups that has 16 to 19 digits and the right check digit."""
    groups = [m.span() for m in _DIGITS.finditer(text, start, end)]
    for first, (begin, _) in enumerate(groups):
        count = 0
        for low, high in groups[first : first + 19]:
            count += high - low
            if count > 19:
                break
            if _fits(2, text[begin:high]):
                yield Span(2, begin, high)


def _likely_kind(number: str) -> int:
    if number[0] != "+" and number.count(".") == 3 and " " not in number:
        return 1
    return 3 if number[0] == "+" or len(_NOT_DIGIT.sub("", number)) < 16 else 2


def span_features(text: str, span: Span) -> list[int]:
    """What the trees see of a span: the parts of its format, then its surroundings. All values are below 64."""
    found = text[span.start : span.end]
    groups = _DIGITS.findall(found) or [""]
    sizes, digits = [len(g) for g in groups], "".join(groups)
    domain = found.rpartition("@")[2].split(".") if span.kind == 0 else [""]
    cues = [_CUE.get(word.lower(), 0) for word in _WORD.findall(text, max(0, span.start - _BEFORE), span.start)[-3:]]
    side = lambda c: 0 if not c or c.isspace() else 1 if c.isalpha() else 2 if c.isdigit() else 3
    values = [
        span.kind, len(digits), len(groups), sizes[0], sizes[-1], max(sizes), min(sizes),
        len(set(_DIGITS.sub("", found))) if span.kind else 0, "0+(".find(found[0]) + 1, 12 <= len(digits) <= 19 and luhn_valid(digits),
        max(int(g[:4] or 0) for g in groups) // 8, sum(len(g) == 4 and g[:2] in ("19", "20") for g in groups),
        len(domain), domain[-1].isalpha(),
        side(text[max(0, span.start - 1) : span.start]), side(text[span.end : span.end + 1]), next(filter(None, reversed(cues)), 0),
    ]
    return [min(int(v), _BINS - 1) for v in values]


class Part(NamedTuple):
    """Training rows, how often each occurs, and what the trees so far make of them."""

    rows: np.ndarray
    labels: np.ndarray
    times: np.ndarray
    margin: np.ndarray

    def weights(self) -> np.ndarray:
        """Rows count by the logarithm of their number, so that rare writings are learnt beside common ones."""
        return 10 * (1 + np.log(self.times))

    def raised(self, base: np.ndarray) -> "Part":
        return self._replace(margin=base[self.rows[:, 0]])

    def after(self, tree: "Tree", depth: int, rate: float) -> "Part":
        kind = self.rows[:, 0]
        return self._replace(margin=self.margin + rate * tree.value[kind, tree.nodes(self.rows, kind, depth)])

    def classes(self) -> np.ndarray:
        """The weight of both labels for each kind."""
        return np.bincount(2 * self.rows[:, 0].astype(np.int64) + self.labels, _whole(self.weights()), 2 * len(KINDS)).reshape(-1, 2)

    def histograms(self, tree: "Tree", level: int) -> np.ndarray:
        """Sums of slope and curvature of the loss by feature, kind, node of the level and value."""
        kind, chance = self.rows[:, 0], 1 / (1 + np.exp(-self.margin))
        cell = (tree.nodes(self.rows, kind, level) + (kind.astype(np.int64) - 1) * (1 << level)) * _BINS
        sums = [_whole(self.weights() * s) for s in (self.labels - chance, chance * (1 - chance))]
        size = len(KINDS) * _BINS << level
        found = [[np.bincount(cell + values, s, size) for values in self.rows.T] for s in sums]
        return np.array(found).reshape(2, self.rows.shape[1], len(KINDS), 1 << level, _BINS)

    def scores(self) -> np.ndarray:
        """How many rows there are by kind, score in thousandths and label."""
        step = (_STEPS / (1 + np.exp(-self.margin))).astype(np.int64)
        place = (self.rows[:, 0] * np.int64(_STEPS + 1) + step) * 2 + self.labels
        return np.bincount(place, self.times, 2 * len(KINDS) * (_STEPS + 1)).reshape(len(KINDS), -1, 2)


def _whole(values: np.ndarray) -> np.ndarray:
    """Values in whole millionths. These add up exactly, so that sums are the same in any order and grouping."""
    return np.rint(_UNIT * values)


class Tree(NamedTuple):
    """A tree for each kind; splits and leaves in heap order."""

    feature: np.ndarray
    split: np.ndarray
    value: np.ndarray

    def nodes(self, rows: np.ndarray, kind: np.ndarray, level: int) -> np.ndarray:
        """The node of the level that each row reaches."""
        node, each = np.ones(len(rows), np.int64), np.arange(len(rows))
        for _ in range(level):
            node = 2 * node + (rows[each, self.feature[kind, node]] > self.split[kind, node])
        return node


class Held:
    """Training rows in this process."""

    def __init__(self, part: Part):
        self.part = part

    def total(self, work: Callable[[Part], np.ndarray]) -> np.ndarray:
        return work(self.part)

    def changed(self, step: Callable[[Part], Part]) -> "Held":
        return Held(step(self.part))

    def close(self) -> None:
        pass


class Spread:
    """Training rows that stay on the executors; only sums leave them."""

    def __init__(self, parts: RDD, before: RDD | None = None):
        self.parts, self.before = parts.persist(StorageLevel.MEMORY_AND_DISK), before

    def total(self, work: Callable[[Part], np.ndarray]) -> np.ndarray:
        out = self.parts.map(work).treeReduce(np.add)
        if self.before:
            self.before.unpersist()
            self.before = None
        return out

    def changed(self, step: Callable[[Part], Part]) -> "Spread":
        return Spread(self.parts.map(step), self.parts)

    def close(self) -> None:
        self.parts.unpersist()


class BoostedTrees(NamedTuple):
    """Gradient-boosted trees on small whole numbers, for two classes."""

    base: float
    trees: list[tuple[np.ndarray, ...]]
    depth: int
    rate: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance, 0 to 1, that each row is of the first class."""
        margin, each = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, split, value in self.trees:
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (rows[each, feature[node]] > split[node])
            margin += self.rate * value[node]
        return 1 / (1 + np.exp(-margin))


def boost(data: Held | Spread, trees: int = 60, depth: int = 5, rate: float = 0.3) -> tuple[list[BoostedTrees], np.ndarray]:
    """Trees for each kind, learnt from all rows, and the rows' number by kind, score in thousandths and label.

    Each level of a tree takes one pass over the rows, for all kinds at once.
    """
    bad, good = data.total(Part.classes).T / _UNIT
    base, grown = np.log((good + 1) / (bad + 1)), []
    data = data.changed(lambda part: part.raised(base))
    for _ in range(trees):
        shape = (len(KINDS), 2 << depth)
        tree = Tree(np.zeros(shape, np.int64), np.full(shape, _BINS), np.zeros(shape))
        for level in range(depth):
            _split(tree, level, data.total(lambda part: part.histograms(tree, level)) / _UNIT)
        grown.append(tree)
        data = data.changed(lambda part, tree=tree: part.after(tree, depth, rate))
    scores = data.total(Part.scores)
    data.close()
    return [BoostedTrees(base[k], [(t.feature[k], t.split[k], t.value[k]) for t in grown], depth, rate) for k in range(len(KINDS))], scores


def _split(tree: Tree, level: int, sums: np.ndarray) -> None:
    """Give each node of a level its best split, and its children their values."""
    left, left_weight = sums.cumsum(axis=-1)
    total, weight = left[..., -1:], left_weight[..., -1:]
    gain = left**2 / (left_weight + 1) + (total - left) ** 2 / (weight - left_weight + 1) - total**2 / (weight + 1)
    for kind, place in np.ndindex(len(KINDS), 1 << level):
        node, own = (1 << level) + place, gain[:, kind, place]
        feature, split = np.unravel_index(own.argmax(), own.shape)
        if own[feature, split] > 1e-6:
            tree.feature[kind, node], tree.split[kind, node] = feature, split
        else:
            feature, split = 0, _BINS - 1
        low, low_weight = left[feature, kind, place, split], left_weight[feature, kind, place, split]
        tree.value[kind, 2 * node] = low / (low_weight + 1)
        tree.value[kind, 2 * node + 1] = (total[0, kind, place, 0] - low) / (weight[0, kind, place, 0] - low_weight + 1)


class Detector(NamedTuple):
    """Trees for each kind and the lowest score that they must give."""

    trees: list[BoostedTrees]
    limits: list[float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance that each row is personal data of its kind."""
        out = np.zeros(len(rows))
        for kind, trees in enumerate(self.trees):
            own = rows[:, 0] == kind
            out[own] = trees.score(rows[own])
        return out

    def added(self, base: list[Span], proposed: list[Span], rows: list[list[int]]) -> list[Span]:
        """The proposals with a sufficient score, best first, that overlap nothing found before."""
        if not proposed:
            return []
        taken, out = Covered(base), []
        rated = zip(-self.score(np.array(rows)).round(3), (s.end - s.start for s in proposed), proposed)
        for score, _, span in sorted(rated):
            if -score >= self.limits[span.kind] and not taken.meets(span):
                taken.add(span)
                out.append(span)
        return out


def _grouped(digits: str, *sizes: int, by: str = " ") -> str:
    """``digits`` in groups of the given sizes, the last one repeated to the end."""
    out, at = [], 0
    while at < len(digits):
        size = sizes[min(len(out), len(sizes) - 1)]
        out.append(digits[at : at + size])
        at += size
    return by.join(out)


def _checked(body: str) -> str:
    """``body`` with its Luhn check digit."""
    return next(body + d for d in "0123456789" if luhn_valid(body + d))


def copies(kind: int, found: str) -> Iterator[tuple[int, str, int, str]]:
    """A formatted span in other writings (1) and turned into what only looks alike (0).

    Gives the label, what to put before the copy (empty: what is there), the kind and the copy.
    """
    digits = _NOT_DIGIT.sub("", found)
    if kind == 0:
        local, _, domain = found.partition("@")
        yield from ((1, "", 0, f"{name}@{host}") for name in (local, local + "7", f"{local}.1984", f"2{local}24") for host in (domain, "ü" + domain, "mail." + domain))
        yield from ((0, "", 0, copy) for copy in (f"{local}@{domain.replace('.', '')}", f"{local}@home", "3@1.50"))
    elif kind == 1:
        front = found[: found.rindex(".") + 1]
        yield 1, "", 1, found
        yield from ((0, "", 1, front + part) for part in ("256", "999", "2024"))
        yield 0, "", 3, found + ".1"
    elif kind == 2:
        for number in (digits, _checked((digits + "42")[:18])):
            wrong = number[:-1] + str((int(number[-1]) + 1) % 10)
            for label, n in ((1, number), (0, wrong)):
                yield from ((label, "", 2, copy) for copy in (n, _grouped(n, 4), _grouped(n, 4, by="-")))
                if len(n) == 19:
                    yield label, "", 2, _grouped(n, 6, 13)
            # Two cards in one, and digits inside a longer code.
            yield from ((0, "", 2, copy) for copy in (f"{number} {number}", f"{_grouped(number, 4)} {_grouped(number, 4)}"))
            yield 0, "ref a", 2, number
        # Lists of numbers whose last digit happens to be right.
        lists = [_checked((digits + "424")[: size - 1]) for size in range(16, 20)]
        yield from ((0, "", 2, _grouped(n, *sizes)) for n in lists for sizes in ((2,), (3,), (2, 3), (3, 2), (5,), (1, 2), (7, 4), (2, 4), (1, 5, 3), (8,)))
    else:
        n = (digits if digits[-10:-9] > "1" else "2025550143")[-10:].rjust(10, "5")
        usual = _grouped(n, 3, 3, 4)
        city, pairs = f"0{n[1:3]}", f"0{n[0]} {_grouped(n[2:], 2)}"
        national = (f"({n[:3]}) {n[3:6]}-{n[6:]}", usual, usual.replace(" ", "-"), usual.replace(" ", "."), f"{city} {n[2:]}", f"({city}) {n[3:]}", f"{city} {n[3:6]} {n[6:]}", f"{city}{n[0]} {n[4:]}", pairs)
        abroad = (found, f"+1 {usual}", f"1-{usual.replace(' ', '-')}", f"+1{n}", f"+44 {n[:2]} {n[2:]}", f"+1 ({n[:3]}) {n[3:6]}-{n[6:]}")
        yield from ((1, "", 3, copy) for copy in national + abroad)
        # Without any format, the words before a number decide.
        yield from ((int(cue in _CUES[0].split()), cue + " ", 3, n[:size]) for cue in ("call", "phone", "order", "page", "the", "and") for size in (9, 10))
        quantities = (f"{int(n[:size]):,}".replace(",", by) for size in (6, 7, 8, 9, 10) for by in " .")
        dates = ("2024-01-15", "1998-12-3", "15.01.2024", "3.12.1998", "2019-2024", "1998 - 2003", "2024-01-15 10", "2024 01 15", "01-15-2024")
        joined = (f"{found} 190.137", f"{found} 10.0.0.1", f"{found} {found[1:]}", f"{n[3:6]}-{n[6:]}", f"3.{n}", f"{n[:2]}.{n[2:8]}", _grouped(n, 2), _grouped(n + n, 2, 3))
        yield from ((0, "", 3, copy) for copy in (*quantities, *dates, *joined))
        yield from ((0, "ref a", 3, n[:size]) for size in (7, 8, 10))
        yield 0, "(", 3, f"{n[:3]}) {n[3:6]}-{n[6:]}"


def _training_rows(text: str, base: list[Span], proposed: list[Span]) -> Counter:
    """How often the text gives each label and row of features.

    Every formatted span gives its copies, in its own surroundings. Proposals inside
    longer words and codes are no personal data; other ones teach nothing.
    """
    rows: Counter = Counter()
    # Formatted spans in an unusual layout can be lists of numbers.
    usual = (s for s in base if well_formed(s.kind, text[s.start : s.end]))
    places = Counter((s.kind, text[max(0, s.start - _BEFORE) : s.start], text[s.start : s.end], text[s.end : s.end + 1]) for s in usual)
    for (kind, before, found, after), times in places.items():
        for label, front, kind_, copy in copies(kind, found):
            front = front or (" " if before[-1:].isalnum() else before)
            whole = front + copy + (after if not after.isalnum() else " ")
            rows[label, tuple(span_features(whole, Span(kind_, len(front), len(front) + len(copy))))] += times
    formatted = Covered(base)
    inside = lambda s: text[max(0, s.start - 1) : s.start].isalpha() or text[s.end : s.end + 1].isalpha()
    rows.update((0, tuple(span_features(text, s))) for s in outermost(proposed) if s.kind and inside(s) and not formatted.meets(s))
    return rows


_SPANS = "array<struct<kind: int, start: int, end: int>>"
_ROWS = "array<struct<label: int, features: array<int>, times: long>>"


def _examined(docs: DataFrame) -> DataFrame:
    """Formatted spans, proposals with features, and training rows of every text."""

    def examine(text: str | None) -> tuple:
        text = text or ""
        base = formatted_spans(text)
        proposed = list(proposals(text))
        as_rows = lambda spans: [s._asdict() for s in spans]
        rows = _training_rows(text, base, proposed) if base or proposed else {}
        known = [{"label": label, "features": row, "times": times} for (label, row), times in rows.items()]
        return as_rows(base), as_rows(proposed), [span_features(text, s) for s in proposed], known

    new = f"base {_SPANS}, proposed {_SPANS}, features array<array<int>>, known {_ROWS}"
    return map_values(docs, "text", new, lambda: lambda texts: list(zip(*map(examine, texts))))


def _part(features: np.ndarray, labels: np.ndarray, times: np.ndarray) -> Part:
    return Part(features.astype(np.uint8), labels.astype(np.int64), times.astype(np.int64), np.zeros(len(labels)))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch as one row of bytes."""
    for batch in batches:
        features, labels, times = (batch.column(name) for name in ("features", "label", "times"))
        columns = [features.flatten().to_numpy(False).astype(np.uint8), labels.to_numpy().astype(np.uint8), times.to_numpy().astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["features", "labels", "times"])


def _unpacked(rows: Iterable[tuple]) -> Iterator[Part]:
    """All rows of a partition together."""
    columns = [np.frombuffer(b"".join(column), kind) for column, kind in zip(zip(*rows), (np.uint8, np.uint8, np.int64))]
    if columns and len(columns[1]):
        yield _part(columns[0].reshape(len(columns[1]), -1), *columns[1:])


def _training_data(distinct: DataFrame, most_rows: int) -> Held | Spread:
    """The rows of ``distinct`` and those of made-up examples, here if there are at most ``most_rows``, else on the executors."""
    examples = _training_rows(_EXAMPLES, formatted_spans(_EXAMPLES), [])
    labels, features = zip(*examples)
    own = _part(np.array(features), np.array(labels), np.array(list(examples.values())))
    count = distinct.count()
    if count > most_rows:
        packed = distinct.repartition(-(-count // most_rows)).mapInArrow(_packed, "features binary, labels binary, times binary")
        return Spread(packed.rdd.mapPartitions(_unpacked).union(distinct.sparkSession.sparkContext.parallelize([own], 1)))
    known = distinct.toArrow()
    rows = known["features"].combine_chunks().flatten().to_numpy().reshape(-1, own.rows.shape[1])
    here = _part(rows, known["label"].to_numpy(), known["times"].to_numpy())
    return Held(Part(*map(np.concatenate, zip(here, own))))


def _fit(found: DataFrame, precision: float, most_rows: int) -> Detector:
    """Learn from the distinct training rows of all texts; more than ``most_rows`` stay on the executors."""
    distinct = Scratch(found.sparkSession, "private-data").keep(
        found.select(F.inline("known")).groupBy("features", "label").agg(F.sum("times").alias("times")), "distinct"
    )
    trees, scores = boost(_training_data(distinct, most_rows))
    # With every score listed, a limit can lie well below the lowest score of known data, down to what must stay out.
    counts = [{(step, label): int(n) for (step, label), n in np.ndenumerate(own)} for own in scores]
    return Detector(trees, [max(0.5, calibrated_limit(own, precision)) for own in counts])


def calibrated_limit(counts: dict[tuple[int, int], int], precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the rows are personal data.

    ``counts`` has the number of rows by score in thousandths, rounded down, and label.
    """
    good = total = 0
    limit = 1.0
    for step in sorted({step for step, _ in counts}, reverse=True):
        good += counts.get((step, 1), 0)
        total += counts.get((step, 1), 0) + counts.get((step, 0), 0)
        if good >= precision * total:
            limit = step / _STEPS
    return limit


def find_private_data(docs: DataFrame, precision: float = 0.995, most_rows: int = 50_000) -> DataFrame:
    """Personal data in every text: ``doc_id, base, spans``.

    Both are arrays of ``kind, start, end``, counted in characters, by kind and start; ``kind``
    is a place in ``KINDS``. ``base`` has the spans in a fixed format, ``spans`` these and those that
    the trees add. The trees learn from the features of all texts; if these have more than ``most_rows`` distinct rows, on the executors.

    ``docs`` needs ``doc_id`` and ``text``. Every row gives one row. A null text counts as empty.
    """
    found = Scratch(docs.sparkSession, "private-data").keep(_examined(docs), "found")
    detector = _fit(found, precision, most_rows)

    def complete(row: dict) -> list[dict]:
        base, proposed = ([Span(**s) for s in row[name] or ()] for name in ("base", "proposed"))
        return [s._asdict() for s in sorted(base + detector.added(base, proposed, row["features"]))]

    both = found.select("doc_id", "base", F.struct("base", "proposed", "features").alias("row"))
    return map_values(both, "row", f"spans {_SPANS}", lambda: lambda rows: [list(map(complete, rows))], keep=("doc_id", "base"))


def redacted_text(docs: DataFrame, precision: float = 0.995, most_rows: int = 50_000) -> DataFrame:
    """The rows of ``docs`` with personal data in ``text`` replaced by its kind, like ``<EMAIL>``.

    Other columns stay as they are, as does a null text.
    """
    found = Scratch(docs.sparkSession, "private-data").keep(_examined(docs).select(F.lit(0).alias("doc_id"), "known"), "known")
    detector = _fit(found, precision, most_rows)

    def redact(text: str | None) -> str | None:
        if not text:
            return text
        base, proposed = formatted_spans(text), list(proposals(text))
        spans = base + detector.added(base, proposed, [span_features(text, s) for s in proposed])
        out, at = [], 0
        for kind, start, end in sorted(spans, key=lambda s: (s.start, -s.end)):
            if end > at:
                out += [text[at:start], f"<{KINDS[kind].upper()}>"] if start >= at else []
                at = end
        return "".join(out) + text[at:]

    return replace_text(docs, lambda: lambda texts: [list(map(redact, texts))])
