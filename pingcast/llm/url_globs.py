"""URL rules with wildcards, all matched at once by a bit-parallel automaton.

Every rule is a row of bits, one for each literal character matched so far,
packed with the other rules into 64-bit words. Reading a character shifts the
bits along where it is the one expected (Shift-And), and leaves them where a
wildcard accepts it. The automaton steps through all URLs of a batch together.

In a rule, ``*`` stands for any characters except ``/``, and ``**`` for any at all.
"""

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from pingcast.llm.batches import map_values

_ONE = np.uint64(1)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_HOST_END = re.compile(r"[/?#]")
_PATH_END = re.compile(r"[?#]")


class Rule(NamedTuple):
    """A glob over ``.host/path``, what to do with URLs that match it, and a name for reports."""

    glob: str
    verdict: str
    name: str | None = None


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains and for paths that start as given, like ``example.com/en/``."""
    return Rule(f"*.{site}**", verdict, site)


def page_rules(name: str, open_end: bool = False) -> list[Rule]:
    """Block a folder or page of this name at any depth, the root included; with ``open_end``, also longer names."""
    ends = ("**",) if open_end else ("", "/**")
    return [Rule(f"{top}{name}{end}", "block") for top in ("*/", "*/**/") for end in ends]


def host_word_rules(word: str) -> list[Rule]:
    """Block hosts that have this word between dots or hyphens, like ``free-bets.example.com``."""
    return [Rule(f"*{before}{word}{after}", "block") for before in ".-" for after in (".**", "-**", "/**", "")]


#: Pages that hold forms, listings or trackers instead of prose, and hosts named after adult content, betting or spam.
PAGE_KINDS = (
    *page_rules("login", open_end=True),
    *page_rules("cart"),
    *page_rules("checkout"),
    Rule("*/wp-admin/**", "block"),
    Rule("*.doubleclick.net/**", "block"),
    *(Rule(f"*{part}**", "block") for part in ("porn", "casino", "gambling")),
    *(rule for word in ("adult", "xxx", "bets", "betting", "poker", "pills", "spam", "ads") for rule in host_word_rules(word)),
)


class GlobAutomaton:
    """Matches byte strings against many globs at once."""

    def __init__(self, globs: list[str]):
        steps = [re.findall(rb"\*\*|\*|[^*]", g.encode("utf-8"), re.S) for g in globs]
        size = sum(1 + sum(not s.startswith(b"*") for s in one) for one in steps)
        self.words = size // 64 + 1
        self.expect = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        self.ends, bit = [], 0
        for one in steps:
            self._set(self.start, bit)
            for step in one:
                if step.startswith(b"*"):
                    for byte in range(256):
                        if step == b"**" or byte != ord("/"):
                            self._set(self.stay[byte], bit)
                else:
                    bit += 1
                    self._set(self.expect[step[0]], bit)
            self.ends.append(bit)
            bit += 1

    @staticmethod
    def _set(row: np.ndarray, bit: int) -> None:
        row[bit // 64] |= _ONE << np.uint64(bit % 64)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text and a column for each glob: whether the whole text matches."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = sizes.cumsum() - sizes
        data, longest_first = np.frombuffer(b"".join(texts), np.uint8), (-sizes).argsort(kind="stable")
        state = np.tile(self.start, (len(texts), 1))
        ordered = -sizes[longest_first]
        for at in range(int(sizes.max(initial=0))):
            rows = longest_first[: ordered.searchsorted(-at)]
            here, old = data[starts[rows] + at], state[rows]
            moved = old << _ONE
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            state[rows] = moved & self.expect[here] | old & self.stay[here]
        return np.stack([state[:, e // 64] >> np.uint64(e % 64) & _ONE for e in self.ends], axis=1).astype(bool)


def host_and_path(url: str | None) -> tuple[str, str]:
    """The part after ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case, and the path from there up to ``?`` or ``#``.

    Both are empty for a null url and for one without ``://``.
    """
    _, found, rest = (url or "").partition("://")
    end = _HOST_END.search(rest)
    cut = end.start() if end else len(rest)
    return (rest[:cut].translate(_LOWER), _PATH_END.split(rest[cut:], maxsplit=1)[0]) if found else ("", "")


def judge_urls(pages: DataFrame, sites: list[Rule], kinds: tuple[Rule, ...] = PAGE_KINDS) -> DataFrame:
    """What the rules say of each page's url: ``page_id, host, path, rule, verdict``.

    Of the ``sites`` that fit, the one with the longest name decides. Where none
    fits, ``rule`` is null, and the url is blocked if one of ``kinds`` blocks it.
    Every row gives one row, also a repeated one; other columns than
    ``page_id`` and ``url`` are not looked at. A null or broken url is allowed.
    """
    rules = [*sorted(sites, key=lambda r: -len(r.name)), *sorted(kinds, key=lambda r: -len(r.glob))]

    def setup():
        automaton = GlobAutomaton([rule.glob for rule in rules])

        def judge(urls: list[str | None]) -> list[list]:
            parts = [host_and_path(url) for url in urls]
            fits = automaton.match([f".{host}{path}".encode() for host, path in parts])
            best = [rules[n] if hit else Rule("", "allow") for n, hit in zip(fits.argmax(axis=1), fits.any(axis=1))]
            return [*zip(*parts), [r.name for r in best], [r.verdict for r in best]]

        return judge

    return map_values(pages, "url", "host string, path string, rule string, verdict string", setup, keep=("page_id",))
