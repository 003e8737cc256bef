"""Byte-pair encoding as a streaming transducer, and its decoder.

The encoder reads every text in slices and writes token ids once no later
character can change them. Words that are over are merged whole. Of a word that
still goes on, those tokens are settled that end far enough from what has been
read. How far follows from the merge list alone (``Merges.lookahead``), so working
memory is constant however long a text or a single word is. The decoder turns
ids back into text block by block, holding back only the bytes of an unfinished
character.
"""

import bisect
import codecs
import functools
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame

from pingcast.llm.batches import map_values
from pingcast.llm.text import ChunkIds, each_pre_token, pre_tokens, read_vocabulary

_NONE = 1 << 30
_WINDOW = 256
_SLICE = 1 << 16
# Longer than any ending like 'll with the characters that decide on it.
_SHORT = 8
_SPACES = regex.compile(r"\s+")
_KINDS = (regex.compile(r"\p{L}+"), regex.compile(r"\p{N}+"), _SPACES, regex.compile(r"[^\s\p{L}\p{N}]+"))


class Merges:
    """A merge list: encodes byte strings and knows its sufficient lookahead."""

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]], window: int = _WINDOW):
        self.single = [tokens[bytes([b])] for b in range(256)]
        self.rank = {(tokens[a], tokens[b]): n for n, (a, b) in enumerate(merges)}
        self.merged = [tokens[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead(merges)
        self.size = {i: len(t) for t, i in tokens.items()}
        # At least one token ends in every window.
        self.window = max(window, *self.size.values())
        keys = np.array([a << 32 | b for a, b in self.rank], np.int64)
        self._order = keys.argsort().astype(np.int32)
        self._keys = keys[self._order]
        self._single, self._merged = np.array(self.single, np.int64), np.array(self.merged, np.int64)

    def apply(self, data: bytes) -> list[int]:
        """Merge ``data`` completely: always the earliest rule, leftmost first."""
        single, rank = self.single, self.rank.get
        ids = [single[b] for b in data]
        ranks = [rank(pair, _NONE) for pair in zip(ids, ids[1:])]
        while ranks:
            low = min(ranks)
            if low == _NONE:
                break
            at = ranks.index(low)
            ids[at : at + 2] = [self.merged[low]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((ids[at - 1], ids[at]), _NONE)
            if at < len(ranks):
                ranks[at] = rank((ids[at], ids[at + 1]), _NONE)
        return ids

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(self._keys.searchsorted(pair), len(self._keys) - 1)
        return np.where(self._keys[at] == pair, self._order[at], _NONE)

    def apply_to_all(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of many words at once, as little-endian unsigned 32-bit integers.

        Words of one length go through the rules together. Each round merges
        one pair in every word that still has one, so rows stay equally long.
        """
        by_size, out = defaultdict(list), {}
        for word in words:
            by_size[len(word)].append(word)
        for size, group in by_size.items():
            names = np.arange(len(group))
            ids = self._single[np.frombuffer(b"".join(group), np.uint8)].reshape(-1, size)
            ranks = self._ranks(ids[:, :-1], ids[:, 1:])
            while len(ids):
                width = ranks.shape[1]
                low = ranks.min(axis=1) if width else np.full(len(ids), _NONE)
                done = low == _NONE
                if done.any():
                    raw = ids[done].astype("<u4").tobytes()
                    step = 4 * ids.shape[1]
                    out.update((group[n], raw[k * step : (k + 1) * step]) for k, n in enumerate(names[done]))
                    names, ids, ranks, low = names[~done], ids[~done], ranks[~done], low[~done]
                    continue
                at, rows, places = ranks.argmin(axis=1), np.arange(len(ids)), np.arange(width)
                ids[rows, at] = self._merged[low]
                ids = np.take_along_axis(ids, places + (places > at[:, None]), axis=1)
                places = places[:-1]
                ranks = np.take_along_axis(ranks, places + (places >= at[:, None]), axis=1)
                for shift in (1, 0):
                    some = (at >= shift) & (at - shift < width - 1)
                    r, c = rows[some], at[some] - shift
                    ranks[r, c] = self._ranks(ids[r, c], ids[r, c + 1])
        return out

    def settled(self, data: bytes) -> tuple[list[int], bytes]:
        """The tokens at the front of an unfinished word that no later byte can change, and the bytes after them."""
        start, out, reach = 0, [], self.lookahead + self.window
        while len(data) - start >= reach:
            end = 0
            for token in self.apply(data[start : start + reach]):
                if end + self.size[token] > self.window:
                    break
                end += self.size[token]
                out.append(token)
            start += end
        return out, data[start:]

    def word(self, data: bytes) -> bytes:
        """The ids of a finished word."""
        ids, rest = self.settled(data)
        return packed_ids(ids + self.apply(rest))


def packed_ids(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes after a token's end can still decide whether it stays.

    A rule (u, v) fails when v, or a part at v's right edge, is taken first by
    an earlier rule (x, w) with the text that follows. Whether that rule
    applies depends in turn on what follows w. Going through the rules in
    order, each one's reach is the farthest such chain, which always moves to
    earlier rules and so ends.
    """
    made = {a + b: (n, b) for n, (a, b) in reversed(list(enumerate(merges)))}
    rules, reaches = defaultdict(list), defaultdict(list)
    farthest = max((len(a + b) for a, b in merges), default=1)
    for n, (left, right) in enumerate(merges):
        reach, part, before = 0, right, n
        while part is not None:
            known = bisect.bisect_left(rules[part], before)
            if known:
                reach = max(reach, reaches[part][known - 1])
            before, part = made.get(part, (0, None))
        rules[left].append(n)
        reaches[left].append(max(len(right) + reach, reaches[left][-1] if reaches[left] else 0))
        farthest = max(farthest, len(right) + reach)
    return farthest


class Transducer:
    """Encodes and decodes with one byte-level vocabulary file."""

    def __init__(self, path: str, window: int = _WINDOW):
        tokens, merges, special = read_vocabulary(path)
        self.merges = Merges(tokens, merges, window)
        self.special = {s: np.array([i], "<u4").tobytes() for s, i in special.items()}
        self.split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split if special else None
        self.longest_special = max(map(len, special), default=0)
        self.raw = {i: t for t, i in tokens.items()} | {i: s.encode() for s, i in special.items()}
        self.parts = ChunkIds(self._part)

    def _part(self, part: str) -> bytes:
        return b"".join(self.merges.word(word.encode("utf-8")) for word in pre_tokens(part))

    def learn(self, texts: list[str]) -> None:
        """Encode together what ``texts`` hold between spaces, where it is short and new."""
        parts = self.parts
        parts.make_room()
        new = {part for text in texts for part in text.split(" ")}.difference(parts)
        split = {part: [w.encode("utf-8") for w in pre_tokens(" " + part)] for part in new if parts.keeps(part)}
        ids = self.merges.apply_to_all(list({word for words in split.values() for word in words}))
        parts.update((part, b"".join(map(ids.__getitem__, words))) for part, words in split.items())

    def encode(self, slices: Iterable[str]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of a text given in slices."""
        section = Section(self)
        for part in self._sections(slices):
            if part in self.special:
                yield section.finish()
                yield self.special[part]
            elif part:
                yield section.feed(part)
        yield section.finish()

    def _sections(self, slices: Iterable[str]) -> Iterator[str]:
        """The special tokens of a text, each alone, and what lies between them in parts of any size."""
        if not self.split:
            yield from slices
            return
        rest = ""
        for piece in slices:
            rest += piece
            if any(s in rest for s in self.special):
                *whole, rest = self.split(rest)
                yield from whole
            # A special token may have begun.
            cut = max(0, len(rest) - self.longest_special + 1)
            yield rest[:cut]
            rest = rest[cut:]
        yield rest

    def decode(self, ids: bytes) -> Iterator[str]:
        """The text of ``ids``, special tokens included; broken UTF-8 gives U+FFFD."""
        numbers, state = np.frombuffer(ids, "<u4"), codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(numbers), _SLICE):
            yield state.decode(b"".join(map(self.raw.__getitem__, numbers[start : start + _SLICE].tolist())))
        yield state.decode(b"", final=True)


class Section:
    """Encodes the text between two special tokens as it comes in.

    ``held`` has characters whose word may still change. Inside a long word
    ``more`` matches what continues it, and ``word`` has its unsettled bytes.
    """

    def __init__(self, coder: Transducer):
        self.coder, self.merges = coder, coder.merges
        self.held, self.word, self.more = "", b"", None

    def feed(self, text: str) -> bytes:
        """Take in ``text`` and return the ids that are settled by now."""
        self.held += text
        out = self._continue() if self.more else b""
        if self.more:
            return out
        if cut := self._last_start(self.held):
            out += self.coder.parts.encode(self.held[:cut])
            self.held = self.held[cut:]
        if len(self.held) > self.merges.lookahead + self.merges.window:
            out += self._enter()
        return out

    def finish(self) -> bytes:
        """The ids of what is left, as the text ends here. Ready for the next section then."""
        if self.more:
            out = self.merges.word(self.word + self.held.encode("utf-8"))
        else:
            out = self.coder.parts.encode(self.held) if self.held else b""
        self.held, self.word, self.more = "", b"", None
        return out

    @staticmethod
    def _last_start(text: str) -> int:
        """Where the last word after a lone space begins, with its space; 0 if there is none."""
        cut = text.rfind(" ", 1)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.rfind(" ", 1, cut)
        return max(cut, 0)

    def _enter(self) -> bytes:
        """Encode all words in ``held`` that are over, and begin on the last one if it is long."""
        out, end = [], 0
        for word in each_pre_token(self.held):
            # Two more characters decide on endings like 'll.
            if word.end() > len(self.held) - 2:
                break
            out.append(self.merges.word(word[0].encode("utf-8")))
            end = word.end()
        self.held = self.held[end:]
        if len(self.held) > _SHORT:
            lead = self.held[0] == " " and not self.held[1].isspace()
            self.more = next(kind for kind in _KINDS if kind.match(self.held, lead))
            self.word, self.held = b" " * lead, self.held[lead:]
            out.append(self._continue())
        return b"".join(out)

    def _continue(self) -> bytes:
        """Go on with a long word; its settled ids, or all that are left once it is over."""
        found = self.more.match(self.held)
        end = found.end() if found else 0
        over = end < len(self.held)
        if self.more is _SPACES:
            # The last space belongs to what follows, if anything does.
            end -= 1
        self.word += self.held[:end].encode("utf-8")
        self.held = self.held[end:]
        if over:
            out, self.word, self.more = self.merges.word(self.word), b"", None
            return out
        ids, self.word = self.merges.settled(self.word)
        return packed_ids(ids)


@functools.lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The transducer of the vocabulary at ``path``, loaded once in each process."""
    return Transducer(path)


def _slices(text: str) -> Iterator[str]:
    return (text[at : at + _SLICE] for at in range(0, len(text), _SLICE))


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every text: ``doc_id, ids`` (little-endian unsigned 32-bit).

    ``docs`` needs ``doc_id`` and ``text``; other columns are not looked at.
    Every row gives one row, also a repeated one or one without an id. A null
    text counts as empty and has no ids. The file ``vocabulary`` has to be
    readable by every Python process.
    """

    def setup():
        coder = transducer(vocabulary)

        def work(texts):
            texts = [text or "" for text in texts]
            coder.learn(texts)
            return [[b"".join(coder.encode(_slices(text))) for text in texts]]

        return work

    return map_values(docs, "text", "ids binary", setup)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The texts behind ``doc_id, ids``: the same columns and ``text``. Null ids give an empty text."""

    def setup():
        coder = transducer(vocabulary)
        return lambda rows: [["".join(coder.decode(ids or b"")) for ids in rows]]

    return map_values(encoded, "ids", "text string", setup, keep=("doc_id", "ids"))
