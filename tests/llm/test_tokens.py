"""The streaming encoder against the tokenizers library, and packings against their promises."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pingcast.llm.byte_pair import Section, Transducer, decode_documents, encode_documents, transducer
from pingcast.llm.packing import best_fit, pack
from pingcast.llm.text import library_ids

PARTS = ["a", "the", " ", "  ", "\n", "'s", "'", "re", "é", "1", "23", "...", "<|endoftext|>", "<|end", "中", "aaaa", "\t", "\x1c", "\xa0", "😀", "ing"]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("slice_size", [3, 50, 10_000])
def test_encoder_equals_library_however_the_text_is_cut(vocabulary, slice_size):
    coder, library, draw = transducer(vocabulary), Tokenizer.from_file(vocabulary), random.Random(slice_size)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 40))) for _ in range(800)]
    texts += ["".join(draw.choice("aeiostn") for _ in range(3000)), "=-" * 2000, "a" * 5000]
    coder.learn(texts)
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        slices = [text[k : k + slice_size] for k in range(0, len(text), slice_size)]
        ids = b"".join(coder.encode(slices))
        assert unpacked(ids) == want
        assert unpacked(library_ids(vocabulary).encode(text)) == want
        assert "".join(coder.decode(ids)) == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("slice_size", [1, 7, 400])
def test_small_windows_settle_the_same_tokens(vocabulary, slice_size):
    coder, library, draw = Transducer(vocabulary, window=1), Tokenizer.from_file(vocabulary), random.Random(slice_size)
    lasting = ["a", "ing", "é", "=", "-", " ", "\n", "\t", "7", "'", "中", "😀", "<|end", "\x1c", "\xa0"]
    longest = max(coder.merges.size.values())
    assert coder.merges.window == longest
    texts = [" " * 900 + "x", "\n" * 700, "\n \n" * 300 + "a", "'" * 600 + "ll" + "'ll" * 300, "x" + " =" * 500 + "=" * 3000, "a\n" * 800]
    texts += ["".join(draw.choice(lasting) * draw.choice([1, 2, 30, 900]) for _ in range(8)) for _ in range(40)]
    for text in texts:
        ids = b"".join(coder.encode(text[k : k + slice_size] for k in range(0, len(text), slice_size)))
        assert unpacked(ids) == library.encode(text, add_special_tokens=False).ids, text[:80]


def test_parts_seen_go_with_the_task(vocabulary):
    first = library_ids(vocabulary)
    first.encode("two words and more")
    assert len(first) == 3 and not library_ids(vocabulary)


def test_memory_does_not_grow_with_the_text(vocabulary):
    section, most = Section(transducer(vocabulary)), 0
    words = (part for k in range(1500) for part in ("the first and " * 5000, "qwertz" * 20, "=-" * 100, "\n" * 40))
    for part in words:
        section.feed(part)
        most = max(most, len(section.held) + len(section.word))
    assert most < 2 * (section.merges.lookahead + section.merges.window) + 100


def test_documents_round_trip(odd_docs, odd_rows, no_docs, vocabulary):
    rows = decode_documents(encode_documents(odd_docs, vocabulary), vocabulary).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((i, t or "") for i, t in odd_rows)
    assert decode_documents(encode_documents(no_docs, vocabulary), vocabulary).count() == 0


def plain_best_fit(lengths: list[int], window: int) -> Counter:
    """Best-fit decreasing one piece at a time."""
    free = []
    for length in sorted(lengths, reverse=True):
        fitting = [k for k, f in enumerate(free) if f >= length]
        if fitting:
            free[min(fitting, key=free.__getitem__)] -= length
        else:
            free.append(window - length)
    return Counter(free)


@pytest.mark.parametrize("seed", range(20))
def test_plan_by_length_equals_best_fit_decreasing(seed):
    draw = random.Random(seed)
    window = draw.choice([7, 16, 100])
    lengths = [draw.randint(1, window) for _ in range(draw.randint(0, 200))]
    used, seen = Counter(), Counter()
    for p in best_fit(Counter(lengths), window):
        assert p.first_piece == seen[p.length]
        seen[p.length] += p.count
        for k in range(p.count):
            assert used[p.first_sequence + k] == p.offset
            used[p.first_sequence + k] += p.length
    assert seen == Counter(lengths)
    assert Counter(window - u for u in used.values()) == plain_best_fit(lengths, window)
    assert sorted(used) == list(range(len(used)))


def test_packed_pieces_hold_every_token_once(odd_docs, odd_rows, no_docs, vocabulary):
    rows = pack(odd_docs, vocabulary, window=64).collect()
    library = Tokenizer.from_file(vocabulary)
    want = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids + [0])) for i, t in odd_rows)
    sequences, texts = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault((r.doc_id, r.doc_tokens), Counter())[(r.start, tuple(unpacked(r.ids)))] += 1
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
        assert sum(n for _, n in spans) <= 64
    for (doc_id, ids), count in want.items():
        for start in range(0, len(ids), 64):
            assert texts[(doc_id, len(ids))][(start, ids[start : start + 64])] >= count
    assert sum(r.length for r in rows) == sum(len(ids) * n for (_, ids), n in want.items())
    assert pack(no_docs, vocabulary).count() == 0
