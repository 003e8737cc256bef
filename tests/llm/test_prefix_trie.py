"""The conversation trie against one built from a dictionary of all prefixes."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from pingcast.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, shard string, path int"


def plain_trie(rows: list[tuple], more_ids: list[int] = ()) -> Counter:
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(rest)) for c, rest in turns.items()} | {c: () for c in more_ids if c not in turns}
    members = defaultdict(list)
    for conv_id in sorted(paths):
        for depth in range(len(paths[conv_id]) + 1):
            members[paths[conv_id][:depth]].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    below = lambda top: [n for n in members if n[: len(top)] == top]
    out = Counter()
    for node, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(paths[i]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n)
        parent = members[node[:-1]][0] if node else None
        leaves = sum(not children[n] for n in below(node))
        out[ids[0], len(node), parent, len(ids), children[node], leaves, saved, hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


def made_up(seed: int, conversations: int) -> list[tuple]:
    """Made-up chats that share beginnings, some of them whole."""
    draw, rows = random.Random(seed), []
    for conv_id in range(conversations):
        same = draw.random() < 0.4
        for turn in range(5 if same else draw.randint(1, 7)):
            word = "same" if same else draw.choice(["hello", "hé", "x"])
            rows.append((conv_id * 7 - 40, turn, draw.choice(["user", None]) if not same else "user", f"{word} {turn}", "s", 1))
    return rows


@pytest.mark.parametrize("seed,conversations", [(1, 400), (2, 60), (3, 1), (4, 9)])
def test_trie_equals_all_prefixes(spark, seed, conversations):
    rows = made_up(seed, conversations)
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert Counter(map(tuple, found.collect())) == plain_trie(rows)


def test_one_conversation_many_times_over_all_shards(spark):
    # Made-up copies: all paths are equal, so every node spans all shards.
    rows = [(i, t, "user", f"turn {t}", None, None) for i in range(300) for t in range(3)]
    rows += [(1000, t, "user", f"turn {t}", None, None) for t in range(4)]
    assert Counter(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect())) == plain_trie(rows)


def test_odd_turns(spark):
    rows = [
        (1, None, None, None, "", 0),
        (1, 1, "user", "", "", 0),
        (2, None, "", "", "", 0),
        (2, 1, "user", None, "", 0),
        (2, 1, "user", None, "", 0),
        (3, 5, "us", "er1", "", 0),
        (4, 5, "use", "r1", "", 0),
        (None, 1, "user", "lost", "", 0),
        (5, 1, "user", "long " * 60_000, "", 0),
        *[(6, t, "user", "again", "", 0) for t in range(3000)],
        *[(7, t, "user", "again", "", 0) for t in range(2000)],
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    small = [r for r in rows if r[0] not in (6, 7)]
    others = spark.createDataFrame([(1,), (50,), (51,)], "conv_id long")
    got = Counter(map(tuple, prefix_trie(turns.where("conv_id not in (6, 7)"), others).collect()))
    assert got == plain_trie(small, [1, 50, 51])
    depths = {r.depth: r.n_convs for r in prefix_trie(turns.where("conv_id in (6, 7)")).collect()}
    assert depths == {d: 2 if d <= 2000 else 1 for d in range(3001)}


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
