import random
from hashlib import sha256

import pytest

from crashsift.llm.prefix_trie import SpillingQueue, conversation_paths, ending_digests, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(talks):
    """Every prefix of every conversation, looked at one by one."""
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in members)]
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(prefix))))
        rows.append((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
            sum(len(p) == len(prefix) + 1 for p in below), len(childless),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), sha256(ends.encode()).hexdigest() if ends else None,
        ))
    return sorted(rows, key=str)


def trie(spark, talks, **options):
    rows = [(c, at, *turn, "other") for c, turns in talks.items() for at, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    paths = conversation_paths(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in talks], "conv_id long")).cache()
    found = prefix_trie(paths, **options).join(ending_digests(paths), "node", "left").drop("node")
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("options", [dict(), dict(tops=8, queue_limit=2), dict(tops=1)])
def test_trie_equals_looking_at_every_prefix(spark, options):
    draw = random.Random(4)
    # Invented talks: a common opening, copies, some without turns.
    talks = {c: [(draw.choice("ua"), draw.choice(["", "é", "long text"])) for _ in range(draw.choice([0, 1, 3, 6]))] for c in range(60)}
    talks |= {c: [("u", "hello"), ("a", "hi")] + talks[c - 60][:2] for c in range(60, 110)}
    assert trie(spark, talks, **options) == plain_trie(talks)


def test_order_nulls_and_nothing(spark):
    rows = [(1, 1, "b", "second", "x"), (1, None, None, None, "x"), (2, 5, "", "", "x"), (None, 1, "a", "b", "x")]
    turns = spark.createDataFrame(rows, TURNS)
    paths = conversation_paths(turns, turns).cache()
    assert sorted((r["conv_id"], r["depth"], r["n_convs"], r["saved_tokens"]) for r in prefix_trie(paths).collect()) == [(1, 0, 2, 0), (1, 1, 2, 0), (1, 2, 1, 0)]
    empty = conversation_paths(turns.limit(0), turns.limit(0))
    assert prefix_trie(empty).count() == 0 == ending_digests(empty).count()


def test_queue_spills_and_keeps_the_order():
    queue, draw = SpillingQueue(10), random.Random(1)
    entries = [(draw.randrange(50), n) for n in range(1000)]
    for entry in entries:
        queue.push(entry)
    assert len(queue.runs) > 50
    assert [entry for key in range(50) for entry in queue.take((key,))] == sorted(entries)
