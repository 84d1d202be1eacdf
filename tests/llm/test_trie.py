"""The conversation trie against a plain one built in Python."""

import random
import re
from collections import defaultdict

from samples import sha

from lendscope.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(turns, ids):
    chats = {i: [] for i in ids if i is not None}
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, said in chats.items():
        said = tuple(s[2:] for s in sorted(said))
        for d in range(len(said) + 1):
            members[said[:d]].append(conv)
        chats[conv] = said
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + words * (len(members[node]) - 1))
    return sorted(((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals[node],
                    sha(",".join(map(str, sorted(c for c in m if chats[c] == node)))))
                   for node, m in members.items()), key=str)


def test_random_conversations(spark):
    rng = random.Random(5)
    texts = [None, "", "yes", "no  thanks", "tell me\tmore\x0b please \x1c", "é 中文"]  # made-up turns
    turns = [(conv, None if rng.random() < 0.1 else n, rng.choice([None, "user"]), rng.choice(texts[:2 + n]), "clashes")
             for conv in [None, -3, *range(0, 140_000, 200)] for n in range(rng.choice([1, 2, 3, 6]))]
    turns += turns[:9]
    ids = [*{t[0] for t in turns}, 77, 78]
    found = trie.prefix_trie(spark.createDataFrame(turns, SCHEMA).repartition(3),
                             spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(turns, ids)


def test_conversations_without_turns_and_without_anything(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(none).count() == 0
    ids = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert [tuple(r) for r in trie.prefix_trie(none, ids).collect()] == plain_trie([], [3, 4])


def test_queue_gives_records_in_order():
    rng = random.Random(2)
    queue, records = trie.SpillingQueue(10), [(rng.randrange(9), 0, 0, n, n) for n in range(500)]
    for record in records:
        queue.push(record)
    taken = [r for n in range(9) for r in queue.take((n, 0, 0))]
    assert taken == sorted(records)
