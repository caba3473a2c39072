"""The prefix trie against a plain count of all beginnings, over chat turns made up for the test."""

from __future__ import annotations

import random

from duesledger.llm.prefix_trie import prefix_trie, turn_sequences


def by_plain_count(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    result = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = sum(len(other) == len(node) + 1 for other in below)
        leaves = sum(not any(x[:-1] == other and x for x in below) for other in below)
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        parent = min(members[node[:-1]]) if node else None
        ends = any(len(conversations[conv]) == len(node) for conv in convs)
        result.add((min(convs), len(node), parent, len(convs), children, leaves, saved, ends))
    return result


def rows_of(nodes) -> list[tuple]:
    return [(*tuple(r)[:-1], r.sequence is not None) for r in nodes.collect()]


def made_up(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    says = [("user", "hé"), ("bot", "hé"), ("user", ""), ("", "hello"), ("user", "x" * 1000)]
    found = {i: [rng.choice(says) for _ in range(rng.randint(0, 6))] for i in range(n)}
    found |= {n + i: found[i] for i in range(0, n, 3)}
    found[5000] = says * 60
    found[5001] = says * 60 + says[:2]
    return found


def test_nodes_equal_a_plain_count_for_any_number_of_ranges(spark):
    conversations = made_up(2, 90)
    # Turn numbers may start with NULL and leave gaps.
    rows = [(c, None if k == 0 else 3 * k, *said) for c, turns in conversations.items() for k, said in enumerate(turns)]
    rows = [(c, k, role or None, text or None) for c, k, role, text in rows] + [(None, 1, "user", "no conversation")]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    sequences = turn_sequences(turns, ids).cache()
    expected = by_plain_count(conversations)
    for turns_per_range in (10**6, 200, 20):
        found = rows_of(prefix_trie(sequences, turns_per_range))
        assert len(found) == len(expected) and set(found) == expected


def test_repeated_rows_and_an_empty_table(spark):
    # Turns with the same number are a fixed sequence, whatever their order in the table.
    rows = [(1, 0, "user", "a"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a"), (3, 0, "user", "a"), (3, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = rows_of(prefix_trie(turn_sequences(turns)))
    assert sorted((r[1], r[3]) for r in found) in ([(0, 3), (1, 1), (1, 2), (2, 1), (2, 2)], [(0, 3), (1, 3), (2, 1), (2, 2)])
    assert prefix_trie(turn_sequences(turns.limit(0))).count() == 0
