"""The prefix trie and its tree contraction against plain recursion, on invented rows."""

import random
from collections import defaultdict

import pytest

from cohortlab.llm.prefix_trie import prefix_trie
from cohortlab.llm.tree_contraction import subtree_totals

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, depth STRING, node STRING"


def _brute_totals(parents, values):
    totals = dict(values)
    for node in sorted(parents, reverse=True):  # children have larger numbers
        if parents[node] is not None:
            totals[parents[node]] += totals[node]
    return totals


@pytest.mark.parametrize("shape", ["chain", "comb", "star", "random", "single"])
def test_subtree_totals(spark, shape):
    pick = random.Random(3)
    parents = {0: None}
    for i in range(1, 1 if shape == "single" else 130):
        parents[i] = {"chain": i - 1, "comb": i - 1 if i % 2 else max(i - 2, 0), "star": 0}.get(shape, pick.randrange(max(0, i - 9), i))
    depth = {0: 0}
    for i in list(parents)[1:]:
        depth[i] = depth[parents[i]] + 1
    values = {i: pick.randrange(100) for i in parents}
    nodes = spark.createDataFrame([(i, p, depth[i], values[i], 1) for i, p in parents.items()],
                                  "node BIGINT, parent BIGINT, depth BIGINT, v BIGINT, n BIGINT")
    found = {r.node: (r.v, r.n) for r in subtree_totals(nodes, ["v", "n"]).collect()}
    want, sizes = _brute_totals(parents, values), _brute_totals(parents, dict.fromkeys(parents, 1))
    assert found == {i: (want[i], sizes[i]) for i in parents}


def test_subtree_totals_of_no_nodes(spark):
    assert subtree_totals(spark.createDataFrame([], "node BIGINT, parent BIGINT, depth BIGINT, v BIGINT"), ["v"]).count() == 0


def _conversations():
    """Invented turns: shared openings, nulls, repeated rows, one long conversation and its copy."""
    pick = random.Random(1)
    rows = []
    for conv in range(40):
        for turn in range(pick.randrange(1, 6)):
            rows.append((conv, turn, pick.choice(["user", "assistant"]), pick.choice(["a", "a b c", "\n x "]), None, "n"))
    rows += [(c, t, "user", f"long {t}", None, None) for c in (50, 51) for t in range(70)]
    rows += [(60, None, None, None, None, None), (60, None, None, None, None, None), (60, 3, "", "a", None, None),
             (None, 1, "user", "lost", None, None)]
    return rows


def _brute_trie(rows, further):
    turns = defaultdict(list, {c: [] for c in further})
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or 0)):
        if conv is not None:
            turns[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, said in turns.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(conv)
    nodes = {}
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        childless = sum(1 for p in below if not any(q[:-1] == p and q for q in below))
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        nodes[min(convs), len(path)] = (min(members[path[:-1]]) if path else None, len(convs), len(children), childless, saved)
    ends = {c: (min(members[tuple(said)]), len(said)) for c, said in turns.items()}
    return nodes, ends


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_trie_matches_plain_recursion(spark, adaptive):
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)  # without it the long conversations lie in several tasks
    try:
        rows = _conversations()
        nodes, ends = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(7,), (70,), (71,)], "conv_id BIGINT"))
        want_nodes, want_ends = _brute_trie(rows, [70, 71])
        assert {(r[0], r[1]): tuple(r)[2:] for r in nodes.collect()} == want_nodes
        assert {r.conv_id: (r.node_conv_id, r.depth) for r in ends.collect()} == want_ends
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_no_conversations_give_no_nodes(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == 0 and ends.count() == 0
