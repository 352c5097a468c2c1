"""The conversation trie, the dataset manifest and the quality score, against brute force.

All conversations and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from carousel_analytics.llm import compression_quality, conversation_trie, manifest
from carousel_analytics.llm.parentheses import Parentheses

TURNS = "conv_id long, turn long, role string, text string, keys string, n long"


# --- parentheses


@pytest.mark.parametrize("n", [1, 2, 70, 3000])
@pytest.mark.parametrize("deep", [0.3, 0.9])
def test_parentheses_close_where_a_stack_closes_them(n, deep):
    pick, bits, stack, close = random.Random(n), [], [], {}
    left = n
    while left or stack:
        if left and (not stack or len(stack) == 1 or pick.random() < deep):
            stack.append(len(bits))
            bits.append(1)
            left -= 1
        else:
            close[stack.pop()] = len(bits)
            bits.append(0)
    tree = Parentheses(np.array(bits))
    assert tree.find_close(tree.opens).tolist() == [close[p] for p in tree.opens]


# --- conversation trie


def trie_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = []
    for top, own in members.items():
        below = [p for p in members if p[: len(top)] == top]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(top))
        children = sum(len(p) == len(top) + 1 for p in below)
        parent = min(members[top[:-1]]) if top else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(own), len(top), parent, len(own), children, len(leaves), saved, digest))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard_turns", [9, 100_000])
def test_trie_matches_brute_force(spark, shard_turns):
    pick, said = random.Random(3), ["hello there", "", "a b  c", "é\tx", "no"]
    conversations = {c: [("user", pick.choice(said)) for _ in range(pick.randrange(1, 5))] for c in range(60)}
    conversations |= {c: [("user", "hello there"), (None, "same")] for c in range(100, 140)}  # many copies of one
    conversations |= {7000: [("user", "once only")] * 40}
    rows = [(c, k, role, text, "clash", 0) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    paths = conversation_trie.conversation_paths(spark.createDataFrame(rows + [(None, 0, "user", "x", "", 0)], TURNS))
    found = conversation_trie.prefix_nodes(paths, shard_turns)
    wanted = {c: [(role or "", text) for role, text in turns] for c, turns in conversations.items()}
    assert sorted(map(tuple, found.collect()), key=repr) == trie_by_hand(wanted)


def test_turns_are_ordered_by_number_then_role_then_text(spark):
    rows = [(1, 2, "b", "x", "", 0), (1, None, "z", None, "", 0), (1, 2, "a", "y", "", 0), (1, 2, "a", "x", "", 0)]
    rows += [(2, k, role, text, "", 0) for k, (role, text) in enumerate([("z", ""), ("a", "x"), ("a", "y"), ("b", "x")])]
    first, second = conversation_trie.conversation_paths(spark.createDataFrame(rows, TURNS)).orderBy("conv_id").collect()
    assert first.keys == second.keys


def test_trie_of_nothing_and_of_conversations_without_turns(spark):
    paths = "conv_id long, keys array<binary>, words array<long>"
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], paths)).collect() == []
    bare = conversation_trie.prefix_nodes(spark.createDataFrame([(5, [], []), (4, [], [])], paths)).collect()
    assert [tuple(r) for r in bare] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,5").hexdigest())]


# --- manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_by_hand(nodes: list[str]) -> tuple[str, list[list[str]]]:
    siblings, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(own):
            run = at // 3 * 3
            siblings[k].append("".join(nodes[run:at] + nodes[at + 1 : run + 3]))
        nodes = [sha(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
        own = [at // 3 for at in own]
    return nodes[0], siblings


def test_proofs_match_brute_force_and_notice_changes(spark):
    sizes = {None: 1, "": 2, "a": 3, "b": 82, "é": 700}
    rows = [(source, k // 2 if source == "b" else k, f"text {source} {k}" if k % 5 else None) for source, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string")
    leaves = docs.withColumn("leaf", manifest.leaf_hash("doc_id", "source", "text"))
    found = manifest.proofs(leaves, "source", "doc_id", "text")
    found = found.withColumn("hash", manifest.path_hash(found.path)).withColumn("folded", manifest.folded(found.leaf, found.path))
    got = {(r.source, r.doc_id, r.text): r for r in found.collect()}

    def leaf(source, doc_id, text):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, text)])

    parts = {s: sorted((r for r in rows if r[0] == s), key=lambda r: (r[1], leaf(*r))) for s in sizes}
    trees = {s: tree_by_hand([leaf(*r) for r in own]) for s, own in parts.items()}
    root, above = tree_by_hand([trees[s][0] for s in sizes])
    assert len(got) == len(rows)
    for (source, own), rest in zip(parts.items(), above):
        for row, path in zip(own, trees[source][1]):
            r = got[row]
            assert (r.leaf, r.subroot, r.root, r.hash, r.folded) == (leaf(*row), trees[source][0], root, sha(*path, *rest), root)
    changed = found.select(manifest.folded(manifest.leaf_hash("doc_id", "source"), found.path).alias("r"), "root").where("r = root")
    assert changed.isEmpty()


def test_manifest_of_nothing(spark):
    docs = spark.createDataFrame([], "source string, doc_id long, leaf string")
    assert manifest.proofs(docs, "source", "doc_id").collect() == []


# --- quality by compression


def test_held_out_texts_are_told_apart(spark):
    pick = random.Random(1)
    syllables = "ba de fi go ku lam mer nos pir tal".split()

    def text(good: bool) -> str:
        words = ["".join(pick.choices(syllables, k=2)) for _ in range(120)]
        return " ".join(words) if good else " | ".join(w.upper() + "!!" for w in words)

    rows = [(k, text(k % 3 > 0), "x") for k in range(600)] + [(600, None, "x"), (601, "", "x"), (602, "x" * 3_000_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(400)], "doc_id long, quality int, toxic int")
    model = compression_quality.train(docs, labels)
    found = {r.doc_id: r for r in compression_quality.score(docs, model).collect()}
    assert len(found) == 603 and all(0 <= r.score <= 1 for r in found.values())
    right = sum(found[k].predicted == (k % 3 > 0) for k in range(400, 600))
    assert right >= 190
    assert found[600].score == found[601].score


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_without_labels_of_both_kinds_are_the_share_of_good_ones(spark, labels):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = compression_quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    share = (len(labels) + 1) / (len(labels) + 2)
    assert [r.score for r in compression_quality.score(docs, model).collect()] == pytest.approx([share] * 2)
