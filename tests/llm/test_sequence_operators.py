"""Conversation repair, centroid clustering and harmonic packing against plain versions, on made-up rows."""

import hashlib
import math
import os
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundscope.llm.centroid_tree import CentroidTree, cluster_report, cluster_vectors
from fundscope.llm.conversation_repair import Repair, repair_conversations, repair_report
from fundscope.llm.harmonic_packing import cuts, fill, pack_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# ---- conversations --------------------------------------------------------------------


def plain_repair(turns):
    """Cheapest edits by trying all, from the end: ``turns`` are (initial, fault)."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def rest(i, state, inserted):
        ways = [(0, "")] if i == len(turns) and state in ("", "a") else []
        if inserted < 2:
            for role in "ua":
                if (state, role) in after:
                    cost, edits = rest(i, after[state, role], inserted + 1)
                    ways.append((cost + 3, "I" + edits))
        if i < len(turns):
            initial, fault = turns[i]
            cost, edits = rest(i + 1, state, 0)
            ways.append((cost + 4, "D" + edits))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                for role, letter, price in ((initial, "K", 0), ("u", "R", 3), ("a", "R", 3)):
                    if (state, role) in after:
                        cost, edits = rest(i + 1, after[state, role], 0)
                        ways.append((cost + price + more, letter + edits))
        return min(ways, default=(math.inf, ""))

    return rest(0, "", 0)


def test_repair_finds_the_cheapest_edits_and_settles_ties():
    rng = random.Random(7)
    for _ in range(3000):
        turns = [(rng.choice("ssuuaat "), rng.choice([None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(9))]
        repair, edits = Repair(), []
        for initial, fault in turns:
            edits += repair.add((0, initial, "", fault), fault)
        edits += repair.finish()
        assert "".join(e[0] for e in edits) == plain_repair(tuple(turns))[1], turns


def test_repair_of_an_endless_conversation_holds_few_turns():
    rng, repair, held = random.Random(8), Repair(), 0
    for i in range(20_000):
        fault = rng.choice([None] * 8 + ["blank", "truncated"])
        held += 1 - sum(1 for e in repair.add((i, rng.choice(["user", "assistant"]), "", fault), fault) if e[0] != "I")
        assert held < 200


def test_repaired_conversations(spark):
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 3, "user", "Cut off he"), (2, 3, "user", "Cut off he"), (2, None, None, "Who?"), (2, 9, "assistant", " \n"),
        (3, 5, "assistant", None), (None, 0, "user", "Yes."), (None, 1, "assistant", "No!"),
    ]  # made up
    rows = spark.createDataFrame([(*t, "kept out") for t in turns], "conv_id int, turn bigint, role string, text string, cost string")
    edits = repair_conversations(rows)
    report = {r["conv_id"]: r.asDict() for r in repair_report(edits).collect()}
    assert set(report) == {1, 2, 3, None}
    assert report[1]["audit"] == "KKK" and report[1]["cost"] == 0
    lines = "system:Be brief.\nuser:Hello?\nassistant:Hi."
    assert report[1]["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    two = report[2]
    assert (two["gaps"], two["blank"], two["duplicate"], two["truncated"], two["illegal"]) == (5, 1, 1, 1, 2)
    faults = ((" ", None), ("u", "truncated"), ("u", "duplicate"), ("a", "blank"))
    assert (two["cost"], two["audit"]) == plain_repair(faults)
    assert report[3]["audit"] == "D" and report[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert report[None]["audit"] == "KK"
    assert repair_report(repair_conversations(rows.limit(0))).count() == 0


# ---- clusters -------------------------------------------------------------------------


def plain_clusters(rows, k, rounds, size):
    """Clusters by comparing every vector with every centroid, in Python's integers."""
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(usable, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in usable]

    for _ in range(rounds):
        members = defaultdict(list)
        for (_, v), (_, n) in zip(usable, assign()):
            members[n].append(v)
        for n, vs in members.items():
            centroids[n] = [sum(c) // len(vs) for c in zip(*vs)]
    return sorted((i, n, d) for (i, _), (d, n) in zip(usable, assign())), centroids


def test_clusters(spark):
    rng = random.Random(9)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(8)]) for i in range(300)]
    rows += [(5, rows[5][1]), (900, None), (901, []), (902, [0.0] * 7), (903, [None] * 8), (904, [math.nan] * 8), (905, [math.inf] * 8), (906, [9e5] * 8)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<double>, cluster int")
    assigned, centroids = cluster_vectors(vectors, 20, 3, size=8)
    expected, plain = plain_clusters(rows, 20, 3, 8)
    assert centroids.tolist() == plain
    report = cluster_report(assigned, centroids).collect()
    assert sorted(tuple(r[:3]) for r in report) == expected
    assert {r["inertia"] for r in report} == {sum(d for *_, d in expected)}
    assert {r["cluster"]: r["cluster_inertia"] for r in report} == {n: sum(d for _, m, d in expected if m == n) for _, n, _ in expected}
    for few in (vectors.limit(0), vectors.limit(3)):
        assert cluster_report(*cluster_vectors(few, 20, 3, size=8)).count() == few.count()


def test_tree_gives_ties_to_the_smaller_number():
    rng = np.random.default_rng(1)
    centroids, vectors = rng.integers(-2, 3, (60, 3)), rng.integers(-3, 4, (500, 3))
    number, distance = CentroidTree(centroids).nearest(vectors)
    all_ = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (number == all_.argmin(axis=1)).all() and (distance == all_.min(axis=1)).all()


# ---- packing --------------------------------------------------------------------------


def test_cuts_fill_their_classes():
    for length in range(1, 2048):
        pieces = cuts(length, 2048)
        assert sum(pieces) == length and len(pieces) <= 5
        assert all(2048 // p * p >= 2048 - 32 - 2048 // p for p in pieces)


def test_a_sequence_takes_pieces_of_one_class_until_it_is_full():
    rows = list(fill([(i, 0, b"\0\0\0\0" * n, n) for i, n in enumerate([5, 5, 3, 10, 3, 1])], 10, 7, last=False))
    assert [(r[0], r[5], r[6]) for r in rows] == [(0, 7, 0), (1, 7, 5), (3, 8, 0), (2, None, None), (4, None, None), (5, None, None)]


@pytest.mark.parametrize("partitions", [1, 130])
def test_packed_documents(spark, partitions):
    rng = random.Random(10)
    texts = ["", None, "one", "one"] + [" ".join(rng.choices(["bond", "yield", "Fund", "é", "?"], k=rng.choice([3, 40, 300, 2500]))) for _ in range(300)]
    rows = [(i if i != 7 else None, t, 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, offset int").repartition(partitions)
    library, ids = Tokenizer.from_file(VOCABULARY), {}
    for doc_id, text, _ in rows:
        ids[doc_id] = library.encode(text or "", add_special_tokens=False).ids + [1]
    found = pack_documents(documents, VOCABULARY, 256, 1).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        whole[r["doc_id"]].append((r["start"], r["length"], r["ids"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(whole) == set(ids)
    for doc_id, parts in whole.items():
        parts.sort()
        assert b"".join(p[2] for p in parts) == np.array(ids[doc_id], "<u4").tobytes()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        assert {p[3] for p in parts} == {len(ids[doc_id])}
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(q[1] for q in places[:i]) for i in range(len(places))]
        assert sum(p[1] for p in places) <= 256
    assert sum(map(len, ids.values())) > 0.97 * 256 * (len(sequences) - 1)
    assert pack_documents(documents.limit(0), VOCABULARY, 256, 1).count() == 0
