"""Near duplicates, nearest neighbours and shards against brute force."""

import random
import sys
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from navscore.llm import sharding, simhash, vptree
from navscore.operators.components import connected_components


def plain_fingerprint(text, n=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("bits", range(8))
def test_index_meets_every_near_pair(bits):
    chosen = [set(p) for p in simhash.index_positions(bits)]
    assert all(any(c <= set(same) for c in chosen) for same in combinations(range(8), 8 - bits))


def test_near_duplicates_equal_all_pairs(spark, odd_docs, no_docs):
    rng = random.Random(7)
    vocabulary = [f"word{i}" for i in range(300)]
    base = [rng.choices(vocabulary, k=200) for _ in range(12)]
    texts = []
    for words in base:
        for changed in range(25):
            copy = list(words)
            for _ in range(changed // 2):
                copy[rng.randrange(200)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()] + [(100 + i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    prints = [plain_fingerprint(t) for _, t in rows]
    near = [(i, j) for i, j in combinations(range(len(rows)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4]
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    place = {i: n for n, i in enumerate(order)}
    root = groups([(place[i], place[j]) for i, j in near], range(len(rows)))
    expected = Counter((rows[i][0], f"{prints[i]:016x}", rows[order[root[place[i]]]][0]) for i in range(len(rows)))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    assert simhash.near_duplicates(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (201, 200), (200, 201)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    root = groups(links, {n for link in links for n in link})
    assert found == {n: r for n, r in root.items() if n != r}


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 8)).astype("float32")
    vectors[300:600] = vectors[5]  # many copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [float("inf")] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, score string")
    found = vptree.nearest(table, table.where("vec_id % 20 = 5 or vec_id >= 1000"), shard_rows=300, block_rows=20).collect()
    wide = vectors.astype(float)
    wide /= np.linalg.norm(wide, axis=1, keepdims=True)
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == pytest.approx(wide[r["query_id"]] @ wide[r["vec_id"]], abs=1e-12)
    expected = {}
    for q in range(5, 900, 20):
        near = (wide @ wide[q]).round(12)
        near[q] = -9
        expected[q] = np.lexsort((np.arange(900), -near))[:5].tolist()
    assert got == expected
    assert vptree.nearest(table.limit(0), table.limit(0)).count() == 0


def test_a_search_visits_every_node_of_the_tree_once():
    rows = np.random.default_rng(3).normal(size=(4096, 16))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    ids, calls = np.arange(4096), Counter()
    tree = vptree.Tree(ids, rows)
    sys.setprofile(lambda frame, event, _: calls.update([frame.f_code.co_name] if event == "call" else []))
    try:
        found, _ = tree.search(rows[:500], ids[:500], 5, 1.0)
    finally:
        sys.setprofile(None)
    near = rows[:500] @ rows.T
    near[ids[:500], ids[:500]] = -9
    assert (found == np.argsort(-near, axis=1)[:, :5]).all()
    assert 0 < calls["visit"] < 2 * 4096 / (vptree.LEAF / 2)


def test_nearest_finds_rows_with_negative_ids(spark):
    rows = [(-1, [1.0, 0.0]), (-7, [1.0, 0.1]), (3, [1.0, 0.3]), (4, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = vptree.nearest(table, table.where("vec_id = 3 or vec_id = -1"), k=2).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == {(3, 1, -7), (3, 2, -1), (-1, 1, -7), (-1, 2, 3)}


def test_shards_are_even_in_count_and_mixture(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 100)
    docs = spark.range(1000).selectExpr(
        "id as doc_id", "repeat('é', cast(id % 7 as int)) as text", "case when id % 3 = 0 then 'hot' when id % 10 = 1 then null else concat('s', id % 5) end as source"
    )
    rows = sharding.shard_rows(docs, 7).join(docs, "doc_id").collect()
    for shard in range(7):
        own = [r for r in rows if r["shard"] == shard]
        assert len(own) in (142, 143)
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["source"] == "hot" for r in own) - 334 / 7) <= 1
    assert len({r["doc_id"] for r in rows}) == 1000
    assert all(r["size"] == 2 * (r["doc_id"] % 7) + 16 for r in rows)
    assert sharding.shard_rows(odd_docs, 4).count() == odd_docs.count()
    assert sharding.shard_rows(no_docs, 4).count() == 0
