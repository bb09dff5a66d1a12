import re

import numpy as np
from hypothesis import given, settings, strategies as st

from samples import prose
from trendlake.llm import exact_dedup, simhash
from trendlake.llm.components import connected_components


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 5000), min_size=1), st.integers(0, 12))
def test_golomb_codes_are_read_back(values, low):
    values = np.sort(np.array(values))
    assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values, low), low, len(values)) == values).all()


def test_equal_texts_keep_the_longest_then_the_smallest_id(make_docs):
    rows = [(k, f"text {k % 40}" + " " * (k % 3)) for k in range(200)] + [(500, None), (501, ""), (502, "\t")]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    want = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    got = exact_dedup.duplicate_groups(make_docs(rows)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want
    kept = exact_dedup.drop_duplicates(make_docs(rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, w in want.items() if w[2])
    assert kept.columns == make_docs(rows).columns


def test_one_of_repeated_rows_stays(make_docs):
    assert exact_dedup.drop_duplicates(make_docs([(1, "a b")] * 5 + [(None, "a b"), (None, "c")])).count() == 2


def test_a_full_bitmap_changes_no_result(make_docs):
    docs = make_docs([(k, f"text {k % 700}") for k in range(1000)])
    assert exact_dedup.duplicate_groups(docs, max_bits=8).filter("kept").count() == 700


def test_components(spark):
    edges = [(k, k + 1) for k in range(0, 40)] + [(100, 102), (102, 101), (7, 7), (-5, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {k: found[k] for k in range(1, 41)} == dict.fromkeys(range(1, 41), 0)
    assert (found[101], found[102], found[200]) == (100, 100, -5)


def test_shards_hold_every_near_pair():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 4, False)) for _ in points], np.uint64)
    points = np.concatenate([points, points ^ flips])
    for groups in (3, 5, 6, 8):
        met = set()
        for mask in simhash.bit_masks(groups, 4):
            tree = simhash.ShardTree(np.sort(points[:1500]), len(points), mask, 4 // groups, 200)
            assert tree.shards > 5
            places = {}
            for own, *place in tree.route(points):
                for point, *at in zip(own.tolist(), *(p.tolist() for p in place)):
                    places.setdefault(point, set()).add(tuple(at))
            met |= {k for k in range(3000) if places[int(points[k])] & places[int(points[k + 3000])]}
        assert len(met) == 3000


def test_copies_of_a_fingerprint_stay_level_as_the_corpus_grows():
    rng = np.random.default_rng(2)
    sample, more = rng.integers(0, 1 << 63, (2, 20_000), dtype=np.uint64) * np.uint64(2)
    copies = []
    for total in (15_000_000, 150_000_000, 1_500_000_000):
        groups = simhash.enough_groups(total, 4, 2048)
        trees = [simhash.ShardTree(np.sort(sample), total, mask, 0, 2048) for mask in simhash.bit_masks(groups, 4)]
        copies.append(sum(len(own) for tree in trees for own, *_ in tree.route(more)) / len(more))
    assert copies == [15, 15, 15]


def test_links_within_a_shard_join_the_same_points_as_all_pairs():
    rng = np.random.default_rng(3)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 700), dtype=np.uint64)
    crowd = np.unique(np.uint64(12345) ^ flips[0] ^ flips[1] ^ flips[2])
    points = np.concatenate([crowd, rng.integers(0, 1 << 63, 900, dtype=np.uint64)])
    for distance in (0, 2, 4):
        root = np.arange(len(points))
        near = np.bitwise_count(points[:, None] ^ points[None, :]) <= distance
        for _ in range(len(points)):
            least = np.where(near, root[None, :], len(points)).min(1)
            if (least == root).all():
                break
            root = least
        a, b = simhash.near_links(points, distance, block=64)
        group = {int(p): int(p) for p in points}
        for x, y in zip(a.tolist(), b.tolist()):
            group[x] = y
        want = {frozenset(points[root == r].tolist()) for r in np.unique(root)}
        got = {}
        for point, top in group.items():
            got.setdefault(top, set()).add(point)
        assert {frozenset(g) for g in got.values()} == want


def test_near_copies_against_all_pairs(make_docs):
    rows = []
    for k in range(60):
        words = prose(k, 400).split()
        rows.append((k, " ".join(words)))
        for n in range(k % 4):
            words[7 * n + 3] = "changed"
            rows.append((1000 * n + 1000 + k, " ".join(words)))
    prints = {i: simhash.fingerprint(t) for i, t in rows}
    root = {i: i for i in prints}
    for _ in range(4):
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert len(set(root.values())) < len(root)
    for groups in (None, 3):
        found = simhash.near_duplicate_groups(make_docs(rows), groups=groups, capacity=16)
        assert {r.doc_id: r.component_id for r in found.collect()} == root
