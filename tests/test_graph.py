"""Graph algorithms checked against brute-force single-machine versions on small inputs."""

from __future__ import annotations

import numpy as np
import pytest

from cadence.operators import similarity
from cadence.operators.components import connected_components
from cadence.plans.inputs import latest_metadata_table


def _edges(spark, rows):
    return spark.createDataFrame(rows, "artist_id string, similar_id string, weight bigint")


def _brute_pagerank(links, nodes, damping=0.85):
    index = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(index)
    out = {}
    for a, b in links:
        out.setdefault(a, set()).add(b)
    p = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.full(n, (1 - damping) / n)
        dangling = sum(p[index[v]] for v in index if v not in out)
        nxt += damping * dangling / n
        for a, targets in out.items():
            for b in targets:
                nxt[index[b]] += damping * p[index[a]] / len(targets)
        if np.abs(nxt - p).max() < 1e-15:
            p = nxt
            break
        p = nxt
    return {v: p[i] for v, i in index.items()}


def test_pagerank_small_graph(spark):
    # a -> b, b -> c, c -> a, c -> b, d -> c, self-edge a -> a ignored; e only mentioned.
    rows = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("c", "b", 3), ("d", "c", 1),
            ("a", "a", 5), ("d", "e", 1)]
    got = {r.artist_id: r.pagerank for r in similarity.artist_similarity_pagerank(_edges(spark, rows)).collect()}
    links = {(a, b) for a, b, _ in rows if a != b}
    want = _brute_pagerank(links, {x for r in rows for x in r[:2]})
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)
    for node, value in want.items():
        assert got[node] == pytest.approx(value, rel=1e-4)


def test_pagerank_matches_brute_force_on_catalogue(spark, data_root):
    edges = similarity.similar_artist_edges(latest_metadata_table(spark, f"{data_root}/odd"))
    pairs = [(r.artist_id, r.similar_id) for r in edges.collect()]
    got = {r.artist_id: r.pagerank for r in similarity.artist_similarity_pagerank(edges).collect()}
    want = _brute_pagerank({(a, b) for a, b in pairs if a != b}, {x for p in pairs for x in p})
    for node, value in want.items():
        assert got[node] == pytest.approx(value, rel=1e-4)


def _brute_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_chain_and_islands(spark):
    # A long chain (needs many propagation steps), a pair, and a node with only a self-edge.
    chain = [(f"n{i:02d}", f"n{i + 1:02d}", 1) for i in range(30)]
    rows = chain + [("x", "y", 1), ("solo", "solo", 1)]
    got = {
        r.artist_id: (r.component_id, r.component_size)
        for r in similarity.similar_artist_components(_edges(spark, rows)).collect()
    }
    nodes = {x for r in rows for x in r[:2]}
    want = _brute_components([(a, b) for a, b, _ in rows if a != b], nodes)
    assert got == want


def test_components_match_brute_force_on_catalogue(spark, data_root):
    edges = similarity.similar_artist_edges(latest_metadata_table(spark, f"{data_root}/odd"))
    pairs = [(r.artist_id, r.similar_id) for r in edges.collect()]
    got = {
        r.artist_id: (r.component_id, r.component_size)
        for r in similarity.similar_artist_components(edges).collect()
    }
    want = _brute_components([p for p in pairs if p[0] != p[1]], {x for p in pairs for x in p})
    assert got == want


def test_long_chain_is_one_component(spark):
    ids = [f"{(i * 7919) % 5003:05d}" for i in range(5003)]
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a string, b string")
    got = connected_components(links).collect()
    assert len(got) == 5003 and {r.component for r in got} == {"00000"}


def test_hub_and_missing_ends(spark):
    rows = [("m", f"x{i:04d}") for i in range(2000)] + [("p", "q"), ("q", "p"), ("r", "r"), (None, "q")]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(rows, "a string, b string")).collect()}
    assert got == {"m": "m", **{f"x{i:04d}": "m" for i in range(2000)}, "p": "p", "q": "p"}
