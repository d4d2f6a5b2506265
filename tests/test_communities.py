"""Artist communities: planted groups are found, and modularity comes near that of the Louvain method."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from cadence.operators.communities import communities
from cadence.plans import queries

Graph = dict[str, Counter]


def _graph(pairs) -> Graph:
    graph: Graph = defaultdict(Counter)
    for a, b in {(min(p), max(p)) for p in pairs if None not in p and p[0] != p[1]}:
        graph[a][b] = graph[b][a] = 1
    return graph


def _modularity(graph: Graph, group: dict[str, str]) -> float:
    total, sizes = sum(sum(n.values()) for n in graph.values()), Counter()
    for a, near in graph.items():
        sizes[group[a]] += sum(near.values())
    inside = sum(w for a, near in graph.items() for b, w in near.items() if group[a] == group[b])
    return inside / total - sum((n / total) ** 2 for n in sizes.values())


def _louvain(graph: Graph) -> dict[str, str]:
    """The plain method: one node after the other, then the same on the graph of communities."""
    total = sum(sum(n.values()) for n in graph.values())
    member = {a: a for a in graph}
    while True:
        group, degree = {a: a for a in graph}, {a: sum(near.values()) for a, near in graph.items()}
        sizes, moved, changed = Counter(degree), True, False
        while moved:
            moved = False
            for a in sorted(graph):
                toward = Counter({group[a]: 0})
                for b, w in graph[a].items():
                    toward[group[b]] += w * (a != b)
                sizes[group[a]] -= degree[a]
                gain = {c: w - degree[a] * sizes[c] / total for c, w in toward.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[group[a]] + 1e-9:
                    group[a], moved, changed = best, True, True
                sizes[group[a]] += degree[a]
        if not changed:
            return member
        member = {a: group[c] for a, c in member.items()}
        smaller: Graph = defaultdict(Counter)
        for a, near in graph.items():
            for b, w in near.items():
                smaller[group[a]][group[b]] += w
        graph = smaller


def test_planted_groups_are_separated(spark):
    rng = random.Random(4)
    pairs = [(f"{g}{a:02d}", f"{g}{b:02d}") for g in "abc" for a in range(30) for b in range(a) if rng.random() < 0.4]
    pairs += [("a00", "b00"), ("b01", "c01")]  # one link between groups
    odd = [(b, a) for a, b in pairs[::2]] + pairs[::3] + [("a05", "a05"), ("a05", None), (None, None), ("alone", "alone")]
    found = {r.id: r.community for r in communities(spark.createDataFrame(pairs + odd, "x string, y string")).collect()}
    assert found == {a: f"{a[0]}00" for p in pairs for a in p}


def test_a_graph_without_links(spark):
    assert communities(spark.createDataFrame([("a", "a")], "x string, y string")).count() == 0


def test_modularity_is_near_that_of_louvain(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    graph = _graph((r.artist_id, r.similar_id) for r in queries.similar_artist_edges(spark, data_dir).collect())
    rows = queries.artist_communities(spark, data_dir).collect()
    group = {r.artist_id: r.community_id for r in rows}
    assert len(group) == len(rows) and graph.keys() <= group.keys()
    least, sizes = {}, Counter(group.values())
    for artist, community in group.items():
        least[community] = min(artist, least.get(community, artist))
    assert all(least[c] == c for c in least) and all(r.community_size == sizes[r.community_id] for r in rows)
    assert all(sizes[group[a]] == 1 for a in group if a not in graph)
    component = {r.artist_id: r.component_id for r in queries.similar_artist_components(spark, data_dir).collect()}
    assert all(component[a] == component[c] for a, c in group.items())
    got, plain = _modularity(graph, group), _modularity(graph, _louvain(graph))
    print(f"modularity {got:.4f}, by Louvain {plain:.4f}")
    assert got >= 0.9 * plain
