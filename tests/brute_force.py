"""Brute-force reference implementations of algorithms that are hard to express in SQL."""

from collections import Counter, defaultdict
from itertools import permutations


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def nearest_matches(queries: dict[str, str], references: dict[str, str]) -> list[tuple]:
    """Return (query name, nearest reference name, distance) for matches within edit distance 2."""
    matches = []
    for name, text in queries.items():
        candidates = [
            (edit_distance(text, reference_text), reference_name)
            for reference_name, reference_text in references.items()
            if abs(len(text) - len(reference_text)) <= 2
        ]
        if candidates and min(candidates)[0] <= 2:
            matches.append((name, *reversed(min(candidates))))
    return matches


def compute_centrality(casts: list[list | None], iterations: int) -> list[tuple]:
    """Return (name, degree, PageRank) for each actor with at least one co-star."""
    adjacency = defaultdict(Counter)
    for cast in casts:
        for actor, costar in permutations(set(cast or []) - {None}, 2):
            adjacency[actor][costar] += 1
    out_weights = {actor: neighbors.total() for actor, neighbors in adjacency.items()}
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        scores = {
            actor: 0.15
            + 0.85 * sum(scores[n] * w / out_weights[n] for n, w in neighbors.items())
            for actor, neighbors in adjacency.items()
        }
    return [(actor, len(adjacency[actor]), score) for actor, score in scores.items()]


def find_connected_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
