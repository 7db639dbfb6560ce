import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import near_duplicates
from reelmart.llm.alignment import are_similar, count_banded_matches
from reelmart.llm.classes import EDGES_SCHEMA, find_connected_components
from reelmart.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from reelmart.llm.order_minhash import OrderMinHash
from reelmart.llm.text import hash_words
from tests.llm.corpus import documents, replace_random_words, prose
from tests.support import as_dict, collect_rows

SEQUENCES = st.lists(st.integers(0, 3), max_size=30)


def lcs_length(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(row[j], prev_row[j + 1]))
    return row[-1]


def label_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def cluster_by_brute_force(texts: list[str]) -> dict[int, int]:
    shingles = [list(zip(*(text.split()[i:] for i in range(5)))) for text in texts]
    shingle_sets = [*map(set, shingles)]

    def is_similar_pair(i: int, j: int) -> bool:
        total = len(shingles[i]) + len(shingles[j])
        if 9 * len(shingle_sets[i] & shingle_sets[j]) < 4 * total:
            return False
        return 9 * lcs_length(shingles[i], shingles[j]) >= 4 * total

    ids = range(len(texts))
    return label_components(
        ids, [pair for pair in combinations(ids, 2) if is_similar_pair(*pair)]
    )


@settings(max_examples=400, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 30), st.integers(1, 8))
def test_banded_alignment_is_exact_when_lcs_meets_threshold(
    a, b, min_matches, strip_size
):
    exact = lcs_length(a, b)
    arrays = (np.array(a), np.array(b))
    actual = count_banded_matches(*arrays, min_matches, strip_size)
    assert actual == exact if exact >= min_matches else actual <= exact
    assert are_similar(*arrays, 0.5) == (3 * exact >= len(a) + len(b))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aAbé1 .\n語", max_size=12), min_size=1, max_size=4))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [re.findall("語|[abé1]+", text.lower()) for text in texts]
    hashes, offsets = hash_words(texts)
    assert np.diff(offsets).tolist() == [*map(len, expected)]
    all_words = sum(expected, [])
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_order_minhash_is_sensitive_to_order_and_repetition():
    def collision_rate(a: str, b: str) -> float:
        _, keys = OrderMinHash(shingle_words=1, bands=400).sketch(
            hash_words([a, "", "x", b])
        )
        return np.mean(keys[0] == keys[-1])

    text = prose(1, 300)
    assert collision_rate(text, text.upper()) == 1
    assert collision_rate(text, replace_random_words(text, 2, 15)) == pytest.approx(
        (285 / 315) ** 4, abs=0.08
    )
    assert collision_rate(text, " ".join(reversed(text.split()))) < 0.02
    assert collision_rate(text, " ".join([text] * 3)) < 0.05


def test_clusters_match_brute_force_without_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(0)
    shared_prefix = prose(1, 75)
    original = prose(2, 80)
    texts = [
        f"{shared_prefix} {prose(100 + n, rng.choice([8, 14, 14, 30]))}"
        for n in range(150)
    ]
    texts += [
        replace_random_words(original, 300 + n, rng.choice([1, 2, 2, 3]))
        for n in range(150)
    ]
    texts += [prose(3)] * 200 + [prose(500 + n) for n in range(20)]
    texts += [" ".join(original.split()[:length]) for length in (30, 50, 66, 74)]
    for step in range(12):
        texts.append(replace_random_words(texts[-1], 600 + step, 1))
    rng.shuffle(texts)

    pair_counts = []
    original_links = near_duplicates._links

    def links_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    actual = as_dict(
        cluster_near_duplicates(documents(spark, texts)), "doc_id", "class_id"
    )
    assert actual == cluster_by_brute_force(texts)
    assert sum(pair_counts) < 150 * 149 / 5


def test_dedup_handles_edge_cases_and_preserves_columns(spark):
    long_text = prose(1, 60_000)
    halves = (prose(2), prose(3))
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "..."),
        (5, "Two words"),
        (6, "two, WORDS!"),
    ]
    rows += [(7, long_text), (8, replace_random_words(long_text, 9, 500))]
    rows += [(9, " ".join(halves)), (10, " ".join(halves[::-1]))]
    rows += [(11, prose(4))] * 2 + [(12, prose(5)), (12, prose(6)), (13, prose(6))]
    rows += [(None, prose(4))] * 2
    docs = documents(spark, rows, clashing=True)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [1, 3, 4, 5, 7, 9, 10, 11, 12, None, None]
    assert collect_rows(deduplicated, "doc_id", "class_id") == [
        (doc_id, "own") for doc_id in expected
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_duplicate_id_keeps_min_text_with_or_without_broadcast_join(
    ahead, broadcast_limit
):
    min_text, max_text = sorted([prose(1), prose(2)])
    rows = [
        (1, max_text),
        (1, min_text),
        (1, min_text),
        (2, prose(3)),
        (3, prose(3)),
        (3, prose(4)),
    ]

    def run_dedup(spark, broadcast_limit: str) -> list:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
        return collect_rows(drop_near_duplicates(documents(spark, rows)))

    assert ahead(run_dedup) == [(1, min_text), (2, prose(3))]


def test_tie_break_on_equal_id_and_text_is_order_independent(spark):
    rows = [(1, prose(1), {"crawl": crawl}) for crawl in ("spring", "autumn")]
    schema = "doc_id long, text string, tags map<string, string>"
    dfs = (
        spark.createDataFrame(input_rows, schema).coalesce(1)
        for input_rows in (rows, rows[::-1])
    )
    forward_result, reversed_result = (
        drop_near_duplicates(docs).collect() for docs in dfs
    )
    assert forward_result == reversed_result and len(forward_result) == 1


def test_connected_components_are_merged_across_tasks(spark):
    rng = random.Random(0)
    edges = [(n + 1, n) for n in range(20)] + [
        (rng.randrange(30, 90), n) for n in range(30, 70)
    ]
    components = find_connected_components(
        spark.createDataFrame(edges, EDGES_SCHEMA), per_task=15
    )
    labels = label_components(range(90), edges)
    assert as_dict(components, "doc_id", "class_id") == {
        n: c for n, c in labels.items() if n != c
    }


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        cluster_near_duplicates(documents(spark, []), threshold=0)
