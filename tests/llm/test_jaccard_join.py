"""Tests for the Chosen Path similarity join, using all-pairs comparison as the reference."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tablekit.llm import jaccard_join
from tablekit.llm.chosen_path import collision_probability
from tablekit.llm.jaccard_join import (
    JoinSettings,
    deduplicate_by_class,
    similarity_classes,
)
from tests.llm.support import (
    make_corpus,
    empty_corpus,
    edge_case_corpus,
    edge_case_rows,
    random_words,
    text,
)
from tests.support import to_multiset, reference_components, listed


def reference_clusters(texts):
    tokenized = (doc.lower().split() for doc in texts)
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in tokenized
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8
    ]
    degrees = Counter(node for edge in edges for node in edge)
    cluster_by_node = {
        node: cluster for cluster in reference_components(edges) for node in cluster
    }
    clusters = (cluster_by_node.get(node, {node}) for node in range(len(shingles)))
    return [
        (node, min(cluster), degrees[node], len(cluster))
        for node, cluster in enumerate(clusters)
    ]


def apply_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return text(words)


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(), JoinSettings(bucket_limit=8, block_shingles=20_000)],
    ids=["one block", "split buckets and blocks"],
)
def test_clusters_and_link_counts_match_all_pairs_reference(
    spark, no_broadcast, settings
):
    base = random_words("base", 120)
    chain = random_words("chain", 400)
    boilerplate = random_words("boilerplate", 40)
    texts = [
        *(apply_edits(base, seed, seed % 3) for seed in range(240)),
        *(text(chain[start : start + 100]) for start in range(0, 300, 8)),
        *(text(boilerplate, random_words(seed, 20)) for seed in range(100)),
        text(base).upper(),
        "two words",
        "Two\nwords ",
        "words two",
    ]
    assert to_multiset(
        similarity_classes(make_corpus(spark, texts), settings)
    ) == to_multiset(reference_clusters(texts))


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    base = random_words("template", 200)
    near_duplicates = [
        apply_edits([*base, f"stamp{seed}"], seed, 1) for seed in range(400)
    ]
    texts = [
        *near_duplicates,
        *near_duplicates[:30],
        *(apply_edits(base, seed, 3 + seed % 3) for seed in range(20)),
    ]
    tile_rows = []
    original_compare_tiles = jaccard_join._compare_tiles

    def compare_tiles_spy(tiles, *args):
        tile_rows.extend(listed(tiles.select("block", "others")))
        return original_compare_tiles(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_compare_tiles", compare_tiles_spy)
    assert to_multiset(similarity_classes(make_corpus(spark, texts))) == to_multiset(
        reference_clusters(texts)
    )
    block_sizes = Counter(block for block, _ in tile_rows)
    compared_pairs = (
        sum(
            block_sizes[block]
            for _, other_blocks in tile_rows
            for block in other_blocks
        )
        / 2
    )
    assert 0 < compared_pairs <= 20 * len(texts)


def test_meets_recall_at_threshold_and_links_no_pairs_below_it(spark):
    pairs = [(random_words(seed, 104), 84 - seed % 2) for seed in range(1000)]
    texts = [
        text(words[:size])
        for words, prefix_length in pairs
        for size in (104, prefix_length)
    ]
    linked_df = similarity_classes(
        make_corpus(spark, texts), JoinSettings(recall=0.99)
    ).filter("n_links > 0")
    linked_counts = Counter(
        doc_id // 2 % 2 for (doc_id,) in listed(linked_df.select("doc_id"))
    )
    assert linked_counts[0] >= 990 and linked_counts[1] == 0


def test_collision_probability_matches_branching_process():
    assert collision_probability(1.0, 30) == 1
    assert collision_probability(0.8, 1) == pytest.approx(
        0.75 * 0.8 + 0.25 * (1 - 0.2**2)
    )
    assert collision_probability(0.8, 30) > 1 / 31


def test_handles_edge_cases_and_empty_input(spark):
    expected = [
        (doc_id, doc_id, doc_id == 7, 1 + (doc_id == 7))
        for doc_id, _ in edge_case_rows()
    ]
    assert to_multiset(similarity_classes(edge_case_corpus(spark))) == to_multiset(
        expected
    )
    assert to_multiset(deduplicate_by_class(edge_case_corpus(spark))) == to_multiset(
        edge_case_corpus(spark).distinct()
    )
    assert listed(similarity_classes(empty_corpus(spark))) == []


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0}, {"recall": 1}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        JoinSettings(**wrong)
