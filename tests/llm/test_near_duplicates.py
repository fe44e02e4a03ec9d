"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from gemtally.llm import near_duplicates, queries
from gemtally.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from gemtally.llm.stars import star_components
from gemtally.llm.tables import DOCUMENTS
from gemtally.storage import Workspace
from tests.building import make_df
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    stored,
    generate_text,
    with_conflicting_columns,
)


def shingle_set(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(docs, shingle_size):
    shingles = {doc_id: shingle_set(text, shingle_size) for doc_id, text in docs}

    def is_similar(left, right):
        if not left or 5 * min(len(left), len(right)) < 4 * max(len(left), len(right)):
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= 80 * (
            len(left) + len(right) - intersection_size
        )

    roots = find_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in docs
    )


def test_query_matches_brute_force(spark, medium_dir):
    docs = [(row["doc_id"], row["text"]) for row in stored(DOCUMENTS, medium_dir)]
    assert collect_sorted_tuples(
        queries.near_duplicates(spark, medium_dir)
    ) == brute_force_clusters(docs, 2)


def test_finds_non_hub_edges_when_hot_keys_are_split(spark, as_if_huge):
    rng = random.Random(1)
    chain = generate_words("chain", 500)
    passage = generate_words("passage", 60)
    texts = [" ".join(chain[start : start + 100]) for start in range(0, 400, 9)]
    for i in range(60):
        # The shared passage puts these documents in the same buckets, but few are similar to the bucket's hub.
        suffix = generate_words(i, rng.randint(0, 30))
        texts += [
            " ".join(passage + suffix),
            " ".join(passage + suffix + generate_words((i, 2), rng.randint(5, 25))),
        ]
    texts += [
        " ".join(
            word if rng.random() > 0.04 else f"typo{rng.random()}" for word in chain
        )
        for _ in range(40)
    ]
    rng.shuffle(texts)
    clusters_df = near_duplicate_groups(
        documents(spark, texts), Similarity(shingle_words=2)
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_clusters(
        list(enumerate(texts)), 2
    )


def test_single_bucket_matches_brute_force(spark, monkeypatch):
    def assign_single_bucket(unique_docs_df, config):
        return unique_docs_df.selectExpr(
            "0 AS bucket", "id", "99 AS members", "0 AS collisions"
        )

    monkeypatch.setattr(near_duplicates, "_shared_buckets", assign_single_bucket)
    rng = random.Random(2)
    texts = [
        " ".join(word for word in generate_words(i % 5, 40) if rng.random() > 0.13)
        for i in range(120)
    ]
    clusters_df = near_duplicate_groups(
        documents(spark, texts), Similarity(shingle_words=1)
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_clusters(
        list(enumerate(texts)), 1
    )


def test_handles_edge_cases_and_threshold_boundary(spark):
    words = generate_words("edge", 104)
    boundary_texts = [" ".join(words), " ".join(words[:84]), " ".join(words[-83:])]
    rows = list(
        enumerate(
            [
                *boundary_texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                LONG_TEXT,
                LONG_TEXT + " more",
            ]
        )
    )
    rows += rows[:2]
    ids, texts = zip(*rows, (None, boundary_texts[0]))
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "id", "size", "kept", "component_id", "_salt"
    )
    expected = brute_force_clusters(rows, 5)
    assert [row[2] for row in expected[:5]] == [0, 0, 0, 0, 2]
    assert collect_sorted_tuples(near_duplicate_groups(docs_df)) == [
        (None, 100, None, True),
        *expected,
    ]


def test_id_with_multiple_texts_merges_their_clusters(spark):
    a, b, c, d, e = (generate_text(seed, 100) for seed in "abcde")
    rows = [
        (1, a),
        (1, b),
        (2, f"{a} x"),
        (3, f"{b} x"),
        (4, c),
        (5, d),
        (6, c),
        (6, d),
        (7, e),
        (7, None),
    ]
    ids, texts = zip(*rows)
    actual = collect_sorted_tuples(
        near_duplicate_groups(documents(spark, texts, ids)), "doc_id", "component_id"
    )
    assert actual == list(zip(ids, [1, 1, 1, 1, 4, 4, 4, 4, 7, 7]))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts = [
        generate_text(1, 50),
        generate_text(1, 50),
        generate_text(1, 51),
        None,
        None,
        generate_text(1, 50),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [3, 3, 4, 5, 6, None]), "kept"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (3,),
        (5,),
        (6,),
    ]


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_star_components_labels_chains_cycles_and_hubs(spark):
    nodes = random.Random(3).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:100], nodes[1:100]),
        *zip(nodes[100:130], [*nodes[101:130], nodes[100]]),
    ]
    edges += [(nodes[130], node) for node in nodes[130:]] * 2
    expected = sorted(
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    )
    with Workspace(spark, "test") as workspace:
        assert (
            collect_sorted_tuples(
                star_components(make_df(spark, "a bigint, b bigint", edges), workspace)
            )
            == expected
        )


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="100 percent"):
        Similarity(percent=101)
