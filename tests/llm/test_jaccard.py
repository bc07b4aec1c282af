"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_id,
    generate_text,
    generate_duplicate_corpus,
    table,
)
from thermofleet.llm import arrays, components, jaccard, signature_tree
from thermofleet.llm.jaccard import drop_near_duplicates, similar_groups


def brute_force(rows: list[tuple], shingle_size: int, threshold_percent: int) -> dict:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    groups, link_counts = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        if shingles_a and 100 * len(shingles_a & shingles_b) >= threshold_percent * len(
            shingles_a | shingles_b
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return {
        doc_id: (len(shingles[doc_id]), min(groups[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    }


def generate_near_duplicates(n_docs: int, n_words: int, most_edits: int) -> list[tuple]:
    """Generate near-duplicates of one text by replacing, deleting or inserting words."""
    rng, rows = random.Random(n_docs), []
    for doc_id in range(n_docs):
        words = [f"w{n}" for n in range(n_words)]
        for index in rng.sample(range(n_words), rng.randint(1, most_edits)):
            words[index] = rng.choice(
                ["x", "y", "", f"{words[index]} z", f"own{doc_id}"]
            )
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize(
    ("size", "percent", "tile_sets"), [(5, 80, 256), (5, 80, 4), (2, 45, 7)]
)
def test_groups_and_link_counts_match_brute_force_across_tile_sizes(
    spark, size, percent, tile_sets
):
    rows = generate_duplicate_corpus(seed=tile_sets)
    result_df = similar_groups(table(spark, rows), size, percent, tile_sets)
    actual = collect_by_id(result_df, "n_shingles", "component_id", "n_links")
    assert actual == brute_force(rows, size, percent)


@pytest.mark.parametrize("tile_sets", [1, 3])
def test_skipping_connected_duplicates_preserves_groups(spark, tile_sets):
    rows = generate_duplicate_corpus(seed=tile_sets)
    result_df = similar_groups(
        table(spark, rows), tile_sets=tile_sets, count_links=False
    )
    expected = {
        doc_id: values[:2] for doc_id, values in brute_force(rows, 5, 80).items()
    }
    assert collect_by_id(result_df, "n_shingles", "component_id") == expected


@pytest.mark.parametrize(("size", "length"), [(5, 130), (1, 18)])
def test_links_inside_and_outside_cliques_are_counted_once(spark, size, length):
    rows = generate_near_duplicates(120, length, most_edits=4)
    rows += [(doc_id + 1000, text) for doc_id, text in rows[::7]]
    result_df = similar_groups(table(spark, rows), size, tile_sets=8)
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "n_links"
    ) == brute_force(rows, size, 80)


def test_close_duplicates_are_counted_without_pairwise_comparison(spark, monkeypatch):
    join_spy = Mock(wraps=jaccard._join_tiles)
    monkeypatch.setattr(jaccard, "_join_tiles", join_spy)
    result_df = similar_groups(
        table(spark, generate_near_duplicates(400, 200, most_edits=1)), tile_sets=8
    )
    assert set(collect_by_id(result_df, "component_id", "n_links").values()) == {
        (0, 399)
    }
    members_df = join_spy.call_args.args[1]
    assert not members_df.where("open_tiles > 0 AND last_tile > 0").count()


def test_templated_pages_collapsed_to_one_node_respect_threshold(spark):
    # Each page has 40 shared shingles and 3, 6 or 9 unique ones. Pages with 3 link to each other,
    # pages with 6 link only to their bare template, and pages with 9 have no links.
    templates = {
        n_unique: " ".join(f"t{n_unique}w{n}" for n in range(44))
        for n_unique in (3, 6, 9)
    }
    texts = [templates[6]] + [
        " ".join([template, *(f"p{page}o{n_unique}n{n}" for n in range(n_unique))])
        for n_unique, template in templates.items()
        for page in range(30)
    ]
    rows = list(enumerate(reversed(texts)))
    actual = collect_by_id(
        similar_groups(table(spark, rows)), "n_shingles", "component_id", "n_links"
    )
    assert actual == brute_force(rows, 5, 80)
    assert {n_links for _, _, n_links in actual.values()} == {0, 1, 29, 30}


def test_transitive_links_at_threshold_form_one_group(spark):
    # Each document has 9 shingles. Adjacent pairs have similarity 8/10, except the last at 7/11.
    words = [f"w{n}" for n in range(60)]
    starts = [*range(30), 31]
    ids = random.Random(1).sample(range(1, 100), len(starts))
    rows = [
        (doc_id, " ".join(words[start : start + 13]))
        for doc_id, start in zip(ids, starts)
    ]
    actual = collect_by_id(similar_groups(table(spark, rows)), "component_id")
    assert actual == {**dict.fromkeys(ids[:-1], (min(ids[:-1]),)), ids[-1]: (ids[-1],)}


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(random.Random(seed), 60) for seed in range(3))
    rows = [
        (5, first),
        (3, first.upper().replace("É", "é")),
        (None, first),
        (None, third),
    ]
    rows += [(4, second), (4, second), (8, None), (9, None)]
    documents_df = table(spark, rows).withColumn("is_first", F.lit("mine"))
    actual = collect_by_id(drop_near_duplicates(documents_df), "is_first")
    assert actual == dict.fromkeys([3, 4, 8, 9, None], ("mine",))


def test_traversal_prunes_unrelated_sets_at_internal_nodes(monkeypatch):
    # 128 pairs of identical sets, with no tokens shared between pairs.
    tokens = (np.arange(256)[:, None] // 2 * 10 + np.arange(10)).ravel()
    bitmap = signature_tree.bitmaps(256, arrays.segment_ids(np.full(256, 10)), tokens)
    tree = signature_tree.build(bitmap, np.full(256, 10), height=4)
    common_bits_spy = Mock(wraps=signature_tree.common_bits)
    monkeypatch.setattr(signature_tree, "common_bits", common_bits_spy)
    pairs = zip(*signature_tree.join(tree, tree, 80))
    assert sorted(pairs) == [(n, n + 1) for n in range(0, 256, 2)]
    assert sum(len(call.args[-1]) for call in common_bits_spy.call_args_list) < 1000


def test_connected_components_match_local_roots_on_random_graph(spark):
    rng = random.Random(5)
    edges = [sorted(rng.sample(range(300), 2), reverse=True) for _ in range(220)]
    roots = components.local_roots(300, *np.array(edges).T)
    assert all(roots[a] == roots[b] for a, b in edges) and 80 <= len(set(roots)) < 120
    actual = components.connected_components(
        table(spark, edges, "node bigint, root bigint")
    ).collect()
    assert sorted(actual) == [
        (node, root) for node, root in enumerate(roots) if root < node
    ]
