import random
from itertools import combinations

import numpy as np
import pytest

from cartwheel.llm import duckdb_sql, queries
from cartwheel.llm.components import connected_components
from cartwheel.llm.group_pairs import meeting_pairs, spanning_pairs, unrelated_pairs
from cartwheel.llm.jaccard_join import JaccardJoin
from cartwheel.llm.shingle_sets import build_shingle_sets
from cartwheel.llm.token_groups import TokenGroup
from cartwheel.operators import joins
from cartwheel.sources.tables import create_small_dataframe
from tests.llm.support import (
    make_corpus,
    mutate_text,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, rows, values


def shingle_set(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    )


def make_near_duplicate_documents() -> list[tuple]:
    """Build borderline near-duplicates, a chain, texts dominated by one passage, and short low-vocabulary texts."""
    rng = random.Random(1)
    base = generate_text(1, 90)
    passage = generate_text(2, 60)
    chain_words = generate_text(3, 400).split()
    texts = [mutate_text(base, seed, seed % 4) for seed in range(40)]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 120, 4)]
    texts += [f"{passage} {generate_text(10 + extra, extra)}" for extra in range(15)]
    texts += [" ".join(rng.choices("aAbc", k=rng.randint(1, 14))) for _ in range(90)]
    texts += [generate_text(seed, 40) for seed in range(100, 110)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, base),
        (9100, mutate_text(generate_text(9006, 30_000), 1, 100)),
    ]


def compare_all_pairs(
    documents: list[tuple], size: int, percent: int
) -> tuple[list, set, list]:
    sets = [shingle_set(text, size) for _, text in documents]
    ids = [doc_id for doc_id, _ in documents]

    def min_doc_id(indexes):
        return min(
            (ids[index] for index in indexes if ids[index] is not None), default=None
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b])
        >= percent * (len(sets[a]) + len(sets[b]) - len(sets[a] & sets[b]))
    ]
    components = [{index} for index in range(len(sets))]
    for a, b in edges:
        merged = components[a] | components[b]
        for index in merged:
            components[index] = merged
    canonical_ids = [
        min_doc_id(b for b in components[a] if sets[a] == sets[b])
        for a in range(len(sets))
    ]
    component_rows = [
        (
            ids[a],
            len(sets[a]),
            min_doc_id(components[a]),
            canonical_ids[a],
            sum(a in edge for edge in edges),
        )
        for a in range(len(sets))
    ]
    pairs = {
        (
            *sorted([canonical_ids[a], canonical_ids[b]]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in edges
        if sets[a] != sets[b]
    }
    retained = {
        min(members, key=lambda index: (ids[index] is None, ids[index] or 0, index))
        for members in components
    }
    return component_rows, pairs, [documents[index] for index in retained]


@pytest.mark.parametrize(
    ("size", "percent", "crowded"), [(3, 90, True), (5, 80, False)]
)
def test_join_matches_brute_force(spark, monkeypatch, size, percent, crowded):
    limits = (
        {"cell_bytes": 30_000, "group_tokens": 300, "group_members": 3}
        if crowded
        else {}
    )
    if crowded:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    component_rows, pairs, retained = compare_all_pairs(
        make_near_duplicate_documents(), size, percent
    )
    join = JaccardJoin(
        make_corpus(spark, make_near_duplicate_documents(), clashing=True),
        size,
        percent,
        **limits,
    )
    assert sorted(values(join.components()), key=repr) == sorted(
        component_rows, key=repr
    )
    assert values(join.pairs()) == sorted(pairs) and len(pairs) > 50
    assert values(join.deduplicated()) == values(
        make_corpus(spark, retained, clashing=True)
    )


def test_large_cluster_preserves_external_edges_of_individual_members(spark):
    """Only one cluster member links to a chain. Texts below the threshold share its rare tokens but are retained."""
    base = generate_text(1, 120)
    texts = [f"{base} number{number}" for number in range(150)]
    texts += [
        f"{base} {' '.join(generate_text(2, 100).split()[:extra])}"
        for extra in (25, 55, 95)
    ]
    texts += [f"{base} {generate_text(seed, 40)}" for seed in range(10, 20)] * 2
    documents = list(enumerate(reversed(texts)))
    *_, expected = compare_all_pairs(documents, 5, 80)
    deduplicated = JaccardJoin(
        make_corpus(spark, documents), group_members=8
    ).deduplicated()
    assert sorted(values(deduplicated)) == sorted(expected) and len(expected) == 11


def test_duplicate_rows_emit_shingles_only_when_a_near_duplicate_exists(spark):
    documents = [(1, generate_text(1, 100)), (2, generate_text(2, 100))] * 3 + [
        (3, mutate_text(generate_text(2, 100), 1, 1))
    ]
    sets = build_shingle_sets(make_corpus(spark, documents), 5, 80, 2**20)
    assert values(sets.filter("shared is not null"), "document.doc_id") == [2, 3]


def test_large_cluster_avoids_pairing_all_groups(spark):
    cluster_groups = [(1, part, 7, [5], [5]) for part in range(40)]
    unrelated_group = (2, 0, None, [5], [5])
    schema = "anchor bigint, part bigint, family bigint, probing array<bigint>, indexed array<bigint>"
    groups = create_small_dataframe(spark, [*cluster_groups, unrelated_group], schema)
    assert [
        pair_fn(groups).count()
        for pair_fn in (meeting_pairs, spanning_pairs, unrelated_pairs)
    ] == [820, 40, 40]


def test_similarity_threshold_is_inclusive():
    group = TokenGroup.of([9, 10, 11], [np.arange(9), np.arange(10), np.arange(9)])
    query, member, jaccard = group.links_to(group, 90)
    assert [edge for edge in zip(query, member, jaccard) if edge[0] < edge[1]] == [
        (0, 1, 0.9)
    ]


def test_prunes_group_when_union_overlap_is_below_threshold():
    query_group = TokenGroup.of([10], [np.arange(10)])
    pruned_group = TokenGroup(np.array([10, 10]), np.arange(2, 20), holders=None)
    assert [len(array) for array in query_group.links_to(pruned_group, 90)] == [0, 0, 0]


def test_connected_components_of_long_chain_and_star(spark):
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(1000, leaf) for leaf in range(1001, 1050)]
        + [(5000, 5000)]
    )
    labels = dict(
        values(
            connected_components(
                create_small_dataframe(spark, edges, "left bigint, right bigint")
            )
        )
    )
    assert set(labels) == {*range(61), *range(1000, 1050)}
    assert (
        len({(node < 1000, label) for node, label in labels.items()})
        == len(set(labels.values()))
        == 2
    )


def test_empty_corpus_returns_no_rows_and_zero_threshold_is_rejected(spark):
    assert rows(JaccardJoin(make_corpus(spark, [])).components()) == []
    with pytest.raises(ValueError, match="percent"):
        JaccardJoin(make_corpus(spark, []), percent=0)


def test_near_duplicate_components_match_sql(spark, given_data):
    result = queries.near_duplicate_components(spark, given_data)
    assert_matches_sql(result, duckdb_sql.NEAR_DUPLICATE_COMPONENTS, given_data)
