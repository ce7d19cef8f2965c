"""Test components, set similarity, centrality and communities against sequential references."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, greatest, lit

from tests.support import (
    Interrupted,
    assert_same_rows,
    create_basket_df,
    connect_duckdb,
    create_df,
    rows,
)
from tracktally.operators import communities, set_similarity, tiles
from tracktally.operators.centrality import co_purchase_rank
from tracktally.operators.communities import basket_communities
from tracktally.operators.components import label_components
from tracktally.operators.network import Network
from tracktally.operators.set_similarity import spanning_edges, similar_pairs
from tracktally.plans.shared_sql import ARTIST_BASKETS, ARTIST_LINKS
from tracktally.reports.network import artist_communities, artist_influence_rank


def connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_labels_components_of_long_chain_star_and_isolated_nodes(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-50, 150), 200)
    star = [(400, leaf) for leaf in range(200, 300)]
    edges = [*pairwise(chain), *star, (500, 500), (7, 8), (8, 7)]
    nodes = sorted({600, *(node for edge in edges for node in edge)})
    actual = label_components(
        create_df(spark, "node bigint", [(node,) for node in nodes]),
        create_df(spark, "a bigint, b bigint", edges),
    )
    expected = [
        (node, min(component), len(component))
        for node, component in connected_components(nodes, edges).items()
    ]
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def edited_sets() -> dict[int, set[int]]:
    """Generate sets that are mostly exact or near duplicates, with one item in nearly all."""
    rng = random.Random(8)
    sets = [{900}, {900}, {900, 901}]
    while len(sets) < 160:
        if rng.random() < 0.2:
            sets.append({0, *rng.sample(range(80), rng.randint(1, 25))})
        else:
            subset = {item for item in rng.choice(sets) if rng.random() < 0.93}
            sets.append(subset | set(rng.sample(range(80), rng.randint(0, 2))) or {0})
    return dict(zip(rng.sample(range(1000), len(sets)), sets))


def find_similar_pairs(sets, threshold):
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [row for row in overlaps if Fraction(*row[2:]) >= threshold]


def members_of(spark, sets):
    data = [(owner, item) for owner, items in sets.items() for item in items]
    return create_df(spark, "owner bigint, item bigint", data)


@pytest.mark.parametrize("threshold", [Fraction("0.5"), Fraction("0.8")], ids=str)
@pytest.mark.parametrize("crowd", [15, 1000])
def test_similar_pairs_matches_brute_force(spark, edited_sets, threshold, crowd):
    actual = similar_pairs(members_of(spark, edited_sets), threshold, crowd)
    assert_same_rows(actual, find_similar_pairs(edited_sets, threshold))


@pytest.mark.parametrize("crowd", [3, 1000])
def test_spanning_edges_preserve_connected_components(spark, edited_sets, crowd):
    threshold = Fraction("0.8")
    edges = rows(spanning_edges(members_of(spark, edited_sets), threshold, crowd))
    all_edges = [row[:2] for row in find_similar_pairs(edited_sets, threshold)]
    assert connected_components(edited_sets, edges) == connected_components(
        edited_sets, all_edges
    )


def test_spanning_edge_count_is_linear_in_cluster_size(spark):
    sets = {owner: {*range(30), 1000 + owner} for owner in range(2000)}
    edges = rows(spanning_edges(members_of(spark, sets), Fraction("0.8")))
    assert len(edges) <= 5 * len(sets)
    assert len(connected_components(sets, edges)[0]) == len(sets)


def test_spanning_edges_preserve_components_without_a_central_set(spark):
    rng = random.Random(11)
    sets = {
        owner: set(rng.sample(range(20), rng.randint(15, 18))) for owner in range(400)
    }
    for items in sets.values():
        items.update(rng.sample(range(20, 5000), rng.randint(0, 2)))
    threshold = Fraction("0.8")
    edges = rows(spanning_edges(members_of(spark, sets), threshold))
    all_edges = [row[:2] for row in find_similar_pairs(sets, threshold)]
    assert connected_components(sets, edges) == connected_components(sets, all_edges)


def test_small_sets_sharing_a_hot_item_avoid_all_pairs_comparison(spark, as_if_large):
    # All 100,000 sets share one item, so a naive self-join would produce five billion pairs.
    items = explode(array(lit(-1), "id")).alias("item")
    members = spark.range(100_000).select(col("id").alias("owner"), items)
    assert spanning_edges(members, Fraction("0.8")).where("owner != owner2").isEmpty()


def test_sets_just_below_threshold_avoid_all_pairs_comparison(spark, as_if_large):
    # All 100,000 sets share three of their five items, one short of the similarity threshold.
    extra_items = [col("id") * 2, greatest(col("id"), lit(1)) * 2 + 1]
    items = explode(array(lit(-1), lit(-2), lit(-3), *extra_items)).alias("item")
    members = spark.range(100_000).select(col("id").alias("owner"), items)
    assert rows(similar_pairs(members, Fraction("0.5"))) == [(0, 1, 4, 6)]


def make_overlapping_sets(
    num_sets: int, num_items: int, sizes=(10,)
) -> dict[int, set[int]]:
    rng = random.Random(12)
    return {
        owner: set(rng.sample(range(num_items), rng.choice(sizes)))
        for owner in range(num_sets)
    }


@pytest.mark.parametrize("threshold", [Fraction("0.5"), Fraction("0.8")], ids=str)
def test_longer_join_keys_find_all_similar_pairs(spark, monkeypatch, threshold):
    monkeypatch.setattr(set_similarity, "_MEETINGS_PER_KEY", 0)
    sets = make_overlapping_sets(1500, 22, sizes=range(1, 9))
    assert_same_rows(
        similar_pairs(members_of(spark, sets), threshold),
        find_similar_pairs(sets, threshold),
    )


def test_candidate_join_size_grows_near_linearly_with_frequent_items(
    spark, monkeypatch
):
    join_row_counts = []

    def count_and_abort(joined, threshold):
        join_row_counts.append(joined.count())
        raise Interrupted

    monkeypatch.setattr(set_similarity, "_candidates", count_and_abort)
    for num_sets in (10_000, 40_000):
        with pytest.raises(Interrupted):
            similar_pairs(
                members_of(spark, make_overlapping_sets(num_sets, 200)), Fraction("0.8")
            )
    assert join_row_counts[1] <= 6 * join_row_counts[0]


@pytest.fixture
def mixed_network(spark):
    """Return baskets of varying sizes over 30 items, and their item co-occurrence matrix."""
    rng = random.Random(9)
    baskets = [rng.sample(range(30), size) for size in [1, 2, 2, 3, 3, 4, 9, 20, 30]]
    weights = np.zeros((30, 30))
    for a, b in (pair for items in baskets for pair in permutations(items, 2)):
        weights[a, b] += 1
    return create_basket_df(spark, baskets), weights


def test_merging_nodes_preserves_edge_weights(spark, mixed_network):
    members, weights = mixed_network
    groups = spark.range(30).select("id", col("id") % 4)
    nodes = Network.of(members, linked_size=3).merged(groups).nodes()
    expected = [(i, weights[i::4].sum(), weights[i::4, i::4].sum()) for i in range(4)]
    assert_same_rows(nodes.select("node", "strength", "inner"), expected)


def test_pagerank_with_large_baskets_matches_explicit_edges(mixed_network):
    members, weights = mixed_network
    solution = np.linalg.solve(
        np.eye(30) - 0.85 * weights / weights.sum(0), np.full(30, 0.15)
    )
    scores = co_purchase_rank(members, linked_size=3)
    assert dict(rows(scores)) == pytest.approx(dict(enumerate(solution)), rel=1e-8)


def test_pagerank_is_unchanged_on_partitioned_graph(mixed_network, as_if_large):
    members, weights = mixed_network
    solution = np.linalg.solve(
        np.eye(30) - 0.85 * weights / weights.sum(0), np.full(30, 0.15)
    )
    scores = co_purchase_rank(members, linked_size=3)
    assert dict(rows(scores)) == pytest.approx(dict(enumerate(solution)), rel=1e-8)


@pytest.mark.parametrize("store", ["small_sample", "awkward"])
def test_artist_influence_rank_matches_exact_pagerank(spark, request, store):
    folder = request.getfixturevalue(store)
    edges = connect_duckdb(folder).execute(f"SELECT * FROM {ARTIST_LINKS}").df()
    weights = edges.pivot(
        index="artist_id", columns="artist_id2", values="pairs_count"
    ).fillna(0)
    system = np.eye(len(weights)) - 0.85 * (weights / weights.sum()).to_numpy()
    solution = np.linalg.solve(system, np.full(len(weights), 0.15))

    scores = dict(rows(artist_influence_rank(spark, folder)))
    assert scores == pytest.approx(dict(zip(weights.index, solution)), rel=1e-8)


def test_recovers_planted_communities_despite_noise_and_bulk_order(spark):
    rng = random.Random(2)
    clusters = [range(start, start + 12) for start in range(0, 60, 12)]
    baskets = [rng.sample(rng.choice(clusters), 3) for _ in range(400)]
    baskets += [rng.sample(range(60), 2) for _ in range(60)]
    baskets += [range(60), [99]]
    actual = basket_communities(create_basket_df(spark, baskets))
    expected = [(item, cluster[0], 12) for cluster in clusters for item in cluster]
    assert_same_rows(actual, [*expected, (99, 99, 1)])


@pytest.mark.parametrize("size, linked_size", [(33, 16), (320, 16), (320, 10_000)])
def test_isolated_bulk_order_forms_one_community(spark, size, linked_size):
    actual = basket_communities(
        create_basket_df(spark, [range(size)]), linked_size=linked_size
    )
    assert_same_rows(actual, [(item, 0, size) for item in range(size)])


def test_bulk_orders_with_small_overlap_form_separate_communities(spark, as_if_large):
    actual = basket_communities(create_basket_df(spark, [range(320), range(315, 500)]))
    # The five shared items have a higher modularity gain in the smaller order's community.
    expected = [
        (item, 0, 315) if item < 315 else (item, 315, 185) for item in range(500)
    ]
    assert_same_rows(actual, expected)


def test_communities_are_independent_of_basket_representation(spark):
    rng = random.Random(13)
    clusters = [range(start, start + 30) for start in range(0, 120, 30)]
    baskets = [
        {*rng.sample(rng.choice(clusters), 12), *rng.sample(range(120), 8)}
        for _ in range(200)
    ]
    members = create_basket_df(spark, [*baskets, range(100)])
    expected = [(item, cluster[0], 30) for cluster in clusters for item in cluster]
    for linked_size in (3, 16, 10_000):
        assert_same_rows(basket_communities(members, linked_size=linked_size), expected)


@pytest.fixture
def rows_per_pass(monkeypatch) -> list[int]:
    """Record the combined input and output row count of each pass over a network's tiles."""
    original_visit, counts = tiles.Tiles.visit, []

    def visit_and_count(self, input_df, *args):
        output_df = original_visit(self, input_df, *args)
        counts.append(input_df.count() + output_df.count())
        return output_df

    monkeypatch.setattr(tiles.Tiles, "visit", visit_and_count)
    return counts


def test_community_iteration_processes_far_fewer_rows_than_edges(
    spark, monkeypatch, rows_per_pass
):
    monkeypatch.setattr(tiles, "TILE_LINKS", 30_000)
    actual = basket_communities(create_basket_df(spark, [range(200), range(200, 400)]))
    assert_same_rows(actual, [(item, item // 200 * 200, 200) for item in range(400)])
    assert max(rows_per_pass) < 2 * 200 * 199 / 20


def test_value_propagation_processes_far_fewer_rows_than_edges(
    spark, monkeypatch, rows_per_pass
):
    monkeypatch.setattr(tiles, "TILE_LINKS", 10_000)
    values = (
        spark.range(200).select("id", col("id").cast("double")).toDF("node", "value")
    )
    with Network.of(
        create_basket_df(spark, [range(200)]), linked_size=200
    ).in_place() as partitioned_network:
        expected = [(node, sum(range(200)) - node) for node in range(200)]
        assert_same_rows(partitioned_network.spread(values), expected)
    assert max(rows_per_pass) < 200 * 199 / 20


def test_proposed_moves_are_exact_for_hub_spanning_multiple_tiles(spark, monkeypatch):
    rng = random.Random(14)
    clusters = [range(start, start + 10) for start in range(0, 60, 10)]
    baskets = [
        [60, *rng.sample(rng.choice(clusters), rng.choice([2, 4]))] for _ in range(90)
    ]
    pairs = [pair for items in baskets for pair in permutations(items, 2)]
    weight = Counter((a, b % 7) for a, b in pairs)
    strength = Counter(a for a, _ in pairs)
    volume = Counter(a % 7 for a, _ in pairs)
    expected = []
    for node, node_strength in strength.items():
        losses = [
            node_strength * volume[label] - weight[node, label] * len(pairs)
            for label in range(7)
        ]
        loss, best_label = min(zip(losses, range(node % 7)), default=(np.inf, None))
        improves_modularity = loss < losses[node % 7] - node_strength * node_strength
        expected.append(
            (node, weight[node, node % 7], best_label if improves_modularity else None)
        )

    monkeypatch.setattr(tiles, "TILE_LINKS", 400)
    monkeypatch.setattr(tiles, "_PARCEL_LINKS", 150)
    network = Network.of(create_basket_df(spark, baskets), linked_size=3)
    edges = network.spelled_out()
    nodes, width = communities._with_part_counts(network.nodes(), edges)
    assert nodes.where("node = 60").first()["parts"] > 1
    community_col = col("node") % 7
    volumes = lit([float(volume[label]) for label in range(7)])
    nodes = nodes.withColumns(
        {"community": community_col, "own_volume": volumes[community_col]}
    )
    with communities._partition_edges(edges, nodes, width) as edge_tiles:
        proposed_moves = communities._propose_moves(
            nodes, edge_tiles, width, len(pairs), downwards=True
        )
        assert_same_rows(proposed_moves.select("node", "at_home", "target"), expected)


@pytest.mark.parametrize("store, modularity", [("sample", 0.24), ("awkward", -1e-9)])
def test_artist_communities_cover_all_artists_and_exceed_min_modularity(
    spark, request, store, modularity
):
    folder = request.getfixturevalue(store)
    actual = rows(artist_communities(spark, folder))
    community = {artist: label for artist, label, _ in actual}
    assert {row[1:] for row in actual} == set(Counter(community.values()).items())
    db = connect_duckdb(folder)
    artists_with_sales = db.execute(
        f"SELECT DISTINCT artist_id FROM {ARTIST_BASKETS}"
    ).fetchall()
    assert sorted(row[:1] for row in actual) == sorted(artists_with_sales)

    internal_weight, volumes = 0, Counter()
    for a, b, weight, *_ in db.execute(f"SELECT * FROM {ARTIST_LINKS}").fetchall():
        internal_weight += weight * (community[a] == community[b])
        volumes[community[a]] += weight
    total = volumes.total()
    assert (
        internal_weight / total
        - sum((volume / total) ** 2 for volume in volumes.values())
        > modularity
    )


@pytest.mark.parametrize("report", [artist_influence_rank, artist_communities])
def test_network_reports_are_empty_for_empty_store(spark, empty, report):
    assert report(spark, empty).isEmpty()
