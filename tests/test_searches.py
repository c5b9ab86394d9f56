"""Test pair search and graph operators against brute-force reference implementations.

Tests also run with very low size thresholds, so small inputs exercise the large-group code paths.
"""

import math
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from playledger.matching.songs import fuzzy_title_matches
from playledger.operators import set_similarity
from playledger.operators.baskets import FrequentItemsetMiner
from playledger.operators.edit_distance import edit_distance_join
from playledger.operators.graphs import connected_components, page_rank
from playledger.operators.radius_search import search_radius
from playledger.reports.affinity import (
    artist_flow_rank,
    find_similar_artists,
    find_frequent_itemsets,
)
from playledger.session import checkpoint
from playledger.statements import load_statement
from tests.support import to_multiset, create_df, run_sql, collect_tuples


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for index, first_char in enumerate(first, start=1):
        previous_row, row = row, [index]
        for (diagonal, up), second_char in zip(pairwise(previous_row), second):
            row.append(min(diagonal + (first_char != second_char), up + 1, row[-1] + 1))
    return row[-1]


def reference_page_rank(nodes, weights, iterations):
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores


def haversine_km(first, second):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, first), map(math.radians, second)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.fixture(scope="module")
def baskets():
    """Return many small baskets, a few large ones, and four containing all or most items."""
    rng = Random(5)
    items = [f"i{n:02}" for n in range(30)]
    sizes = [*rng.choices(range(1, 6), k=70), 9, 10, 12, 12]
    sets = [set(rng.sample(items[:16], size)) for size in sizes]
    return [*sets, set(items), set(items), set(items[1:]), set(items[:-5])]


def create_set_members_df(spark, sets, schema="basket string, item string"):
    rows = [
        (f"s{index:03}", item) for index, items in enumerate(sets) for item in items
    ]
    return create_df(spark, schema, rows + rows[:20])


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [f"c{n:03}" for n in Random(1).sample(range(300), 300)]
    rows = [
        (node, f"link{index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(f"s{n:03}", "hub") for n in range(500)] + [
        ("x", None),
        ("y", None),
        ("y", None),
    ]
    roots = {"c": "c000", "s": "s000", "x": "x", "y": "y"}
    actual = connected_components(create_df(spark, "node string, link string", rows))
    assert to_multiset(actual) == to_multiset(
        {(node, roots[node[0]]) for node, _ in rows}
    )


def test_page_rank_with_sharded_hub_and_dangling_nodes(spark):
    weights = {("hub", f"n{n}"): n + 1 for n in range(9)} | {
        ("n0", "hub"): 1,
        ("n1", "n2"): 3,
    }
    rows = [(*edge, weight) for edge, weight in weights.items()] + [
        ("alone", "alone", 0)
    ]
    edges_df = create_df(spark, "source string, target string, weight bigint", rows)
    nodes = {node for row in rows for node in row[:2]}
    actual = dict(
        collect_tuples(
            page_rank(edges_df, iterations=4, damping=0.85, links_per_shard=2)
        )
    )
    assert actual == pytest.approx(reference_page_rank(nodes, weights, 4), rel=1e-9)


def test_artist_flow_rank_matches_reference_page_rank(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    columns = "user_id, session_id, start_time, artist_id"
    sql = f"SELECT DISTINCT {columns} FROM ({load_statement('facts')}) WHERE user_id <> '' ORDER BY ALL"
    plays = collect_tuples(run_sql(data_dir, sql))
    weights = Counter(
        (a[3], b[3]) for a, b in pairwise(plays) if a[:2] == b[:2] and a[3] != b[3]
    )
    expected = reference_page_rank({play[3] for play in plays}, weights, 20)
    assert dict(collect_tuples(artist_flow_rank(spark, data_dir))) == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("short_basket", [6, 29, 100])
def test_similar_artists_count_large_baskets_exactly(spark, baskets, short_basket):
    support = Counter(item for basket in baskets for item in basket)
    expected = []
    for item in support:
        cooccurrences = Counter(
            other for basket in baskets if item in basket for other in basket - {item}
        )
        scored = [
            (
                -pair_count / (support[item] + support[other] - pair_count),
                other,
                pair_count,
            )
            for other, pair_count in cooccurrences.items()
            if pair_count >= 3
        ]
        top_ranked = enumerate(sorted(scored)[:4], start=1)
        expected += [
            (item, rank, other, n, -score) for rank, (score, other, n) in top_ranked
        ]
    actual = find_similar_artists(
        FrequentItemsetMiner(create_set_members_df(spark, baskets), 3, short_basket),
        neighbours=4,
    )
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(
    ("short_basket", "support"), [(6, 4), (6, 6), (12, 6), (100, 6)]
)
def test_frequent_itemsets_count_large_baskets_exactly(
    spark, baskets, short_basket, support
):
    subsets = (
        s
        for basket in baskets
        for n in (2, 3, 4)
        for s in combinations(sorted(basket), n)
    )
    expected = [
        (*items, *[None] * (4 - len(items)), len(items), count)
        for items, count in Counter(subsets).items()
        if count >= support
    ]
    actual = find_frequent_itemsets(
        FrequentItemsetMiner(
            create_set_members_df(spark, baskets), support, short_basket
        )
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_frequent_pairs_join_one_bitmap_per_64_large_baskets(spark):
    rng = Random(2)
    sets = [set(rng.sample("abcdefghij", 7)) for _ in range(70)]
    miner = FrequentItemsetMiner(
        create_set_members_df(spark, sets), min_support=30, short_basket=2
    )
    pairs_df = checkpoint(miner.frequent_pairs())
    counts = Counter(
        frozenset(pair) for basket in sets for pair in combinations(basket, 2)
    )
    actual = {
        frozenset([a["item"], b["item"]]): count
        for a, b, count in collect_tuples(pairs_df)
    }
    assert actual == {pair: count for pair, count in counts.items() if count >= 30}
    assert miner._intersect(pairs_df).count() <= 2 * len(actual)


@pytest.mark.parametrize(
    ("threshold", "large_set"), [(0.5, 100_000), (0.5, 20), (0.8, 100_000)]
)
def test_set_similarity_join_finds_all_pairs(spark, monkeypatch, threshold, large_set):
    monkeypatch.setattr(set_similarity, "LARGE_SET", large_set)
    rng, sets = Random(8), []
    for size in (12, 20, 30, 32, 33, 62, 64, 130):
        items = [f"i{n}" for n in rng.sample(range(300), size)]
        sets += [
            set(items),
            set(items),
            set(items[: size // 2]),
            set(items[size // 2 + 1 :]),
        ]
        sets += (
            set(rng.sample(items, rng.randint(size // 2, size))) for _ in range(12)
        )
    expected = [
        (
            f"s{a:03}",
            f"s{b:03}",
            len(first & second),
            len(first & second) / len(first | second),
        )
        for (a, first), (b, second) in combinations(enumerate(sets), 2)
        if min(len(first), len(second)) >= 10
    ]
    members_df = create_set_members_df(spark, sets, "owner string, item string")
    actual = set_similarity.set_similarity_join(members_df, threshold, min_size=10)
    assert to_multiset(actual) == to_multiset(
        pair for pair in expected if pair[3] >= threshold
    )


@pytest.mark.parametrize(("max_edits", "crowded_block"), [(2, 1000), (2, 12), (1, 5)])
def test_edit_distance_join_finds_all_pairs(spark, max_edits, crowded_block):
    rng = Random(2)

    def generate_texts():
        words = ("".join(rng.choices("aé😀 ", k=rng.randrange(7))) for _ in range(120))
        return {
            (rng.choice("gggh"), word + rng.choice(["", "(Live)"])) for word in words
        }

    probes = generate_texts()
    targets = generate_texts()
    expected = [
        (group, probe, target, edit_distance(probe, target))
        for group, probe in probes
        for target_group, target in targets
        if group == target_group
    ]
    dfs = (
        create_df(spark, "group string, text string", rows)
        for rows in (probes, targets)
    )
    actual = edit_distance_join(*dfs, max_edits, crowded_block)
    assert to_multiset(actual) == to_multiset(
        pair for pair in expected if pair[3] <= max_edits
    )


def test_fuzzy_title_matches_agree_with_brute_force_search_per_artist(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    sql = f"""
        SELECT artist, song, play_count, title, song_id
        FROM ({load_statement("unmatched_plays")}) JOIN staging_songs ON artist = artist_name
        WHERE song_id IS NOT NULL AND abs(length(song) - length(title)) <= 2
    """
    candidates = {}
    for artist, song, play_count, title, song_id in collect_tuples(
        run_sql(data_dir, sql)
    ):
        if (distance := edit_distance(song, title)) <= 2:
            candidates.setdefault((artist, song, play_count), []).append(
                (distance, title, song_id)
            )
    expected = [
        (*key[:2], *min(matches)[::-1], key[2]) for key, matches in candidates.items()
    ]
    assert expected and to_multiset(
        fuzzy_title_matches(spark, data_dir)
    ) == to_multiset(expected)


@pytest.mark.parametrize("crowded_cell", [6, 1000])
def test_radius_search_handles_dense_cells_pole_and_antimeridian(spark, crowded_cell):
    uniform = Random(4).uniform
    coords = [(uniform(50, 50.2), uniform(8, 8.3)) for _ in range(200)]
    coords += [(uniform(50.1, 50.101), uniform(8.1, 8.101)) for _ in range(40)]
    coords += [(uniform(89.85, 90), uniform(-180, 180)) for _ in range(30)]
    coords += [(uniform(0, 0.1), sign * uniform(179.9, 180)) for sign in (1, -1) * 15]
    coords += [(0.0, 0.0)]
    points = [(f"p{n:03}", *coord, n % 3 + 1) for n, coord in enumerate(coords)]

    schema = "label string, latitude double, longitude double, weight bigint"
    actual = sorted(
        collect_tuples(
            search_radius(create_df(spark, schema, points), 10.0, crowded_cell)
        )
    )
    for row, point in zip(actual, points, strict=True):
        distances = (
            (haversine_km(point[1:3], other[1:3]), other[0], other[3])
            for other in points
        )
        in_radius = sorted(entry for entry in distances if entry[0] <= 10)
        nearest = (
            (in_radius[1][1], pytest.approx(in_radius[1][0]))
            if len(in_radius) > 1
            else (None, None)
        )
        assert row == (point[0], sum(weight for *_, weight in in_radius), *nearest)
