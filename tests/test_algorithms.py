"""Compare the distributed algorithms with brute-force implementations on adversarial inputs."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import hypothesis
import pytest
from hypothesis import strategies as st

from stayledger.operators.components import connected_components
from stayledger.operators.near_match import match_within_one_edit
from stayledger.operators.neighbours import find_nearest_neighbours
from stayledger.operators.quantiles import exact_median, with_descending_rank
from stayledger.queries import reviews
from stayledger.session import create_small_df
from tests.support import assert_rows, rows

amounts = (
    st.integers(-3, 3) | st.integers(10**9, 10**9 + 9) | st.integers(-(10**20), 10**20)
)


@hypothesis.settings(max_examples=6, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    st.lists(st.tuples(st.sampled_from([None, "a", "b"]), amounts), min_size=20)
)
def test_medians_and_ranks(spark, cents):
    values = [(key, Decimal(amount) / 100) for key, amount in cents]
    df = create_small_df(spark, values, "key string, value decimal(38,2)")
    groups = {key: [v for k, v in values if k == key] for key, _ in values}
    medians = [(key, float(statistics.median(group))) for key, group in groups.items()]
    assert_rows(exact_median(df, ["key"], "value", "median"), medians)
    ranks = {
        value: 1 + sum(other > value for _, other in values) for _, value in values
    }
    ranked = rows(with_descending_rank(df, "value", "rank"), "value", "rank")
    assert sorted(ranked) == sorted((value, ranks[value]) for _, value in values)


def expected_component_ids(edges) -> dict:
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return {node: root for node, root in component_ids.items() if node != root}


@pytest.mark.parametrize("coalesce", ["true", "false"], ids=["one task", "many tasks"])
def test_connected_components_on_chain_star_and_random_edges(spark, settings, coalesce):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": coalesce})
    rng = random.Random(2)
    chain = rng.sample(range(2**63 - 3000, 2**63), 3000)
    edges = [*itertools.pairwise(chain), *((500, leaf) for leaf in range(-500, 501))]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    components = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert_rows(components, expected_component_ids(edges).items())


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(
        create_small_df(spark, [(1, 1)], "a long, b long"), "a", "b"
    ).isEmpty()


def test_match_within_one_edit(spark):
    texts = [
        "".join(chars)
        for n in range(1, 6)
        for chars in itertools.product("AB", repeat=n)
    ]

    def is_within_one_edit(text_a: str, text_b: str) -> bool:
        short, long = sorted((text_a, text_b), key=len)
        if len(short) == len(long):
            return sum(a != b for a, b in zip(short, long)) <= 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    left = create_small_df(spark, [[text] for text in texts * 2], "typed string")
    pairs = match_within_one_edit(left, "typed", left.toDF("granted"), "granted")
    assert_rows(
        pairs,
        [(a, b, int(a != b)) for a in texts for b in texts if is_within_one_edit(a, b)],
    )


def rounded_haversine_metres(point_a, point_b) -> int:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    haversine = min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(haversine)) + 0.5)


@pytest.mark.parametrize("k, radius", [(5, 1000), (1, 40)])
def test_nearest_neighbours_across_densities_antimeridian_and_pole(spark, k, radius):
    rng = random.Random(3)
    coordinates = [(43.65, -79.38)] * 60
    for stddev in (1e-7, 5e-6, 5e-5, 5e-4, 5e-3, 5e-2):
        for centre in ((43.65, -79.38), (0.0, 180.0)):
            samples = (
                [rng.gauss(angle, stddev) for angle in centre] for _ in range(70)
            )
            coordinates += [(lat, (lon + 180) % 360 - 180) for lat, lon in samples]
    coordinates += [(90 - rng.random() / 50, rng.uniform(-180, 180)) for _ in range(50)]
    rng.shuffle(coordinates)
    points = [
        (n, rng.choice("aaab"), *lat_lon, -n) for n, lat_lon in enumerate(coordinates)
    ]

    def expected_neighbours(point):
        candidates = (p for p in points if p[1] == point[1] and p is not point)
        ranked = sorted(
            (rounded_haversine_metres(point[2:4], p[2:4]), p[0], p[4])
            for p in candidates
        )
        return [neighbour for neighbour in ranked[:k] if neighbour[0] <= radius]

    schema = "id bigint, group string, latitude double, longitude double, value int"
    actual = find_nearest_neighbours(
        create_small_df(spark, points, schema), k, radius
    ).collect()
    assert sorted((r.id, r.neighbours) for r in actual) == [
        (p[0], expected_neighbours(p)) for p in points
    ]
