"""Compare operators that avoid all-pairs and whole-group processing with brute-force versions."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, desc, expr, floor, lit

from tailback.analytics import relations
from tailback.analytics.roadmap import queue_segment_impact
from tailback.functions import geo
from tailback.operators.graph import connected_groups, trace_to_roots
from tailback.operators.joins import Bins, overlap_join
from tailback.operators.nearby import find_open_neighbours
from tailback.operators.ordered import rank_with_totals, with_running_totals
from tailback.operators.revisions import get_latest_occurrences
from tailback.storage.scratch import materialize
from tests.builders import labels, occurrence, occurrences, segment, segment_map
from tests.compare import assert_same_rows


def reference_connected_components(edges):
    neighbours, components = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        if root not in components:
            visited, frontier = set(), {root}
            while frontier:
                visited |= frontier
                frontier = (
                    set().union(*(neighbours[node] for node in frontier)) - visited
                )
            components.update(dict.fromkeys(visited, (root, len(visited))))
    return sorted((node, *component) for node, component in components.items())


def haversine_miles(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return (
        2 * 3958.8 * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term))
    )


def test_overlap_join_returns_each_pair_once_inside_and_outside_bin_range(spark):
    rng = random.Random(1)
    endpoints = [*range(-5, 30), -(10**15), 10**15]
    left, right = (
        [
            (rng.choice("ab"), n, rng.choice(endpoints), rng.choice(endpoints))
            for n in range(80)
        ]
        for _ in range(2)
    )
    expected = [
        (i, j)
        for left_key, i, a, b in left
        for right_key, j, c, d in right
        if left_key == right_key and max(a, c) <= min(b, d)
    ]
    pairs = overlap_join(
        spark.createDataFrame(
            [*left, ("a", 99, None, 5)], "key string, i int, a long, b long"
        ),
        ("a", "b"),
        spark.createDataFrame(right, "key string, j int, c long, d long"),
        ("c", "d"),
        ["key"],
        Bins(width=3, lowest=0, highest=20),
    )
    assert_same_rows(pairs.select("i", "j"), expected)


def test_running_totals_accumulate_across_blocks(spark):
    df = spark.range(200).selectExpr("id % 2 AS key", "id AS at", "1 AS n")
    totals = with_running_totals(df, ["key"], "at", floor(col("at") / 7), ["n"])
    expected = [(position, position // 2 + 1, 100) for position in range(200)]
    assert_same_rows(totals.select("at", "running_n", "total_n"), expected)


def test_ranks_are_consecutive_across_range_partitions(spark):
    df = spark.range(500).selectExpr("id", "2d AS amount")
    ranked = rank_with_totals(df, [desc("id")], "amount")
    expected = [(n, 2.0, 500 - n, 2.0 * (500 - n), 1000.0) for n in range(500)]
    assert_same_rows(ranked, expected)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(2000)] + [(5000, n) for n in range(3000, 4000)]
    edges += [tuple(rng.sample(range(6000, 6600), 2)) for _ in range(300)]
    components = connected_groups(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(components, reference_connected_components(edges))


def test_component_id_is_minimum_node_name(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    names = spark.createDataFrame(list(enumerate("azxy")), "node long, name string")
    assert_same_rows(connected_groups(edges, names), [(name, "x", 3) for name in "xyz"])


def test_latest_occurrences_break_ties_on_unselected_columns(spark):
    rng = random.Random(7)
    choices = {
        "landed_at": [None, datetime(1969, 6, 1), datetime(1969, 6, 1, microsecond=1)],
        "bottleneck_summary_index": [None, -(2**31), 5],
        "from_intersection_name": [None, "Alder Rd", "Cedar Way"],
        "direction": [None, "Northbound", "Southbound"],
        "to_point_lat": [None, 39.0, 40.0],
    }
    samples = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(2000)
    ]
    df = occurrences(
        spark, *[occurrence(str(rng.randrange(500)), **row) for row in samples]
    )
    columns = ["direction", "to_point_lat"]
    latest = get_latest_occurrences(df, columns)
    assert_same_rows(
        latest.drop("serial"), get_latest_occurrences(df).select("id", *columns)
    )
    assert latest.select("serial").distinct().count() == latest.count()


def test_finds_roots_of_deep_trees(spark):
    edges = spark.range(1, 300).selectExpr(
        "id", "if(id < 200, id - 1, 100) AS parent_id"
    )
    expected = [(n, 0, n if n < 200 else 101) for n in range(1, 300)]
    assert_same_rows(trace_to_roots(edges).select("id", "root_id", "depth"), expected)


@pytest.mark.parametrize("crowd", [2, 1000])
def test_pruned_pairs_preserve_best_matches_and_components(spark, crowd):
    rng = random.Random(3)
    rows = []
    for i in range(700):
        start = 60 * rng.randrange(1200)
        point = (39 + rng.uniform(0, 0.012), -84 + rng.uniform(0, 0.012))
        rows.append(
            (f"{i:03d}", *point, start, start + 60 * rng.choice([0, 2, 5, 10, 30]))
        )
    expected = defaultdict(list)
    for id, *point, start, end in rows:
        for other_id, *other_point, other_start, other_end in rows:
            is_open = (other_start, -other_end, other_id) < (
                start,
                -end,
                id,
            ) and other_end >= start
            if is_open and haversine_miles(point, other_point) <= 0.25:
                expected[id].append((-other_end, other_start, other_id))

    reports = spark.createDataFrame(rows, ["id", "lat", "lon", "begins", "ends"])
    reports = reports.withColumns(
        {"direction": lit("N"), "point": geo.to_cartesian("lat", "lon")}
    )
    actual = defaultdict(list)
    for row in find_open_neighbours(materialize(reports), 0.25, crowd).collect():
        actual[row.id].append(row.leader[:3])

    assert {id: min(actual[id]) for id in actual} == {
        id: min(expected[id]) for id in expected
    }
    assert all(set(actual[id]) <= set(expected[id]) for id in actual)
    pruned_edges, all_edges = (
        [(a, b) for a in matches for *_, b in matches[a]]
        for matches in (actual, expected)
    )
    assert reference_connected_components(
        pruned_edges
    ) == reference_connected_components(all_edges)


@pytest.mark.parametrize("sweep_rows", [90, 10_000])
def test_finds_neighbours_across_days_and_blocks_regardless_of_row_limit(
    spark, sweep_rows
):
    rng, rows = random.Random(6), []
    for i in range(600):
        # Four spatial blocks meet where the equator crosses the antimeridian.
        point = (
            rng.uniform(-0.008, 0.008),
            rng.choice([-1, 1]) * rng.uniform(179.992, 180),
        )
        start = 1800 * int(rng.triangular(-100, 140))
        minutes = rng.choice([0, 30, 60] * 12 + [1500, 5000])
        rows.append((f"{i:03d}", *point, start, start + 60 * minutes))
    expected = defaultdict(list)
    for id, *point, start, end in rows:
        for other_id, *other_point, other_start, other_end in rows:
            is_open = (other_start, -other_end, other_id) < (
                start,
                -end,
                id,
            ) and other_end >= start
            if is_open and haversine_miles(point, other_point) <= 0.25:
                expected[id].append((-other_end, other_start, other_id))

    reports = spark.createDataFrame(rows, ["id", "lat", "lon", "begins", "ends"])
    reports = reports.withColumns(
        {"direction": lit("N"), "point": geo.to_cartesian("lat", "lon")}
    )
    actual = defaultdict(list)
    for row in find_open_neighbours(
        materialize(reports), 0.25, sweep_rows=sweep_rows
    ).collect():
        actual[row.id].append(row.leader[:3])

    assert {id: min(actual[id]) for id in actual} == {
        id: min(expected[id]) for id in expected
    }
    assert all(set(actual[id]) <= set(expected[id]) for id in actual)
    pruned_edges, all_edges = (
        [(a, b) for a in matches for *_, b in matches[a]]
        for matches in (actual, expected)
    )
    assert reference_connected_components(
        pruned_edges
    ) == reference_connected_components(all_edges)


def test_large_duplicate_group_avoids_all_pairs_join(spark):
    original = occurrences(spark, occurrence(from_intersection_name="Birch St"))
    ids = expr("explode(transform(sequence(10000, 29999), n -> string(n)))")
    later = occurrences(spark, occurrence("later", "2024-01-10 13:10:00"))
    df = original.withColumn("id", ids).union(later)
    groups = relations.duplicate_groups(df).groupBy("group_id", "group_size").count()
    assert_same_rows(groups, [("10000", 20_001, 20_001)])
    assert_same_rows(
        relations.trace_spillback_chains(df), [("later", "10000", "10000", 1)]
    )


def test_handles_queue_with_far_future_end_date(spark):
    open_ended = occurrence(
        "endless", end_date="9999-12-31T00:00:00Z", from_intersection_name="Birch St"
    )
    df = occurrences(spark, open_ended, occurrence("summer", "2024-07-01 12:00:00"))
    assert_same_rows(relations.duplicate_candidates(df), [("summer", "endless")])
    assert_same_rows(
        relations.trace_spillback_chains(df), [("summer", "endless", "endless", 1)]
    )


def test_handles_extreme_start_date_range(spark):
    open_ended = {
        "end_date": "9999-12-31T00:00:00Z",
        "from_intersection_name": "Birch St",
    }
    df = occurrences(
        spark,
        occurrence("ancient", "0001-01-01 00:00", **open_ended),
        occurrence("summer", "2024-07-01 12:00", **open_ended),
        occurrence("late", "9999-12-30 12:00"),
        occurrence("too late", "9999-12-31 00:01"),
    )
    expected_pairs = [("summer", "ancient"), ("late", "ancient")]
    assert_same_rows(relations.duplicate_candidates(df), expected_pairs)
    expected_groups = [(id, "ancient", 3) for id in ("ancient", "summer", "late")]
    assert_same_rows(relations.duplicate_groups(df), expected_groups)
    expected_chain = [
        ("summer", "ancient", "ancient", 1),
        ("late", "summer", "ancient", 2),
    ]
    assert_same_rows(relations.trace_spillback_chains(df), expected_chain)


def test_spillback_parent_is_latest_active_queue_at_busy_intersection(spark):
    rng = random.Random(5)
    noon = datetime(2024, 1, 10, 12)
    durations = [0, 1, 1, 2] * 20 + [70, 9000]
    spans = [(rng.randrange(9000), rng.choice(durations)) for _ in range(900)]
    rows, expected = [], []
    for i, (offset_seconds, minutes) in enumerate(spans):
        from_name = "Alder Rd" if i % 4 else "Birch St"
        start = noon + timedelta(seconds=offset_seconds)
        rows.append(
            occurrence(str(i), start, minutes, from_intersection_name=from_name)
        )
        candidates = enumerate(spans[::4])
        active = [
            (-s, str(4 * n))
            for n, (s, m) in candidates
            if s < offset_seconds <= s + 60 * m
        ]
        expected += [(str(i), min(active)[1])] if active else []
    chains = relations.trace_spillback_chains(occurrences(spark, *rows))
    assert_same_rows(chains.select("id", "parent_id"), expected)


def test_salting_skewed_segment_preserves_all_rows(spark):
    segments = segment_map(spark, *[segment(1, nlfid=str(i)) for i in range(300)])
    queues = occurrences(
        spark, *[occurrence(max_length_miles=n / 100) for n in range(1, 101)]
    )
    result = queue_segment_impact(queues, labels(spark), segments, 24.1)
    assert_same_rows(
        result.groupBy("touches", "impact_factor").count(), [(100, 1010.0, 300)]
    )
