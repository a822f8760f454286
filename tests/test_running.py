"""Compare the skew-handling operators with pure Python reference implementations."""

import bisect
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import quantiles
from riskloom.operators.as_of import IS_EVENT, Track, as_of_join, as_of_join_tracks
from riskloom.operators.quantiles import compute_exact_quantiles
from riskloom.operators.running import (
    group_sum,
    with_window_aggregates,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from riskloom.operators.search import SortedList
from riskloom.operators.slices import MAX_CUTS, MIN_SLICE_ROWS_CONF, slice_skewed_groups
from tests.support import (
    parse_timestamp,
    index_by_key,
    create_df,
    collect_records,
    new_session_with_conf,
)


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def test_running_aggregates_match_python_reference(session):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"cold{rng.randrange(30)}"]),
            rng.randrange(6),
            row_id,
            value,
        )
        for row_id, value in enumerate(
            rng.choice([None, None, rng.randrange(-9, 9)]) for _ in range(400)
        )
    ]
    aggs = {
        "n": running_count(),
        "total": running_sum("v"),
        "most": running_max("v"),
        "least": running_min("v"),
        "overall": group_sum("v"),
    }
    result = index_by_key(
        with_window_aggregates(
            create_df(session, "k string, t int, id int, v int", rows),
            ["k"],
            ["t", "id"],
            aggs,
        ),
        "id",
    )

    assert len(result) == len(rows)
    for key, time, row_id, _ in rows:
        group = [row for row in rows if row[0] == key]
        window = [row[3] for row in group if row[1:3] <= (time, row_id)]
        non_null = [value for value in window if value is not None]
        group_values = [row[3] for row in group if row[3] is not None]
        expected = [
            len(window),
            sum(non_null) if non_null else None,
            max(non_null, default=None),
            min(non_null, default=None),
        ]
        assert [result[row_id][name] for name in aggs] == [
            *expected,
            sum(group_values) if group_values else None,
        ]


def test_as_of_join_includes_only_strictly_earlier_events(session):
    rng = random.Random(2)
    times = [None, 1, 2, 2, 2, 2, 5, 9]
    events = [
        (rng.choice([1, 1, 2]), rng.choice(times), rng.randrange(100))
        for _ in range(150)
    ]
    points = [
        (rng.choice([1, 1, 2, 3]), rng.choice(times), f"note{rng.randrange(40)}")
        for _ in range(90)
    ]
    aggs = {"n": running_count(IS_EVENT), "most": running_max("v")}
    dfs = create_df(session, "k int, t int, v string", points), create_df(
        session, "k int, t int, v int", events
    )

    expected = []
    for key, time, note in points:
        prior_values = [
            v for k, t, v in events if k == key and None not in (t, time) and t < time
        ]
        expected.append(
            (key, time, note, len(prior_values), max(prior_values, default=None))
        )
    assert sorted(
        map(tuple, as_of_join(*dfs, ["k"], "t", aggs).collect()), key=repr
    ) == sorted(expected, key=repr)


def test_as_of_join_aggregates_tracks_independently_and_counts_events_by_age(session):
    rng = random.Random(4)
    start = parse_timestamp("2024-09-01")
    times = [
        None,
        *(
            start + timedelta(days, microseconds=offset)
            for days in range(12)
            for offset in (-1, 0, 0, 1)
        ),
    ]
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), rng.choice(times), rng.randrange(9))
        for _ in range(370)
    ]
    points = rows[:80]
    loans = rows[80:170]
    payments = rows[170:]
    points_df, payments_df, loans_df = (
        create_df(session, "k int, t timestamp_ntz, v int", data)
        for data in (points, payments, loans)
    )
    min_ages = {"a_day_old": 1, "a_week_old": 7}
    tracks = [
        Track(payments_df, {"paid": running_sum("v")}),
        Track(loans_df, {"most": running_max("v")}, aged=min_ages),
    ]
    profiles_df = create_df(session, "k int, name string", [(1, "one"), (2, "two")])

    def get_prior_events(key, time, events):
        return [
            (time - t, v) for k, t, v in events if k == key and t and time and t < time
        ]

    expected = []
    for key, time, value in points:
        prior_payments, prior_loans = get_prior_events(
            key, time, payments
        ), get_prior_events(key, time, loans)
        age_counts = [
            sum(age >= timedelta(days) for age, _ in prior_loans) for days in (1, 7)
        ]
        agg_values = sum(v for _, v in prior_payments) if prior_payments else None, max(
            (v for _, v in prior_loans), default=None
        )
        expected.append(
            (key, time, value, *agg_values, *age_counts, {1: "one", 2: "two"}.get(key))
        )
    for skewed_keys in ([], [1], None):
        actual = as_of_join_tracks(
            points_df, tracks, ["k"], "t", skewed_keys, profiles=profiles_df
        ).collect()
        assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_skewed_key_with_identical_timestamps_is_sliced_evenly(spark):
    df = new_session_with_conf(spark, {MIN_SLICE_ROWS_CONF: "1000"}).range(90_000)
    sliced = slice_skewed_groups(
        df.selectExpr("if(id < 30000, -1, id div 10) AS k", "0 AS t", "id"),
        ["k"],
        ["t", "id"],
    )
    partition_stats = (
        sliced.rows.groupBy(*sliced.partition)
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert partition_stats[0] < 2000
    assert partition_stats[1] == 90_000


def test_slice_count_is_capped_regardless_of_min_slice_size(spark):
    df = (
        new_session_with_conf(spark, {MIN_SLICE_ROWS_CONF: "1"})
        .range(100_000)
        .selectExpr("0 AS k", "id")
    )
    assert (
        slice_skewed_groups(df, ["k"], ["id"]).rows.select("_slice").distinct().count()
        <= MAX_CUTS
    )
    assert (
        with_window_aggregates(df, ["k"], ["id"], {"n": running_count()})
        .where("n = id + 1")
        .count()
        == 100_000
    )


def test_slice_boundaries_truncate_long_strings(spark):
    session = new_session_with_conf(spark, {MIN_SLICE_ROWS_CONF: "10"})
    df = session.range(300).selectExpr(
        "0 AS k", "id", "lpad(id, 3, '0') || repeat('long ', 1000) AS text"
    )
    result_df = with_window_aggregates(df, ["k"], ["text"], {"n": running_count()})
    plan = result_df._jdf.queryExecution().analyzed().toString()
    assert "long " in plan and "long " * 20 not in plan
    assert result_df.where("n = id + 1").count() == 300


@pytest.mark.parametrize("size", [0, 1, 8, 37])
def test_sorted_list_rank_matches_bisect(spark, size):
    items = sorted(random.Random(size).choices(range(30), k=size))
    sorted_list = SortedList.of(
        create_df(spark, "id bigint", [(item,) for item in items])
    )
    ranks = collect_records(
        sorted_list.with_rank(spark.range(-1, 32), F.struct("id"), "rank")
    )
    assert ranks == [
        {"id": probe, "rank": bisect.bisect_left(items, probe)}
        for probe in range(-1, 32)
    ]


def test_quantiles_match_numpy(session):
    rng = np.random.default_rng(3)
    groups = {
        "smooth": rng.normal(size=200),
        "tied": rng.integers(0, 3, 150),
        "pair": [1, 2],
        "one": [7],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    levels = {"lowest": 0.0, "median": 0.5, "high": 0.97, "highest": 1.0}
    df = create_df(
        session, "k string, v double", [*rows, ("pair", None), ("nothing", None)]
    )
    result = index_by_key(compute_exact_quantiles(df, ["k"], "v", levels), "k")

    assert result.pop("nothing") == {"k": "nothing", "n": 0, **dict.fromkeys(levels)}
    for name, values in groups.items():
        assert result[name]["n"] == len(values)
        assert [result[name][level] for level in levels] == pytest.approx(
            np.quantile(values, list(levels.values()))
        )


def test_quantile_at_integer_rank_is_not_interpolated(spark):
    df = spark.range(91).selectExpr("'all' AS k", "if(id < 63, 0, 1) AS v")
    assert compute_exact_quantiles(df, ["k"], "v", {"q": 0.7}).first().q == 1.0


@pytest.fixture(scope="module")
def large_samples():
    rng = np.random.default_rng(5)
    return {
        "smooth": rng.lognormal(size=30_000),
        "mostly zero": rng.normal(size=20_000) * (rng.random(20_000) < 0.4),
        "split at the median": np.repeat([1.0, 9.0], 5_000),
        None: np.arange(10_001.0),
    }


@pytest.mark.parametrize("misses", [False, True])
def test_exact_quantiles_sort_only_within_sketch_bounds_and_retry_on_miss(
    spark, large_samples, monkeypatch, misses
):
    sort_sizes, original = [], quantiles.ranked_values
    monkeypatch.setattr(
        quantiles,
        "ranked_values",
        lambda *args: sort_sizes.append(args[0].count()) or original(*args),
    )
    if misses:
        monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 3)
    df = create_df(
        spark,
        "k string, v double",
        [(name, v) for name, values in large_samples.items() for v in values],
    )
    levels = {"median": 0.5, "next": 0.503, "high": 0.97}
    result = index_by_key(
        compute_exact_quantiles(
            df.repartition(5), ["k"], "v", levels, top="max(value)"
        ),
        "k",
    )
    for name, values in large_samples.items():
        expected = [
            len(values),
            *np.quantile(values, list(levels.values())),
            values.max(),
        ]
        assert list(result[name].values())[1:] == pytest.approx(expected, rel=1e-12)
    assert len(sort_sizes) == 2 if misses else sum(sort_sizes) < 0.03 * df.count()
