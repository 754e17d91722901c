"""Compare plans partitioned by day or block with reference SQL over each symbol's full history."""

import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tapemill import schemas
from tapemill.operators import correlation, gaps, smoothing
from tapemill.operators.components import find_component_roots
from tapemill.operators.timeline import compute_exclusive_prefix_max
from tapemill.plans import analytics, analytics_sql
from tapemill.sources.datasets import read_dataset
from tests.builders import (
    MIDNIGHT,
    STORED_BAR,
    make_arrow_table,
    at,
    bar,
    make_df,
    collect_sorted,
    rows,
    make_stored_bars,
)
from tests.comparison import assert_same_rows, connect

SMALL_TILES = correlation.Tiling(symbols_per_block=2)
SPLIT_TILES = correlation.Tiling(symbols_per_block=6, bars_per_task=500)


def make_edge_case_history():
    """Generate bars across day boundaries with gaps, nulls and zeros, for chain-correlated and edge-case symbols."""
    rng = random.Random(7)
    minutes = [
        day * 1_440 + minute
        for day in (0, 1, 5)
        for minute in range(-70, 70)
        if minute % 50 != 3
    ]
    factors = [[rng.gauss(0, 0.01) for _ in range(20)] for _ in minutes]
    records = []
    for i, symbol in enumerate(rng.sample("ABCDEFGHIJKLM", 13) + ["ZQIDX"]):
        price = 100.0
        for minute, shocks in zip(minutes, factors):
            open_price = price
            price = price * math.exp(sum(shocks[i : i + 4]))
            if rng.random() < 0.85:
                close = rng.choices([price, None, 0.0], [30, 2, 1])[0]
                volume = rng.choice([None, 0.0, 2.0, 5.5])
                records.append(
                    bar(
                        minute,
                        close,
                        symbol,
                        MIDNIGHT,
                        open=open_price,
                        high=price * 1.01,
                        volume=volume,
                    )
                )
    cloned_bars = [
        record | {"symbol": name}
        for record in records
        if record["symbol"] == "A"
        for name in ("a", "É", "")
    ]
    flat_bars = [bar(minute, 5.0, "FLAT", MIDNIGHT) for minute in minutes]
    doubling_bars = [
        bar(minute, 2.0**minute, "DOUBLING", MIDNIGHT) for minute in range(-70, 70)
    ]
    sparse_bars = [
        bar(minute, 3.0 if minute < 0 else None, "SPARSE", MIDNIGHT)
        for minute in (-1, 60, 122, 9_000)
    ]
    dense_bars = [
        bar(minute, 50 + rng.random(), symbol, MIDNIGHT)
        for symbol in ("DENSE", "DENSER")
        for minute in range(14_300, 17_400)
    ]
    return records + cloned_bars + flat_bars + doubling_bars + sparse_bars + dense_bars


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("history")
    pq.write_table(
        make_arrow_table(STORED_BAR, make_edge_case_history()),
        directory / "stored_bars_1m.parquet",
    )
    return str(directory)


def assert_matches_sql(result_df, history_dir, statement):
    assert_same_rows(
        result_df.toArrow(), connect(history_dir).sql(statement).to_arrow_table()
    )


@pytest.mark.parametrize(
    "name",
    [
        "bar_gaps",
        "bars_gap_fill",
        "running_day_vwap",
        "rolling_indicators",
        "exponential_averages",
        "index_beta",
    ],
)
def test_plan_matches_sql_across_day_boundaries(spark, history_dir, name):
    assert_matches_sql(
        getattr(analytics, name)(spark, history_dir),
        history_dir,
        getattr(analytics_sql, name.upper()),
    )


@pytest.mark.parametrize("tiling", [correlation.Tiling(), SMALL_TILES, SPLIT_TILES])
def test_tiled_top_peers_match_all_pairs_sql(spark, history_dir, tiling):
    peers = correlation.find_top_peers(
        read_dataset(spark, history_dir, "stored_bars_1m"), tiling=tiling
    ).toArrow()
    assert_same_rows(
        peers,
        connect(history_dir)
        .sql(analytics_sql.RETURN_CORRELATION_PEERS)
        .to_arrow_table(),
    )
    correlations = {
        (row["symbol"], row["peer"]): row["correlation"] for row in peers.to_pylist()
    }
    assert all(
        correlations.get((peer, symbol), value) == value
        for (symbol, peer), value in correlations.items()
    )


def test_correlated_groups_merge_transitively_across_tiles(spark, history_dir):
    groups_df = correlation.find_correlated_groups(
        read_dataset(spark, history_dir, "stored_bars_1m"), tiling=SMALL_TILES
    )
    assert_matches_sql(groups_df, history_dir, analytics_sql.COMOVEMENT_GROUPS)
    assert max(rows(groups_df, "group_size")) == 17


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(3).sample(range(60), 60)
    pairs = [
        *zip(path_nodes, path_nodes[1:]),
        *[(999, leaf) for leaf in range(100, 140)],
    ]
    edges = [{"node": max(pair), "parent": min(pair)} for pair in pairs * 2]
    roots_df = find_component_roots(
        make_df(spark, schemas.record(node=schemas.INT, parent=schemas.INT), edges)
    )
    assert rows(roots_df) == [
        *[(node, 0) for node in range(1, 60)],
        *[(node, 100) for node in [*range(101, 140), 999]],
    ]


def test_outage_counts_minutes_with_no_bars_for_any_symbol(spark):
    records = [bar(0), bar(200), bar(60, symbol="BBB"), bar(130, symbol="CCC")]
    assert rows(gaps.find_gaps(make_stored_bars(spark, records), max_minutes=240)) == [
        ("AAA", at(1), at(200), 199, 197)
    ]


def test_ema_with_fast_decay_does_not_overflow(spark):
    closes = [1.0 + i % 7 for i in range(1_500)]
    expected = [closes[0]]
    for close in closes[1:]:
        expected.append(0.01 * expected[-1] + 0.99 * close)
    bars_df = make_stored_bars(
        spark, [bar(minute, close) for minute, close in enumerate(closes)]
    )
    ema_df = smoothing.compute_emas(bars_df, {"mean": (F.col("close"), 0.01)})
    assert collect_sorted(ema_df.orderBy("window_start"), "mean") == approx(
        expected, rel=1e-12
    )


def test_exclusive_prefix_max_uses_strictly_lower_positions(spark):
    rng = random.Random(5)
    points = [(rng.randint(-300, 300), rng.randint(0, 99)) for _ in range(400)]
    points = [
        {"position": position, "value": position + noise} for position, noise in points
    ]
    prefix_max_df = compute_exclusive_prefix_max(
        make_df(
            spark, schemas.record(position=schemas.LONG, value=schemas.LONG), points
        ),
        (7, 5),
    )
    assert rows(prefix_max_df) == [
        (
            position,
            max(
                (point["value"] for point in points if point["position"] < position),
                default=None,
            ),
        )
        for position in sorted({point["position"] for point in points})
    ]
