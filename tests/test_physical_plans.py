"""Test the physical plan properties that queries need to run at scale."""

import re

import pytest
from tapemill.plans.catalog import PLANS
from tapemill.session import overridden
from tests.builders import get_query_plan

# Maximum number of shuffles per plan when no input is small enough to broadcast.
EXPECTED_SHUFFLE_COUNTS = {
    "bars_1s": 2,
    "bars_1m": 2,
    "bars_multi_duration": 3,
    "signals_1m": 2,
    "trades_dedupe": 1,
    "read_request_check": 0,
    "dashboard_snapshot": 1,
    "bars_rollup_daily": 1,
    "running_day_vwap": 1,
    "rolling_indicators": 1,
    "signal_threshold_sweep": 1,
    "signal_forward_returns": 3,
    "approx_distinct_trades": 2,
}

FULL_HISTORY_QUERIES = [
    "bar_gaps",
    "rolling_indicators",
    "exponential_averages",
    "index_beta",
]


@pytest.fixture
def explain(spark, data_dir, capsys):
    def explain_without_auto_broadcast(name):
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return get_query_plan(PLANS[name](spark, data_dir), capsys)

    return explain_without_auto_broadcast


@pytest.mark.parametrize(("name", "allowed"), EXPECTED_SHUFFLE_COUNTS.items())
def test_shuffle_count_within_limit(explain, name, allowed):
    assert len(re.findall(r"^\(\d+\) Exchange", explain(name), re.MULTILINE)) <= allowed


@pytest.mark.parametrize(
    "name",
    [
        *EXPECTED_SHUFFLE_COUNTS,
        *FULL_HISTORY_QUERIES,
        "trade_key_audit",
        "read_bars_range",
        "bars_reconcile",
    ],
)
def test_no_python_udf_forced_broadcast_or_cross_join(explain, name):
    assert not re.search("Python|Pandas|Broadcast|Cartesian", explain(name))


@pytest.mark.parametrize("name", FULL_HISTORY_QUERIES)
def test_symbol_windows_are_partitioned_by_day_or_block(explain, name):
    window_specs = re.findall(
        r"windowspecdefinition\(symbol#\d+, (\w+)#\d+L?( ASC)?", explain(name)
    )
    assert window_specs and all(
        column in ("day", "block") and not sort_order
        for column, sort_order in window_specs
    )


def test_bars_use_column_pruning_and_predicate_pushdown(explain):
    plan = explain("bars_1m")
    assert (
        "ReadSchema: struct<type:string,event_ts:bigint,symbol:string,price:double,volume:double>"
        in plan
    )
    assert re.search(r"PushedFilters: .*EqualTo\(type,trade\)", plan)


def test_top_movers_applies_partial_limit_before_shuffle(explain):
    assert re.search(r"row_number\(\), 10, Partial", explain("top_movers"))
