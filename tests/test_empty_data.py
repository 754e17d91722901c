"""Test empty-input handling for queries that eagerly evaluate data while building their plans."""

import pyarrow.parquet as pq
import pytest

from tapemill.plans.catalog import PLANS
from tapemill.sources.datasets import DATASETS
from tests.builders import make_arrow_table, rows


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name, schema in DATASETS.items():
        pq.write_table(make_arrow_table(schema, []), directory / f"{name}.parquet")
    return str(directory)


@pytest.mark.parametrize(
    "name",
    [
        "backfill_store",
        "bar_changelog_merge",
        "store_retention",
        "comovement_groups",
        "garch_volatility_fit",
        "signal_likelihood",
        "symbol_clusters",
        "stream_market_job",
        "stream_capped_catch_up",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).isEmpty()


def test_lateness_sweep_reports_every_threshold_for_empty_input(spark, empty_dir):
    sweep_df = PLANS["lateness_allowance_sweep"](spark, empty_dir)
    assert (
        rows(sweep_df, "total_trades", "at_risk_trades", "at_risk_bars")
        == [(0, 0, 0)] * 6
    )
