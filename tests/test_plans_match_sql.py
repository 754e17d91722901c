"""Test that every plan with an exact result matches its reference SQL."""

import importlib
import importlib.util

import pytest

from tapemill.plans.catalog import PLANS
from tests.comparison import assert_same_rows


def get_reference_sql(name):
    module = f"{PLANS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", [name for name in PLANS if get_reference_sql(name)])
def test_plan_matches_reference_sql(spark, data_dir, sql, name):
    result = PLANS[name](spark, data_dir).toArrow()
    assert result.num_rows > 0
    assert_same_rows(result, sql(get_reference_sql(name)))
    assert not spark.streams.active
