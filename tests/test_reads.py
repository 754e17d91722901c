from datetime import UTC, datetime

import pytest

from tapemill import schemas
from tapemill.operators import dashboard, endpoints, reads
from tapemill.operators.indicators import compute_minute_indicators
from tapemill.serving import ReadService
from tapemill.sources.store import Store, upsert_concurrently
from tapemill.sources.tables import BARS_1M, BARS_1S, INDICATORS_1M, SIGNALS
from tests.builders import (
    NOON,
    at,
    bar,
    collect_dicts,
    make_df,
    collect_sorted,
    get_query_plan,
    rows,
    make_signal,
    make_stored_bars,
)

DAY_REQUEST = {"symbol": "aaa", "date_text": "2025-03-06"}


@pytest.fixture(scope="module")
def service(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    bar_records = [bar(0, 1.0), bar(1, 2.0), bar(2, None), bar(3, 4.0, vwap=4.5)]
    bars_df = make_stored_bars(spark, [*bar_records, bar(720), bar(4, symbol="BBB")])
    signal_records = [
        make_signal(0, 0.09),
        make_signal(1, -0.05, type=None),
        make_signal(2, 0.01),
        make_signal(3, None, type="volume"),
    ]
    upsert_concurrently(
        store,
        (BARS_1S, bars_df),
        (BARS_1M, bars_df),
        (INDICATORS_1M, compute_minute_indicators(bars_df)),
        (SIGNALS, make_df(spark, schemas.SIGNAL, signal_records)),
    )
    return ReadService(store)


def make_requests_df(spark, records):
    requests = [
        {"request_id": request_id, "requested_at": NOON, **record}
        for request_id, record in enumerate(records)
    ]
    return make_df(spark, schemas.READ_REQUEST, requests)


def test_latest_bars_are_filtered_by_date_and_sorted_newest_first(service):
    assert collect_sorted(service.get("/ohlcv/1m", **DAY_REQUEST), "close") == [
        4.0,
        None,
        2.0,
        1.0,
    ]
    [latest_bar] = collect_dicts(service.get("/ohlcv/1s", **DAY_REQUEST, row_limit=1))
    assert (latest_bar["bucket_date"], latest_bar["window_start"]) == (
        "2025-03-06",
        "2025-03-06T12:03:00Z",
    )
    assert latest_bar["pct_change_1m"] is None


def test_limit_is_applied_before_filters(service):
    assert collect_sorted(
        service.get("/ts/ohlcv/1m", **DAY_REQUEST, row_limit=3, field_name="vwap"),
        "value",
    ) == [4.5, 2.0]
    assert collect_sorted(
        service.get("/signals/recent", **DAY_REQUEST, row_limit=3, min_abs=0.03),
        "pct_change",
    ) == [-0.05]


@pytest.mark.parametrize(
    ("wanted", "types"),
    [
        (None, ["pct_change"] * 3),
        ("", ["volume", *["pct_change"] * 3]),
        ("volume", ["volume", "pct_change"]),
    ],
)
def test_empty_signal_type_matches_any_type(service, wanted, types):
    assert (
        collect_sorted(
            service.get("/ts/signals/recent", **DAY_REQUEST, signal_type=wanted), "type"
        )
        == types
    )


def test_range_is_half_open_and_sorted_oldest_first(service):
    def get_window_starts(**bounds):
        return collect_sorted(
            service.get("/range/ohlcv/1m", **DAY_REQUEST, **bounds), "window_start"
        )

    assert get_window_starts(range_start=at(1), range_end=at(3)) == [at(1), at(2)]
    assert get_window_starts(range_start=at(0, 1), row_limit=1) == [at(1)]
    assert get_window_starts(range_start=at(3), range_end=at(1)) == []


def test_projected_reads_preserve_stored_types(service, capsys):
    latest_df = service.latest(BARS_1M, "AAA", NOON.date(), 2, ["window_start", "vwap"])
    assert collect_sorted(latest_df) == [(at(3), 4.5), (at(2), None)]
    assert "TakeOrderedAndProject" in get_query_plan(latest_df, capsys)


def test_request_date_defaults_to_today(spark):
    requested_dates = []
    start_date = datetime.now(UTC).date()

    def read_partition(day):
        requested_dates.append(day)
        return make_stored_bars(spark, [bar()])

    reads.execute_request(spark, endpoints.LATEST_BARS_1M, read_partition, symbol="AAA")
    assert requested_dates in ([start_date], [datetime.now(UTC).date()])


@pytest.mark.parametrize(
    ("path", "arguments", "fault"),
    [
        ("/healthz", {}, "unknown_endpoint"),
        ("/ohlcv/1m", {"symbol": "", "row_limit": 0}, "bad_symbol"),
        ("/ts/ohlcv/1m", {"field_name": "volume", "row_limit": 0}, "bad_field"),
        ("/ohlcv/1m", {"row_limit": 0}, "bad_limit"),
        ("/ohlcv/1m", {"row_limit": 5_001}, "bad_limit"),
        ("/signals/recent", {"row_limit": 2_001}, "bad_limit"),
        ("/signals/recent", {"min_abs": -0.1, "date_text": "never"}, "bad_min_abs"),
        ("/ohlcv/1m", {"date_text": "06/03/2025"}, "bad_date"),
        ("/ohlcv/1m", {"limit": 5}, "unknown arguments"),
    ],
)
def test_rejects_invalid_arguments(service, path, arguments, fault):
    with pytest.raises(ValueError, match=fault):
        service.get(path, **DAY_REQUEST | arguments)


def test_applies_endpoint_defaults_and_ignores_inapplicable_arguments(spark):
    requests = [
        {"endpoint": "/ohlcv/1s", "field_name": "nonsense", "min_abs": -1.0},
        {"endpoint": "/ts/indicators/1m", "date_text": ""},
        {"endpoint": "/ts/signals/recent"},
        {"endpoint": "/range/ohlcv/1m"},
    ]
    validated_df = endpoints.validate_requests(
        make_requests_df(spark, [{"symbol": " a", **record} for record in requests])
    )
    assert collect_sorted(
        validated_df, "status", "symbol", "bucket_date", "row_limit"
    ) == [("ok", " A", NOON.date(), limit) for limit in (100, 1_000, 100, 10)]


@pytest.mark.parametrize("path", endpoints.ENDPOINTS)
def test_bulk_results_match_single_request_results(spark, service, path):
    arguments = DAY_REQUEST | {"row_limit": 3, "range_start": at(1), "min_abs": 0.02}
    requests = [
        {"endpoint": path, **arguments},
        {"endpoint": path, **DAY_REQUEST, "row_limit": 0},
        {"endpoint": "/other", **DAY_REQUEST},
    ]
    bulk_df = service.get_all(path, make_requests_df(spark, requests)).orderBy("row_no")
    single_result = collect_sorted(service.get(path, **arguments))
    assert single_result and collect_sorted(bulk_df) == [
        (0, row_no, *row) for row_no, row in enumerate(single_result, 1)
    ]


def test_salting_hot_key_preserves_results(spark, service):
    requests_df = make_requests_df(
        spark,
        [
            {"endpoint": "/ohlcv/1m", **DAY_REQUEST, "row_limit": 1 + i % 5}
            for i in range(200)
        ],
    )
    results_df = reads.execute_requests(
        requests_df,
        endpoints.LATEST_BARS_1M,
        service.store.read(BARS_1M),
        rows_per_lane=20,
    )
    closes = [4.0, None, 2.0, 1.0]
    assert rows(results_df, "request_id", "row_no", "close") == [
        (request_id, row_no, close)
        for request_id in range(200)
        for row_no, close in enumerate(closes[: 1 + request_id % 5], 1)
    ]


def test_snapshot_uses_latest_non_null_values_within_lookback(spark):
    records = [
        bar(0, 1.0),
        bar(1, 2.0, vwap=None, volume=0.0),
        bar(2, None, volume=None, pct_change_1m=0.5),
    ]
    assert rows(
        dashboard.build_snapshot(make_stored_bars(spark, records), depth=2)
    ) == [("AAA", NOON.date(), at(2), 2.0, 0.5, None, 0.0)]
