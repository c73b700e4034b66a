"""Tests for fetching from the review service, using fake HTTP responses."""

import json
from dataclasses import dataclass
from functools import partial
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl
from uuid import uuid4

import pytest

from reviewlake import cli, names
from reviewlake.plans.ingest import ingest
from reviewlake.plans.options import LoadOptions
from reviewlake.sources import http
from reviewlake.sources.live import fetch_listings, plan_listings
from tests.rows import SHOP, day_timestamp, page, product, response, review
from tests.support import Stopped, assert_same_rows, collect_tuples


@dataclass(frozen=True)
class FakeNetwork:
    """Serves three pages per merchant. Logs requests to files because it runs in Python workers."""

    log: Path
    unreachable: tuple[str, ...] = ()

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        path = urlsplit(url).path
        params = dict(parse_qsl(urlsplit(url).query))
        (self.log / uuid4().hex).write_text(json.dumps({"timeout": timeout} | params))
        if params.get("product_sku", params.get("page")) in self.unreachable:
            raise TimeoutError
        if path == "/api/products/ratings":
            return 200, response(0, params["product_sku"], 4.5)["body"]
        assert path == "/api/reviews/all"
        page_number = int(params["page"])
        review_doc = review(
            "u", product("A&B é"), product(f"P{page_number}"), rating=page_number
        )
        return 200, page(0, review_doc, total=3)["body"]


@pytest.fixture
def fetch(spark, inputs, tmp_path_factory):
    def run_fetch(merchants=(SHOP,), unreachable=(), **options):
        network = FakeNetwork(tmp_path_factory.mktemp("requests"), unreachable)
        service = http.HttpService(
            "https://reviews.example/api/", 2, retry_delays=(), get=network
        )
        listings = plan_listings(spark, 7, merchants, **options)
        result = fetch_listings(listings, service, inputs, chunk_requests=2)
        return result, [json.loads(file.read_text()) for file in network.log.iterdir()]

    return run_fetch


def get_request_param_values(requests: list[dict], parameter: str) -> list[str]:
    return sorted(request[parameter] for request in requests if parameter in request)


def test_fetches_first_page_and_looks_up_its_skus_by_default(fetch):
    _, requests = fetch(merchants=[SHOP, "other"])
    assert get_request_param_values(requests, "page") == ["1", "1"]
    assert get_request_param_values(requests, "product_sku") == [
        "A&B é",
        "A&B é",
        "P1",
        "P1",
    ]
    assert get_request_param_values(requests, "timeout") == [30] * 6
    assert not get_request_param_values(
        requests, "since"
    ) and not get_request_param_values(requests, "since_period")


def test_options_are_sent_as_query_parameters(fetch):
    _, requests = fetch(
        max_pages=2,
        period_days=30,
        since=day_timestamp(1).date(),
        until=day_timestamp(9).date(),
    )
    assert get_request_param_values(requests, "page") == ["1", "2"]
    assert get_request_param_values(requests, "since") + get_request_param_values(
        requests, "until"
    ) == [
        *["2024-01-01"] * 2,
        *["2024-01-09"] * 2,
    ]
    assert get_request_param_values(requests, "product_sku") == ["A&B é", "P1", "P2"]
    assert get_request_param_values(requests, "since_period") == ["30days"] * 3


def test_pagination_stops_at_last_page_and_lookups_can_be_disabled(fetch):
    _, requests = fetch(max_pages=100, include_ratings=False)
    assert (
        get_request_param_values(requests, "page") == ["1", "2", "3"]
        and len(requests) == 3
    )


def test_failures_are_recorded_and_rerun_skips_successful_requests(
    fetch, inputs, warehouse
):
    result, _ = fetch(max_pages=3, unreachable=("3", "P1"))
    assert collect_tuples(result.missing_pages) == [(7, SHOP, 3)]
    assert_same_rows(
        result.outcomes.select("endpoint", "outcome", "replies"),
        [
            (endpoint, outcome, response_count)
            for endpoint in ("reviews/all", "products/ratings")
            for outcome, response_count in (("ok", 2), ("transport_error", 1))
        ],
    )
    _, requests = fetch(max_pages=3)
    assert get_request_param_values(requests, "page") + get_request_param_values(
        requests, "product_sku"
    ) == ["3", "P1", "P3"]

    pages_df = inputs.read("review_pages")
    responses_df = inputs.read("rating_responses")
    assert collect_tuples(pages_df.orderBy("fetch_id").select("page")) == [
        (1,),
        (2,),
        (3,),
        (3,),
    ]
    assert responses_df.select("response_id").distinct().count() == 5
    ingest(warehouse, pages_df, responses_df, LoadOptions())
    assert collect_tuples(
        warehouse.read(names.REVIEWS).select("service__rating__rating")
    ) == [(3,)]
    assert warehouse.read(names.CATALOG).count() == 4


def test_rerun_after_crash_resends_only_last_chunk(fetch, inputs, monkeypatch):
    original_land, landed_tables = inputs.land, []

    def land_with_crash(table, responses):
        if landed_tables.count("rating_responses") == 1:
            raise Stopped
        original_land(table, responses)
        landed_tables.append(table)

    with monkeypatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(inputs, "land", land_with_crash)
        fetch(max_pages=3)
    _, requests = fetch(max_pages=3)
    assert get_request_param_values(requests, "page") + get_request_param_values(
        requests, "product_sku"
    ) == ["P2", "P3"]


def test_fetch_command_fails_until_all_planned_pages_are_fetched(
    inputs, tmp_path, monkeypatch
):
    command = [
        "fetch",
        "--base-url",
        "https://reviews.example/api",
        "--landing",
        inputs.location,
    ]
    command += [
        "--merchant",
        SHOP,
        "--load-id",
        "1",
        "--max-pages",
        "2",
        "--no-include-ratings",
    ]
    args = cli.build_parser().parse_args([*command, "--connections", "2"])
    for unreachable, exit_code in [(("2",), 1), ((), 0)]:
        network = FakeNetwork(tmp_path, unreachable)
        service_factory = partial(http.HttpService, retry_delays=(), get=network)
        monkeypatch.setattr(cli, "HttpService", service_factory)
        assert args.command(args) == exit_code


@pytest.mark.parametrize(
    ("statuses", "final"),
    [([503, 429, 200], 200), ([404], 404), ([500, 500, 500], 500)],
)
def test_only_transient_failures_are_retried(monkeypatch, statuses, final):
    remaining_statuses = list(statuses)

    def fake_urlopen(request, timeout):
        status = remaining_statuses.pop(0)
        body = BytesIO("réponse".encode())
        if status >= 400:
            raise HTTPError(request.full_url, status, "", {}, body)
        return addinfourl(body, {}, request.full_url, status)

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    service = http.HttpService("https://reviews.example", retry_delays=(0, 0))
    assert service.fetch("https://reviews.example/x")[1:] == (final, "réponse")
    assert not remaining_statuses
