"""Test the end-to-end pipeline, its quality gate and the CLI."""

from datetime import date

import pytest

from reviewlake import cli, names
from reviewlake.plans.options import LoadOptions
from reviewlake.plans.runs import run_for_all_merchants, run_for_merchant
from reviewlake.sources.folder import DataFolder
from tests.rows import SHOP, delivery, page, product, response, review
from tests.support import (
    assert_same_rows,
    snapshot_warehouse,
    expect_crash_before_commit,
    collect_tuples,
)

TODAY = date(2024, 1, 31)


def get_non_passing_checks(report_df):
    return collect_tuples(
        report_df.filter("status != 'pass'").select(
            "column_name", "check_name", "status"
        )
    )


def test_report_is_published_on_warning_and_dropped_on_error(warehouse, inputs):
    responses_df = inputs.add("rating_responses", response(1, "A", 4.5))
    pages_df = inputs.add(
        "review_pages", page(1, review("u", product("A"), product("unrated", 4)))
    )
    result = run_for_merchant(warehouse, SHOP, pages_df, responses_df, today=TODAY)
    assert result.checks.passed and result.checks.report.count() == 32
    assert get_non_passing_checks(result.checks.report) == [
        ("product__sku", "relationships", "warn")
    ]
    assert collect_tuples(result.report) == [
        (1, "A", "Mug", 1, 5.0),
        (2, "unrated", "Mug", 1, 4.0),
    ]

    pages_df = inputs.add(
        "review_pages", page(2, review("u", product("A"), updated=32))
    )
    result = run_for_merchant(warehouse, SHOP, pages_df, responses_df, today=TODAY)
    assert not result.checks.passed and result.report is None
    assert not warehouse.snapshot().has(names.TOP_PRODUCTS_REPORT)
    assert get_non_passing_checks(warehouse.read(names.QUALITY_REPORT)) == [
        ("last_updated_date", "no_future_dates", "error")
    ]
    assert result.summary.count() == 1


def test_rerun_after_post_load_crash_does_not_append_duplicates(warehouse, inputs):
    pages_df = inputs.add("review_pages", page(1, review("u", product("A"))))
    options = LoadOptions("append", include_ratings=False, batch_id="week 1")
    with expect_crash_before_commit(2):
        run_for_merchant(warehouse, SHOP, pages_df, None, options, TODAY)
    post_load_snapshot = snapshot_warehouse(warehouse)
    assert names.PRODUCT_SUMMARY not in post_load_snapshot
    result = run_for_merchant(warehouse, SHOP, pages_df, None, options, TODAY)
    assert post_load_snapshot.items() <= snapshot_warehouse(warehouse).items()
    assert collect_tuples(result.report) == [(1, "A", "Mug", 1, 5.0)]


def test_quality_gate_is_evaluated_per_merchant(warehouse, inputs):
    reviews = {
        "good": review("u", product("A"), merchant="good"),
        "warned": review("u", product("unrated"), merchant="warned"),
        "bad catalog": review("u", product("A"), merchant="bad catalog"),
        "bad service": review("u", product("A"), merchant="bad service", rating=9),
        "foreign service": review("u", product("A"), merchant="good", rating=9),
        "foreign product": review("u", product("A", 9), merchant="good"),
    }
    pages_df = inputs.add(
        "review_pages",
        *(
            page(i, doc, request_merchant=merchant)
            for i, (merchant, doc) in enumerate(reviews.items())
        ),
        page(10, request_merchant="no reviews"),
        page(11, request_merchant="unreadable", http_status=500),
    )
    responses_df = inputs.add(
        "rating_responses",
        response(1, "A", 4, request_merchant="good"),
        response(2, "A", 86, request_merchant="bad catalog"),
    )
    result_df = run_for_all_merchants(warehouse, pages_df, responses_df, today=TODAY)
    assert_same_rows(
        result_df.select("merchant_id", "passed", "product_sku"),
        [
            ("good", True, "A"),
            ("warned", True, "unrated"),
            ("bad catalog", False, None),
            ("bad service", False, None),
            ("foreign service", True, None),
            ("foreign product", False, None),
            ("no reviews", True, None),
        ],
    )
    assert warehouse.read(names.QUALITY_REPORT).count() == 7 * 32
    assert warehouse.read(names.TOP_PRODUCTS_REPORT).count() == 2
    summary_df = warehouse.read(names.PRODUCT_SUMMARY).filter("merchant_id = 'good'")
    assert collect_tuples(summary_df.select("catalog_rating", "positive_reviews")) == [
        (4.0, 1)
    ]


def test_run_command_prints_report_or_fails_quality_gate(warehouse, inputs, capsys):
    valid_review = review("u", product("TEAPOT"))
    invalid_review = review("v", product("TEAPOT", 9))
    inputs.add("review_pages", page(1, valid_review), page(2, invalid_review, load=2))
    command = ["run", "--landing", inputs.location, "--warehouse", warehouse.location]
    command += ["--merchant", SHOP, "--no-include-ratings"]
    assert cli.main([*command, "--load-id", "1"]) == 0
    stdout = capsys.readouterr().out
    assert (
        "rows_written" in stdout
        and "reviews__products" in stdout
        and "TEAPOT" in stdout
    )
    assert cli.main(command) == 1
    stdout = capsys.readouterr().out
    assert "accepted_values" in stdout and "TEAPOT" not in stdout


def test_pipeline_stages_run_as_separate_commands(warehouse, inputs):
    inputs.add("review_pages", page(1, review("u", product("A"), updated=2)))
    inputs.add("rating_responses", response(1, "A", 4))
    warehouse_args = ["--warehouse", warehouse.location]
    with pytest.raises(SystemExit, match="batch_id"):
        cli.main(
            ["load", *warehouse_args, "--landing", inputs.location, "--mode", "append"]
        )
    assert cli.main(["load", *warehouse_args, "--landing", inputs.location]) == 0
    assert cli.main(["build", *warehouse_args, "--merchant", SHOP]) == 0
    assert collect_tuples(
        warehouse.read(names.PRODUCT_SUMMARY).select("rating_delta")
    ) == [(1.0,)]
    assert cli.main(["check", *warehouse_args]) == 0
    assert cli.main(["check", *warehouse_args, "--today", "2024-01-01"]) == 1


def test_stream_command_processes_only_new_files(warehouse, inputs):
    command = ["stream", "lookup-queue", "--data", inputs.location]
    for i, sku in enumerate("AB"):
        inputs.add("review_docs", delivery(i, review("u", product("A"), product(sku))))
        assert cli.main([*command, "--warehouse", warehouse.location]) == 0
    assert_same_rows(
        warehouse.read(names.LOOKUP_QUEUE), [(1, SHOP, "A"), (1, SHOP, "B")]
    )


def test_cli_streams_have_unique_job_names(spark, data_dirs):
    jobs = [
        build_job(DataFolder(spark, data_dirs["empty"]))
        for build_job in cli.STREAMS.values()
    ]
    assert len({job.name for job in jobs}) == len(jobs)


def test_query_command_writes_result_to_parquet(spark, inputs, tmp_path):
    inputs.add("bronze_product_ratings", {"_row_id": "r", "sku": "A", "rating": 9.0})
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "query",
            "check_rating_range",
            "--data",
            inputs.location,
            "--output",
            output_path,
        ]
    )
    assert collect_tuples(spark.read.parquet(output_path)) == [("r", "A", 9.0)]


def test_cli_defaults_and_flags(capsys):
    parse = cli.build_parser().parse_args
    fetch_cmd = [
        "fetch",
        "--base-url",
        "x",
        "--landing",
        "l",
        "--merchant",
        "m",
        "--load-id",
        "1",
    ]
    args = parse(fetch_cmd)
    assert (args.max_pages, args.include_ratings, args.period_days) == (1, True, None)
    args = parse(
        [*fetch_cmd, "--max-pages", "5", "--period-days", "30", "--since", "2024-01-31"]
    )
    assert (args.max_pages, args.period_days, args.since, args.until) == (
        5,
        30,
        TODAY,
        None,
    )
    run_cmd = ["run", "--landing", "l", "--warehouse", "w", "--merchant", "m"]
    assert parse(run_cmd).mode == "merge"
    with pytest.raises(SystemExit):
        parse([*run_cmd, "--mode", "upsert"])
    assert cli.main(["list"]) == 0
    assert "product_summary: " in capsys.readouterr().out
