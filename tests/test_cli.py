import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    demand_row,
    api_record,
    hour,
    page_body,
    page_row,
    period,
    region_row,
    collect_sorted_tuples,
    feed_row,
    write_inputs,
)
from wattbook.cli import build_parser, main
from wattbook.queries.catalog import read_only_queries, get_docstring_summary
from wattbook.schemas import DEMAND_FEED, FUEL_FEED
from wattbook.sources.store import Store


def test_commands_run_end_to_end_from_pages_and_feeds_to_report(
    spark, store, tmp_path, capsys
):
    inputs = write_inputs(
        tmp_path / "inputs",
        grid_regions=[region_row()],
        api_pages=[
            page_row(page_body([api_record(0, "4711")])),
            page_row(
                page_body([api_record(0, "11", "SUN")], total="9"), dataset="fuelmix"
            ),
        ],
        demand_feed=[feed_row(1, period(1), "5000")],
        fuel_feed=[feed_row(1, period(1), "0", "NG")],
    )

    def run_cli(command: str, *options: str, root: str = store.root) -> int:
        return main(
            [command, "--store", root, "--code-version", "abc", *options], spark
        )

    assert run_cli("ingest", "--inputs", inputs) == 1
    assert run_cli("transform") == run_cli("derive") == run_cli("repair") == 0
    assert (
        run_cli("load", "--inputs", inputs, "--first", period(0), "--last", period(1))
        == 0
    )
    assert run_cli("report", "--inputs", inputs, "--out", str(tmp_path / "report")) == 0
    assert collect_sorted_tuples(
        store.metrics.read(), "net_load_mwh", "ramp_mwh_per_h"
    ) == [(4700, None), (5000, 300)]
    assert set(collect_sorted_tuples(store.ledger.read(), "git_sha")) == {("abc",)}

    rebuilt_root = str(tmp_path / "copy")
    assert (
        run_cli("rebuild", "--bronze", f"{store.root}/bronze", root=rebuilt_root) == 0
    )
    assert collect_sorted_tuples(
        Store(spark, rebuilt_root).metrics.read()
    ) == collect_sorted_tuples(store.metrics.read())

    capsys.readouterr()
    assert (
        run_cli("checksum", "demand_hourly")
        == run_cli("compact")
        == run_cli("checksum", "demand_hourly")
        == 0
    )
    before, *_, after = capsys.readouterr().out.splitlines()
    assert before == after and before.startswith("demand_hourly 2 ")
    assert run_cli("superseded") == 0
    superseded_paths = [Path(line) for line in capsys.readouterr().out.splitlines()]
    assert [(path.parent.name, path.name[:10]) for path in superseded_paths] == [
        *(
            (table, f"v00000000{version}")
            for table in ("demand_hourly", "fuelmix_hourly")
            for version in (1, 2)
        ),
        ("metrics_hourly", "v000000001"),
    ]
    assert run_cli("sql", "SELECT min(demand_mwh) FROM demand_hourly") == 0
    assert "4711" in capsys.readouterr().out
    assert (
        run_cli("sql", "DELETE FROM demand_hourly")
        == run_cli("checksum", "demand")
        == 2
    )
    assert run_cli("pack") == run_cli("history", "--inputs", inputs) == 0
    assert store.history.read().count() == 2


def read_csv_rows(folder: Path) -> list[dict]:
    return [
        row
        for file in sorted(folder.glob("*.csv"))
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_predefined_queries_read_refreshed_tables(spark, store, tmp_path, capsys):
    inputs = write_inputs(
        tmp_path / "inputs",
        grid_regions=[region_row("NORTH"), region_row("SOUTH")],
        demand_feed=[
            feed_row(1, period(-24), "2000"),
            feed_row(2, period(0), "3000"),
            feed_row(3, region="SOUTH"),
        ],
    )

    def run_cli(*args: str) -> int:
        return main([*args, "--store", store.root, "--inputs", inputs], spark)

    assert (
        run_cli(
            "refresh", "--now", hour(5).isoformat(), "--out", str(tmp_path / "report")
        )
        == 0
    )
    capsys.readouterr()
    assert (
        run_cli(
            "query",
            "findings_text",
            "--days",
            "2024-11-01",
            "2024-11-01",
            "--regions",
            "NORTH",
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "North Vale averaged 3.0 GWh, up 50.0% on the preceding period" in stdout
        and "South" not in stdout
    )

    assert (
        run_cli(
            "query",
            "export_daily_csv",
            "--preset",
            "all",
            "--out",
            str(tmp_path / "daily"),
        )
        == 0
    )
    assert sorted(
        row["avg_demand_mwh"] for row in read_csv_rows(tmp_path / "daily")
    ) == ["100", "2000", "3000"]
    assert run_cli("query", "coverage_gaps", "--out", str(tmp_path / "gaps")) == 0
    assert [row["missing_hours"] for row in read_csv_rows(tmp_path / "gaps")] == ["23"]
    assert (
        run_cli("query", "coverage", "--preset", "7d")
        == run_cli("query", "export_daily_csv")
        == 2
    )
    assert [
        run_cli("query", "trend_pivot"),
        run_cli("query", "trend_pivot", "--regions", "NORTH"),
    ] == [2, 0]


def test_metrics_stream_reads_from_feed_folders(spark, store, tmp_path):
    for spec, row in (
        (DEMAND_FEED, feed_row(1, value="50")),
        (FUEL_FEED, feed_row(1, value="20", kind="WND")),
    ):
        folder = tmp_path / "inputs" / f"{spec.name}.parquet"
        folder.mkdir(parents=True)
        pq.write_table(make_arrow_table(spec, [row]), folder / "first.parquet")
    stream_args = ["stream", "metrics", "--store", store.root]
    assert main(stream_args, spark) == 2
    assert main([*stream_args, "--inputs", str(tmp_path / "inputs")], spark) == 0
    assert collect_sorted_tuples(store.metrics.read()) == [
        ("NORTH", hour(0), 1.0, 30, None)
    ]


def test_help_lists_read_only_queries(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    query_names = [
        line.split()[0]
        for line in capsys.readouterr().out.partition("queries:\n")[2].splitlines()
    ]
    assert {"duck_day", "coverage_gaps", "trace_to_bronze"} < set(query_names)
    assert not {"upsert_demand", "ingest_pages", "open_tables"} & set(query_names)


def test_docs_list_every_query_with_its_summary():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in read_only_queries().items()
        if f"`{name}` | {get_docstring_summary(query)}" not in docs_text
    ] == []


def test_invalid_commands_fail_without_writing(spark, tiny, store, tmp_path):
    load_args = ["load", "--store", store.root, "--inputs", tiny, "--last", period()]
    with pytest.raises(SystemExit):
        main([*load_args, "--first", "2024-10-01"], spark)
    assert main([*load_args, "--first", period(1)], spark) == 2
    assert (
        main(
            ["ingest", "--store", store.root, "--inputs", str(tmp_path / "nowhere")],
            spark,
        )
        == 2
    )
    assert (
        main(
            ["derive", "--store", store.root, "--base", str(tmp_path / "nowhere")],
            spark,
        )
        == 2
    )
    assert (
        main(
            [
                "report",
                "--store",
                store.root,
                "--inputs",
                tiny,
                "--out",
                str(tmp_path / "report"),
            ],
            spark,
        )
        == 2
    )
    assert list(tmp_path.iterdir()) == []


def test_maintenance_gap_repair_and_forecast_commands(spark, store, tmp_path, capsys):
    inputs = write_inputs(
        tmp_path / "inputs",
        grid_regions=[region_row()],
        demand_hourly=[demand_row(0, 100), demand_row(3, 100)],
        demand_feed=[feed_row(1, period(1)), feed_row(2, period(24), "80")],
    )

    def run_cli(*args: str) -> int:
        return main([*args, "--store", store.root, "--base", inputs], spark)

    assert (
        run_cli("fill-gaps", "--inputs", inputs)
        == run_cli("stream", "--sweep-every", "1")
        == 0
    )
    assert collect_sorted_tuples(store.refetch_windows.read()) == [
        ("demand", "NORTH", hour(2), hour(2), 1)
    ]
    assert run_cli("compact-logs", "--open-from", "9999-01-01") == 0
    assert "run_ledger: 2 files before, 1 after" in capsys.readouterr().out
    assert (
        run_cli("outlook", "--inputs", inputs)
        == run_cli("scorecard", "--inputs", inputs, "--out", f"{tmp_path}/out")
        == 0
    )
    assert {row["naive_error_pct"] for row in read_csv_rows(tmp_path / "out")} == {
        "",
        "25.0",
    }
    assert run_cli("scorecard", "--inputs", inputs, "--origin", period(0)) == 2
