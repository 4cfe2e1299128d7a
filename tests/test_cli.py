"""End-to-end CLI tests covering the warehouse lifecycle."""

import json
import re
from pathlib import Path

import pytest

from adtally.cli import build_parser, main
from adtally.commands import COMMANDS
from adtally.plans import index
from adtally.sources.jdbc import JdbcTable
from tests.support import (
    event,
    make_fact_row,
    facts,
    records,
    create_requests_df,
    typed_events,
)


@pytest.fixture
def adtally(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@`` to ``tmp_path`` and parses stdout as JSON lines."""

    def run_cli(command_line):
        main([arg.replace("@", str(tmp_path)) for arg in command_line.split()], spark)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


@pytest.mark.parametrize(
    "name", [command.__name__.replace("_", "-") for command in COMMANDS]
)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert f"adtally {name}" in capsys.readouterr().out


def test_parser_resolves_every_query_by_name():
    parser = build_parser()
    for name, query in index.queries().items():
        assert (
            parser.parse_args(["query", name, "--data-dir", "tables"]).function is query
        )


def test_docs_list_every_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE) == list(
        index.queries()
    )


def test_report_raises_for_missing_warehouse(adtally):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        adtally("report --warehouse @/typo")


def test_run_builds_report_from_request_files(adtally, tmp_path):
    (tmp_path / "requests").mkdir()
    body = [
        event(timestamp="2026-06-01T10:00:00Z"),
        event("win", timestamp="2026-06-02", clearing_price_cpm=4),
    ]
    (tmp_path / "requests" / "one.json").write_text(json.dumps(body, indent=2))
    (row,) = adtally(
        "run --requests @/requests --format json --topic-dir @/topics --warehouse @/w --load one"
    )
    assert (row["campaign_id"], row["spend_usd"], row["win_rate"]) == ("c", 0.004, 1.0)
    for source in ("rollup", "facts"):
        (row,) = adtally(
            f"report --warehouse @/w --campaign c --date-to 2026-06-01 --source {source}"
        )
        assert (row["impressions"], row["wins"]) == (1, 0)
    assert adtally("query event_count --data-dir @/w") == [{"row_count": 2}]


def test_worker_drains_synthetic_event_backlog(adtally):
    path_args = "--topic-dir @/topics --warehouse @/w"
    assert adtally("synth --topic-dir @/topics --campaigns a b --count 50") == [
        {"produced": 50}
    ]
    assert sum(row["backlog"] for row in adtally(f"backlog {path_args}")) == 50
    assert adtally(f"worker {path_args} --batch-limit 30") == [{"rows_written": 50}]
    assert adtally("compact-files --warehouse @/w")[0]["load_metrics"] > 1
    assert sum(row["backlog"] for row in adtally(f"backlog {path_args}")) == 0
    adtally("live --topic-dir @/topics --table report --path @/live")
    live_report = adtally("show --path @/live --table report")
    warehouse_report = adtally("report --warehouse @/w")
    assert {row["campaign_id"]: row["ctr"] for row in live_report} == {
        row["campaign_id"]: row["ctr"] for row in warehouse_report
    }


def test_ingestion_commands_load_each_input_type(spark, adtally, tmp_path):
    create_requests_df(spark, [[event()] * 2]).write.parquet(str(tmp_path / "requests"))
    typed_events(spark, [event(event_id="a")] * 3).write.parquet(
        str(tmp_path / "events")
    )
    records(spark, [event(), None]).write.parquet(str(tmp_path / "records"))
    assert (
        adtally(
            "ingest --requests @/requests --topic-dir @/t --warehouse @/w --load one"
        )[0]["produced"]
        == 2
    )
    assert adtally(
        "ingest-stream --requests @/requests --topic-dir @/t --warehouse @/w"
    ) == [{"rows_written": 2}]
    assert adtally("publish --events @/events --topic-dir @/t --load two") == [
        {"produced": 3}
    ]
    assert adtally("dedupe-stream --events @/events --warehouse @/w") == [
        {"rows_written": 1}
    ]
    assert (
        adtally("land --records @/records --warehouse @/w --load three")[0]["written"]
        == 1
    )


def test_maintenance_commands_on_migrated_warehouse(spark, adtally, tmp_path):
    facts(
        spark,
        [
            make_fact_row(event_id="a"),
            make_fact_row(event_id="a"),
            make_fact_row(event_id="b"),
        ],
    ).write.parquet(str(tmp_path / "facts"))
    typed_events(spark, [event("click", event_id="b")]).write.parquet(
        str(tmp_path / "events")
    )

    def get_report_counts():
        (row,) = adtally("report --warehouse @/w")
        return row["impressions"], row["clicks"]

    assert (
        adtally("migrate --facts @/facts --warehouse @/w --load old")[0]["facts"] == 3
    )
    assert adtally("dedupe --warehouse @/w --load copies") == [{"rows_removed": 1}]
    adtally("upsert --events @/events --warehouse @/w --load corrections")
    assert get_report_counts() == (1, 1)
    jdbc_table = JdbcTable.embedded(spark, str(tmp_path))
    for rows_written in (2, 0):
        assert adtally(
            f"export --warehouse @/w --url {jdbc_table.url} --load march"
        ) == [{"rows_written": rows_written}]
    assert adtally(f"import-facts --warehouse @/copy --url {jdbc_table.url}") == [
        {"2026-03-10": "new"}
    ]
    with pytest.raises(SystemExit, match="--output"):
        adtally("scan --warehouse @/copy --max-rows 1")
    adtally("merge --events @/events --warehouse @/w --load mistake")
    assert get_report_counts() == (1, 2)
    adtally("rebuild --warehouse @/w --date-from 2026-03-01 --date-to 2026-03-31")
    for command in (
        "compact-rollup --warehouse @/w",
        "compact-table --path @/w/ad_events",
    ):
        assert adtally(command) == [{"added": 0, "removed": 0}]
    assert adtally("expire --warehouse @/w --cutoff 2026-04-01") == [
        {"rows_removed": 2}
    ]
    assert (adtally("scan --warehouse @/w"), get_report_counts()) == ([], (1, 1))
    assert adtally("unused --warehouse @/w") != [[]]


def test_worker_catalog_writes_are_visible_to_spark_sql(spark, adtally, tmp_path):
    facts(spark, [make_fact_row()] * 2).write.parquet(str(tmp_path / "facts"))
    records(spark, [event(), None, event("click"), event()]).write.parquet(
        str(tmp_path / "records")
    )
    catalog_args = "--warehouse @/o'clock --database ads"
    for rows_written in (3, 0):
        adtally(f"create-tables {catalog_args} --facts @/facts")
        (counts,) = adtally(
            f"worker {catalog_args} --records @/records --batch-limit 2"
        )
        assert counts == {"rows_written": rows_written, "table_total": 5}
        adtally(f"compact-catalog {catalog_args}")
    assert (
        spark.sql("SHOW PARTITIONS ads.ad_events").first()[0] == "event_date=2026-03-10"
    )
    statements = {
        "facts": (
            "SELECT sum(is_impression), sum(is_click) FROM ads.ad_events",
            (4, 1),
        ),
        "rollup": ("SELECT impressions, clicks FROM ads.campaign_daily", (2, 1)),
    }
    for source, (statement, expected) in statements.items():
        (row,) = adtally(f"report {catalog_args} --source {source}")
        assert (
            spark.sql(statement).collect()
            == [(row["impressions"], row["clicks"])]
            == [expected]
        )


def test_worker_and_report_support_external_database(spark, adtally, tmp_path):
    records(spark, [event(), None, event("click")]).write.parquet(
        str(tmp_path / "records")
    )
    url = JdbcTable.embedded(spark, str(tmp_path)).url
    assert adtally(f"worker --warehouse @/w --records @/records --url {url}") == [
        {"rows_written": 2, "table_total": 2}
    ]
    assert [
        row["ctr"] for row in adtally(f"report-external --url {url} --campaign c")
    ] == [1.0]
    assert adtally("status --warehouse @/w")[0]["quarantine"] == 1
