"""End-to-end CLI tests, from landing files to exports."""

import csv
import json
from decimal import Decimal
from pathlib import Path

import pytest

from giftledger import FederalRules, cli
from giftledger.sources.catalog import CAP_ALERTS, CONTRIBUTORS, WEEKLY_RECEIPTS
from giftledger.streaming.totals import read_party_totals
from tests.support import make_filing, write_csv


@pytest.fixture
def command(spark, folder, capsys):
    """Return a CLI runner that expands ``@name`` to ``--name <folder>/name``."""

    def run_command(command_line, expected_exit_code=0):
        argv = []
        for token in command_line.format(folder=folder).split():
            argv += (
                [f"--{token[1:]}", f"{folder}/{token[1:]}"]
                if token[0] == "@"
                else [token]
            )
        assert cli.main(argv) == expected_exit_code
        captured = capsys.readouterr()
        return (
            json.loads(captured.out)
            if captured.out.startswith("{")
            else captured.out + captured.err
        )

    return run_command


def test_batch_commands(command, folder):
    rows = [
        make_filing(),
        make_filing(),
        make_filing(monetary_amount="900", contributor_first_name="Kim"),
    ]
    write_csv(f"{folder}/source/all.csv", [*rows, make_filing(fiscal_election_date="")])

    split_result = command("split @source --target {folder}/landing")
    assert split_result["metrics"] == {"2025": 3, "rescue": 1}
    assert (
        command("ingest @landing @bronze @log --encoding UTF-8")["metrics"]["rows"] == 4
    )
    assert command("transform @bronze @silver @log")["metrics"]["duplicates"] == 1
    assert set(command("clean-donors @silver @log")["checks"].values()) == {"PASS"}
    command("repair-cities @silver")
    command("repair-parties @silver")
    command("cluster @silver")
    assert command("repair-encoding @silver")["metrics"]["verdict"] == "clean"
    assert len(command("check-nulls @silver @log")["checks"]) == 3
    assert "No NULL fiscal_year" in command(
        "aggregate @silver @gold @log", expected_exit_code=1
    )

    low_cap_result = command(
        "compliance @silver @gold @log --cap 800 --approaching-floor 700"
    )
    assert low_cap_result["metrics"]["total_refund_exposure"] == "100.00"
    command("export disclosure_list @gold @target")
    exported_amounts = [
        record["total_donated_amount"]
        for file in sorted(Path(folder, "target").glob("*.csv"))
        for record in csv.DictReader(file.read_text().splitlines())
    ]
    assert exported_amounts == ["900.00", "250.00", "250.00"]
    assert "1150.00" in command("query contributions_by_party --data {folder}/silver")
    assert command("rebuild @landing @warehouse --stage bronze")["metrics"]["rows"] == 4


def test_publishing_commands(spark, command, folder, awkward_dir):
    dashboard_result = command(
        f"dashboard --silver {awkward_dir} @target --years 2024 2025 2026"
    )
    assert len(dashboard_result["metrics"]) == 27
    assert dashboard_result["metrics"]["contributions_by_year"] == 3

    command(f"publish-donors --silver {awkward_dir} @target")
    names_df = (
        CONTRIBUTORS.read(spark, f"{folder}/target").select("contributor_name").dropna()
    )
    assert names_df.distinct().collect() == [("[masked]",)]

    for _ in range(2):
        query_result = command(f"query table_summary --data {awkward_dir} @output")
        assert query_result["metrics"] == {"rows": 4}


def test_incremental_commands_end_to_end(spark, command, folder):
    for day, rows in enumerate(
        [[make_filing()], [make_filing(), make_filing(monetary_amount="3300")]]
    ):
        write_csv(f"{folder}/landing/{day}.csv", rows)
        command("stream-bronze @landing @bronze --checkpoint {folder}/1")
        command("merge @bronze @silver --since 2020-01-01")
        command("stream-contributions @bronze @silver --checkpoint {folder}/2")
        assert command("refresh-cap-status @silver @gold")["metrics"] == {
            "new_gifts": 1
        }

    assert set(command("validate @silver @log")["checks"].values()) == {"PASS"}
    initial_build_result = command("refresh-gold @silver @gold @log --since 2999-01-01")
    assert set(initial_build_result["checks"].values()) == {"PASS"}
    refresh_result = command("refresh-gold @silver @gold @log --since 2020-01-01")
    assert refresh_result["metrics"] == {"refreshed_years": [2025]}
    for checkpoint_id, stream in enumerate(
        ["party-totals", "weekly-receipts", "cap-alerts"], 3
    ):
        command(
            f"stream-{stream} @silver @gold --checkpoint {{folder}}/{checkpoint_id}"
        )
    gold_dir = f"{folder}/gold"
    assert read_party_totals(spark, gold_dir).first().total_amount == 3550
    assert WEEKLY_RECEIPTS.read(spark, gold_dir).first().contribution_count == 2
    assert CAP_ALERTS.read(spark, gold_dir).first().total_at_alert == 3550


@pytest.mark.parametrize(
    "cap, message",
    [("lots", "invalid amount value: 'lots'"), ("800", "is above the cap")],
)
def test_invalid_thresholds_are_usage_errors(capsys, cap, message):
    with pytest.raises(SystemExit):
        cli.main(f"compliance --silver s --gold g --log l --cap {cap}".split())
    assert message in capsys.readouterr().err


def test_thresholds_are_configurable_via_options():
    args = cli.parse("dashboard --silver s --target t --first-limit 1800.50".split())
    assert args.rules == FederalRules(first_limit=Decimal("1800.50"))
    assert args.years is None


def test_accepts_custom_file_lists_and_party_rules(command, folder):
    for name in ("a", "b"):
        corrupted_filing = make_filing(political_party_of_recipient=f"O?k {name}")
        write_csv(f"{folder}/landing/{name}.csv", [corrupted_filing])
    Path(folder, "party-rules").write_text(
        '[{"contains": ["k b", "O"], "label": "Oak"}]'
    )
    assert command("ingest @landing @bronze @log --files b.csv")["metrics"]["rows"] == 1
    command("party-history @bronze @silver @party-rules")
    command("merge @bronze @silver")
    assert command("repair-parties @silver @party-rules")["metrics"] == {"Oak": 1}
