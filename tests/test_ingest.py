"""Tests for ingesting landing files. The malformed lines are synthetic."""

import csv
from pathlib import Path

import pytest

from giftledger.plans import ingest
from giftledger.plans.run import ChecksFailedError
from giftledger.schemas import SOURCE_FIELDS
from giftledger.session import settings
from giftledger.sources import landing
from giftledger.sources.catalog import RAW_CONTRIBUTIONS
from giftledger.streaming.ingest import stream_bronze
from tests.support import to_multiset, make_filing, write_csv


@pytest.mark.parametrize(
    "header, expected",
    [
        ("ï»¿Political Entity", "political_entity"),
        ("\ufeff (Recipient ID) ", "recipient_id"),
        ("Fiscal/Election date", "fiscal_election_date"),
        ("Non-Monetary amount", "non_monetary_amount"),
        ("a ,;{}=\tb--c", "a_b__c"),
    ],
)
def test_normalizes_column_names(header, expected):
    assert landing.column_name(header) == expected


def test_rejects_colliding_headers(spark):
    with pytest.raises(ValueError, match="a_b"):
        landing.normalize_headers(spark.sql("SELECT 1 AS `A b`, 2 AS `a/B`"))


def test_ingestion_preserves_raw_records(run, tmp_path):
    header = ",".join(
        f"({name.replace('_', ' ').title()})" for name in SOURCE_FIELDS
    ).encode()
    lines = [
        b"\xef\xbb\xbf" + header,
        b' pad ,"a, ""b""\\",caf\xe9',
        b"",
        b"   ",
        b'#,"",back\\slash',
        b'#,"",back\\slash',
        b"long" + b"," * 26 + b"last,extra,extra",
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_bytes(b"\r\n".join(lines))
    for _ in range(2):
        result = ingest.ingest_bronze(run, str(tmp_path / "landing"), str(tmp_path))

    bronze_df = result.tables[RAW_CONTRIBUTIONS.name]
    assert result.metrics == {"rows": 4, "columns": 29}
    assert to_multiset(bronze_df.select(*SOURCE_FIELDS[:3], SOURCE_FIELDS[-1])) == {
        (" pad ", 'a, "b"\\', "café", None): 1,
        ("#", None, "back\\slash", None): 2,
        ("long", None, None, "last"): 1,
    }
    [(source_file, ingested_at)] = to_multiset(
        bronze_df.select("_source_file", "_ingested_at")
    )
    assert source_file.endswith("/landing/a.csv")
    assert ingested_at == run.started_at


def test_schema_mismatch_does_not_overwrite_table(spark, run, folder):
    write_csv(f"{folder}/good/a.csv", [make_filing()])
    ingest.ingest_bronze(run, f"{folder}/good", folder)
    Path(folder, "bad.csv").write_text("one,two\n1,2\n3,4\n")
    with pytest.raises(ChecksFailedError, match="columns"):
        ingest.ingest_bronze(run, f"{folder}/bad.csv", folder)
    assert RAW_CONTRIBUTIONS.read(spark, folder).count() == 1


def test_split_by_year_preserves_values_and_rescues_invalid_dates(spark, folder):
    name = ' Côté, "Sam"\\ '
    dates = ["2025-04-28", "2025-4-7", "0025-01-01"]
    dates += ["2025-02-30", "28/04/2025", " 2025-04-28", None]
    write_csv(f"{folder}/earlier.csv", [make_filing(fiscal_election_date="1999-01-01")])
    write_csv(
        f"{folder}/all.csv",
        [make_filing(fiscal_election_date=d, contributor_name=name) for d in dates],
    )
    for source_file in ("earlier.csv", "all.csv"):
        result = ingest.split_by_year(spark, f"{folder}/{source_file}", f"{folder}/out")

    assert dict(result.tables["manifest"].collect()) == {
        "2025": 2,
        "0025": 1,
        "rescue": 4,
    }
    output_records = [
        record
        for file in Path(folder, "out").glob("bucket=*/*.csv")
        for record in csv.DictReader(file.read_text("utf-8").splitlines())
    ]
    source_records = csv.DictReader(
        Path(folder, "all.csv").read_text("latin-1").splitlines()
    )
    assert sorted(output_records, key=str) == sorted(source_records, key=str)


def test_split_by_year_does_not_overwrite_directory_with_unrelated_files(spark, folder):
    write_csv(f"{folder}/data/all.csv", [make_filing()])
    with pytest.raises(FileExistsError):
        ingest.split_by_year(spark, f"{folder}/data/all.csv", f"{folder}/data")
    assert Path(folder, "data", "all.csv").exists()


@pytest.mark.parametrize("job", ["batch", "split", "stream"])
def test_parses_one_record_per_line_with_control_characters(spark, run, tmp_path, job):
    header = ",".join(SOURCE_FIELDS).encode()
    lines = [header, b"\t", b" \x01 ", b"  ", b"", b'"x\ry",z', b"bare\rreturn", header]
    lines.append(b"last" + b"," * 26 + b'"ends\r"')
    source_dir = tmp_path / "landing"
    folder = str(tmp_path)
    source_dir.mkdir()
    for name, line_ending in (("unix.csv", b"\n"), ("windows.csv", b"\r\n")):
        (source_dir / name).write_bytes(line_ending.join([*lines, b""]))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        if job == "batch":
            ingest.ingest_bronze(run, str(source_dir), folder)
        elif job == "stream":
            stream_bronze(
                spark, str(source_dir), folder, f"{folder}/checkpoint"
            ).awaitTermination()
        else:
            manifest_df = ingest.split_by_year(
                spark, str(source_dir), f"{folder}/out"
            ).tables["manifest"]
            assert manifest_df.collect() == [("rescue", 12)]
            ingest.ingest_bronze(run, f"{folder}/out", folder, "UTF-8")
    bronze_df = RAW_CONTRIBUTIONS.read(spark, folder)
    assert to_multiset(bronze_df.select(*SOURCE_FIELDS[:2], SOURCE_FIELDS[-1])) == {
        ("\t", None, None): 2,
        (" \x01 ", None, None): 2,
        ("x\ry", "z", None): 2,
        ("bare\rreturn", None, None): 2,
        (*SOURCE_FIELDS[:2], SOURCE_FIELDS[-1]): 2,
        ("last", None, "ends\r"): 2,
    }


def test_ingests_only_listed_files(spark, run, folder):
    dates = [f"{year}-01-01" for year in (2024, 2025, 2026)]
    write_csv(
        f"{folder}/all.csv",
        [make_filing(fiscal_election_date=d, recipient=" é") for d in dates],
    )
    ingest.split_by_year(spark, f"{folder}/all.csv", f"{folder}/out")
    for years, expected in (
        ([2026, 2025, 2025], dates[1:]),
        ([2024], dates[:1]),
        ([1999], []),
    ):
        source_files = ingest.files_of_years(spark, f"{folder}/out", years)
        bronze_df = ingest.ingest_bronze(run, source_files, folder, "UTF-8").tables[
            RAW_CONTRIBUTIONS.name
        ]
        actual = to_multiset(bronze_df.select("fiscal_election_date", "recipient"))
        assert actual == {(day, " é"): 1 for day in expected}
