"""Helpers for building test tables and comparing results. All people and parties are fictional."""

import csv
import io
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from giftledger import Star
from giftledger.schemas import SOURCE_FIELDS
from giftledger.sources.catalog import (
    CONTRIBUTIONS,
    CONTRIBUTORS,
    ELECTORAL_EVENTS,
    RECIPIENTS,
)

RECIPIENT_ROWS = [
    dict(
        zip(
            (
                "recipient_id",
                "political_party",
                "political_entity",
                "electoral_district",
            ),
            values,
        )
    )
    for values in [
        (1, "Oak", "Registered parties", None),
        (2, "Oak", "Candidates", "North"),
        (3, "Elm", "Candidates", "North"),
        (4, None, "Candidates", "South"),
        (5, "Oak", "Registered associations", "South"),
    ]
]
EVENT_ROWS = [
    (f"e{year}", None, date(year, 12, 31), year) for year in range(2020, 2028)
]

_ids = count(1)


def load_timestamp(day):
    return datetime(2026, 1, day, tzinfo=UTC)


def make_gift(donor_key, amount, year=2025, to=1, load=1, **overrides):
    """Build a contribution fact row. ``year=None`` produces an event key with no matching event."""
    monetary_amount = None if amount is None else Decimal(amount)
    return {
        "contribution_id": next(_ids),
        "recipient_id": to,
        "contributor_key": donor_key,
        "electoral_event_key": f"e{year}",
        "contribution_received_date": date(2025, 6, 1),
        "monetary_amount": monetary_amount,
        "total_amount": monetary_amount or Decimal(0),
        "_source_file": "a.csv",
        "_ingested_at": load_timestamp(load),
    } | overrides


def make_donor(key, **fields):
    """Build a donor row. Pass field names without the ``contributor_`` prefix."""
    return {
        f"contributor_{name}": value for name, value in {"key": key, **fields}.items()
    }


def make_filing(load=1, **overrides):
    """Build a valid bronze row, with optional field overrides."""
    return {
        "political_entity": "Candidates",
        "recipient_id": "2",
        "political_party_of_recipient": "Oak",
        "fiscal_election_date": "2025-12-31",
        "contributor_name": "Doe, Sam",
        "contributor_last_name": "Doe",
        "contributor_first_name": "Sam",
        "contributor_postal_code": "k0k 0k0",
        "contribution_received_date": "2025-04-07",
        "monetary_amount": "250.00",
        "_source_file": f"{load}.csv",
        "_ingested_at": load_timestamp(load),
    } | overrides


def make_arrow_table(ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark, ddl, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def write_parquet(path, ddl, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(ddl, rows), path)


def write_csv(path, filings):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="latin-1", newline="") as file:
        writer = csv.DictWriter(file, SOURCE_FIELDS, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(filings)


def make_star(spark, gifts, donors=()):
    rows_by_table = {
        CONTRIBUTIONS: gifts,
        CONTRIBUTORS: donors,
        RECIPIENTS: RECIPIENT_ROWS,
        ELECTORAL_EVENTS: EVENT_ROWS,
    }
    return Star(
        {
            table.name: frame(spark, table.schema, rows_by_table[table])
            for table in rows_by_table
        }
    )


def collect_by_key(df, key, *columns):
    """Collect a DataFrame into a dict mapping each unique ``key`` to a value or tuple of values."""
    rows = df.select(key, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def to_multiset(data):
    """Return the rows of a DataFrame or Arrow table as a Counter for order-independent comparison."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = (
        [
            tuple(value) if isinstance(value, list) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return Counter(zip(*columns))


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert to_multiset(actual) == to_multiset(expected), (
        to_multiset(actual) - to_multiset(expected),
        to_multiset(expected) - to_multiset(actual),
    )


def list_data_files(path):
    """List a table's Parquet data files, excluding those under ``_versions``."""
    files = Path(path).rglob("part-*.parquet")
    return sorted(file for file in files if "_versions" not in file.parts)


def get_query_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()
