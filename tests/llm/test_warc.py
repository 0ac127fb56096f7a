"""Round-trip tests for chunked WARC reads and writes. The corrupt archives are synthetic."""

import gzip
import hashlib
import tracemalloc
from collections import deque
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from giftledger.llm import warc
from tests.llm.support import PAGES_SCHEMA, generate_text, with_conflicting_columns
from tests.support import to_multiset, frame

LONG_TEXT = generate_text(60_000) + "é\r\n\r\nWARC/1.1\r\n"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write_warc_archives(spark, output_dir, pages, chunk_bytes=warc.CHUNK_BYTES):
    records_df = warc.pages_to_records(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, pages).coalesce(2))
    )
    return warc.write_archives(
        warc.split_into_chunks(records_df, chunk_bytes), output_dir
    )


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(spark, folder):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    pages = [
        (7, "http://a/", at_threshold),
        (-3, None, at_threshold),
        (7, "http://a/", at_threshold),
    ]
    pages += [
        (None, "", at_threshold),
        (1, "u\r\nWARC-Type: x", below_threshold),
        (2, "u", below_threshold),
    ]
    pages += [(4, "u", None), (5, "u", ""), (6, "u", LONG_TEXT)]
    manifest_df = write_warc_archives(spark, f"{folder}/a b%20é", pages)
    index_df = warc.build_record_index(
        warc.read_archives(spark, f"{folder}/a b%20é")
    ).select(
        *map(warc.page_id_of, ("record_id", "refers_to")),
        "record_type",
        "payload_bytes",
        "payload_digest",
    )
    assert sum(row.n_records for row in manifest_df.collect()) == len(pages)
    assert to_multiset(index_df) == {
        (-3, None, "response", 100, sha256(at_threshold)): 1,
        (7, -3, "revisit", 100, sha256(at_threshold)): 2,
        (None, None, "response", 100, sha256(at_threshold)): 1,
        (1, None, "response", 99, sha256(below_threshold)): 1,
        (2, None, "response", 99, sha256(below_threshold)): 1,
        (4, None, "response", 0, sha256("")): 1,
        (5, None, "response", 0, sha256("")): 1,
        (6, None, "response", len(LONG_TEXT.encode()), sha256(LONG_TEXT)): 1,
    }


def test_chunks_have_running_digests_and_reassemble_after_shuffle(spark, folder):
    write_warc_archives(
        spark, f"{folder}/first", [(1, "u", LONG_TEXT), (2, "u", "b")], chunk_bytes=7001
    )
    shuffled_df = warc.read_archives(spark, f"{folder}/first", 50_000).repartition(
        3, "chunk_number"
    )
    warc.write_archives(
        warc.regroup_record_chunks(shuffled_df.union(shuffled_df)), f"{folder}/second"
    )

    chunks_df = warc.read_archives(spark, f"{folder}/second", 30_000).filter(
        "payload_bytes > 1"
    )
    payload = b""
    for chunk_number, chunk in enumerate(chunks_df.collect()):
        payload += chunk.data
        assert len(chunk.data) <= 30_000 and chunk.chunk_number == chunk_number
        assert chunk.running_digest == hashlib.sha256(payload).hexdigest()
        assert chunk.is_last == (payload == LONG_TEXT.encode())
    assert chunk.is_last and chunk.declared_digest == f"sha256:{sha256(LONG_TEXT)}"


def test_files_conform_to_warc_spec_and_are_not_overwritten(spark, folder):
    write_warc_archives(spark, folder, [(1, "http://a/", "<p>hi")])
    [archive_path] = Path(folder).iterdir()
    header, block = gzip.decompress(archive_path.read_bytes()).split(b"\r\n\r\n", 1)
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1:"
    )
    assert block == warc.HTML_RESPONSE_HEAD + b"<p>hi\r\n\r\n"
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    with pytest.raises(FileExistsError):
        write_warc_archives(spark, folder, [])


def test_reads_large_record_with_bounded_memory(tmp_path):
    payload_bytes = 64 * 2**20
    with gzip.open(tmp_path / "huge.warc.gz", "wb", compresslevel=1) as file:
        file.write(
            b"WARC/1.0\r\nContent-Length: %d\r\n\r\n" % payload_bytes
            + bytes(payload_bytes)
            + b"\r\n\r\n"
        )
    tracemalloc.start()
    [last_chunk] = deque(
        warc._read_archive(str(tmp_path / "huge.warc.gz"), warc.CHUNK_BYTES), maxlen=1
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        last_chunk["running_digest"] == hashlib.sha256(bytes(payload_bytes)).hexdigest()
    )
    assert peak_bytes < payload_bytes / 10


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    header = b"WARC/1.0\nwarc-type: warcinfo\nContent-Type: text/\n plain\nCONTENT-LENGTH: 2\n\n"
    record = header + b"hi\n\n"
    (tmp_path / "other.warc").write_bytes(record * 2)
    chunks_df = warc.read_archives(spark, str(tmp_path)).select(
        "record_type", "content_type", "data"
    )
    assert to_multiset(chunks_df) == {("warcinfo", "text/ plain", b"hi"): 2}


@pytest.mark.parametrize(
    "content", [b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort", b"<html>\n\n"]
)
def test_corrupt_archive_fails_job(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match="DamagedArchive.*damaged.warc"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_missing_chunk_fails_write_and_leaves_no_archive(spark, folder):
    chunks_df = warc.split_into_chunks(
        warc.pages_to_records(frame(spark, PAGES_SCHEMA, [(1, "u", "abcdef")])), 2
    )
    with pytest.raises(Exception, match="missing or altered chunks"):
        warc.write_archives(chunks_df.filter("chunk_number <> 1"), folder)
    assert not list(Path(folder).glob("part-*"))


def test_empty_input_writes_no_records(spark, folder):
    assert write_warc_archives(spark, folder, []).isEmpty()
    assert warc.build_record_index(warc.read_archives(spark, folder)).isEmpty()
