"""Tests for dictionary-compressed WARC archives. All pages are synthetic."""

import hashlib
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from lakesmith.expected import load_expected_sql
from lakesmith.llm import queries
from lakesmith.llm.warc import read_warc, write_warc
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import assert_matches_sql, to_multiset, data_dir

SCHEMA = "page_id long, url string, html string"


def page(number: int) -> tuple:
    html = f"<html><nav>{generate_text(0, 80)}</nav><p>{generate_text(number, 20)}</p></html>"
    return number, f"https://example.com/{number}", html


def test_query_matches_expected_sql(spark):
    source_dir = data_dir("sf0.01")
    expected_sql = load_expected_sql("lakesmith.llm", "archived_pages")
    assert_matches_sql(
        queries.warc_round_trip(spark, source_dir).toArrow(), expected_sql, source_dir
    )


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, frame, cramped, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    url = "https://example.com/"
    embedded_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    revisits = [
        (page_id, f"{url}{page_id}", large_html) for page_id in (*range(-1, 40), None)
    ]
    responses = [
        (50, url, large_html),
        (50, url, large_html),
        (60, url, small_html),
        (61, url, small_html),
    ]
    responses += [
        (62, None, None),
        (None, "", ""),
        (63, f"{url}ü x\r\nWARC-Type: fake", embedded_warc),
    ]
    responses += [(64, url, generate_text(1, 200_000))]
    pages_df = with_clashing_columns(frame(revisits + responses, SCHEMA))
    write_warc(pages_df, tmp_path.as_uri(), dictionary_bytes=2000, archive_bytes=3000)

    def make_expected_record(page_id, html, is_revisit):
        payload = (html or "").encode()
        type_fields = (
            ("revisit", 50, None) if is_revisit else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_fields

    actual = read_warc(spark, tmp_path.as_uri()).toArrow()
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    expected = [
        make_expected_record(row[0], row[2], row in revisits)
        for row in revisits + responses
    ]
    assert to_multiset(actual.select(columns)) == to_multiset(expected)
    assert {"about:blank", f"{url}%C3%BC%20x%0D%0AWARC-Type:%20fake"} < {
        *actual["url"].to_pylist()
    }


def test_each_record_is_one_zstd_frame_using_the_header_dictionary(frame, tmp_path):
    index = write_warc(
        frame(map(page, range(1, 200)), SCHEMA).coalesce(1), str(tmp_path)
    ).collect()
    archive = (tmp_path / "archives" / index[0].archive).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + dictionary_size])
    zstd_frames = [
        archive[entry.offset : entry.offset + entry.length] for entry in index
    ]
    records = list(map(zstandard.ZstdDecompressor(dictionary).decompress, zstd_frames))

    assert magic == 0x184D2A5D and dictionary.dict_id()
    assert archive[8 + dictionary_size :] == b"".join(zstd_frames)
    assert (
        zstandard.get_frame_parameters(zstd_frames[-1]).dict_id == dictionary.dict_id()
    )
    for entry, record in zip(index, records):
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(page(entry.page_id)[2].encode() + b"\r\n\r\n")
    assert sum(map(len, zstd_frames)) < 0.5 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_read_ignores_orphan_archives_and_rejects_truncated_archives(
    spark, frame, tmp_path
):
    (entry,) = write_warc(frame([page(1)], SCHEMA), str(tmp_path)).collect()
    archive_path = tmp_path / "archives" / entry.archive
    archive_path.with_name("left-by-a-lost-task.warc.zst").write_bytes(
        archive_path.read_bytes()
    )
    assert read_warc(spark, str(tmp_path)).count() == 1

    # Truncate the archive to simulate corruption.
    archive_path.write_bytes(archive_path.read_bytes()[: entry.offset])
    with pytest.raises(PythonException, match="index lists 1"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives(spark, frame, tmp_path):
    assert write_warc(frame([], SCHEMA), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
    assert not (tmp_path / "archives").exists()
