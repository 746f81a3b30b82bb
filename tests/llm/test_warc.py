"""Tests that WARC archives round-trip with small input splits and that payload bytes are never read as records.

All pages, embedded fake records and corrupt files are synthetic.
"""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from stratamart.llm.queries import archived_pages
from stratamart.llm.warc_reader import read_archives
from stratamart.llm.warc_records import format_record
from stratamart.llm.warc_writer import write_archives
from stratamart.sources.scratch import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import RUN_TIME, rows


def make_pages_df(spark, pages):
    return with_clashing_columns(
        create_literal_df(spark, pages, "page_id long, url string, html string")
    )


def make_resource_record(block: bytes, compressed: bool = False) -> bytes:
    record = format_record({"WARC-Type": "resource"}, block, compressed=False)
    # Compression level 0 stores the block's bytes verbatim in the file.
    return gzip.compress(record, compresslevel=0) if compressed else record


@pytest.mark.parametrize("compressed", [False, True], ids=["plain", "gzip"])
def test_reader_ignores_records_embedded_in_payloads(spark, tmp_path, compressed):
    inner_archive = b"".join(
        make_resource_record(b"inner %d" % n, compressed) for n in range(12)
    )
    # Without its terminator, an uncompressed inner record ends with the outer one, so it points to a real next record.
    unterminated_record = make_resource_record(b"forged")[:-4]
    magic_bytes = b"WARC/1.1\r\nContent-Length: 99999999999\r\n\r\n\x1f\x8b\x08"
    blocks = [b"first", inner_archive, unterminated_record, magic_bytes, b""] * 4
    records = [make_resource_record(block, compressed) for block in blocks]
    suffix = ".warc.gz" if compressed else ".warc"
    (tmp_path / f"nested{suffix}").write_bytes(b"".join(records))
    (tmp_path / f"empty{suffix}").touch()

    expected = [(sum(map(len, records[:n])), block) for n, block in enumerate(blocks)]
    for split_bytes in (101, 1 << 20):
        assert (
            rows(
                read_archives(spark, str(tmp_path), split_bytes).select(
                    "offset", "payload"
                )
            )
            == expected
        )


def test_corrupt_record_raises_when_strict_and_skips_rest_of_file_otherwise(
    spark, tmp_path
):
    (tmp_path / "junk.warc").write_bytes(
        make_resource_record(b"before") + b"junk" + make_resource_record(b"unreachable")
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        make_resource_record(b"whole", True)
        + make_resource_record(b"cut off", True)[:-9]
    )
    with pytest.raises(PythonException, match="is damaged at byte"):
        read_archives(spark, str(tmp_path), split_bytes=60).collect()
    lenient_df = read_archives(spark, str(tmp_path), split_bytes=60, strict=False)
    assert rows(lenient_df.select("payload")) == [(b"before",), (b"whole",)]


def test_pages_round_trip_and_small_duplicates_remain_response_records(spark, tmp_path):
    pages = [(n, f"https://a.test/{n}", generate_text(n, 40)) for n in range(12)]
    pages += [(20, "https://a.test/é x\r\nWARC-Type: forged", "ab"), (21, None, "ab")]
    pages += [(22, "", "abc"), (23, "u", "abc")]
    pages_df = make_pages_df(spark, pages).coalesce(2)
    written_files_df = write_archives(
        pages_df,
        str(tmp_path),
        RUN_TIME,
        min_revisit_bytes=3,
        compressed=False,
        file_bytes=2000,
    )
    assert written_files_df.count() == len(list(tmp_path.glob("*.warc"))) > 2

    records = {
        int(row.fields["page-id"]): row
        for row in read_archives(spark, str(tmp_path), 1500).collect()
    }
    assert {n: record.payload.decode() for n, record in records.items()} == {
        n: html for n, _, html in pages
    } | {22: ""}
    assert [n for n, record in records.items() if record.record_type != "response"] == [
        22
    ]
    assert records[22].refers_to == records[23].record_id
    assert (
        records[22].fields["warc-payload-digest"]
        == f"sha1:{records[23].payload_digest}"
    )
    assert [records[n].url for n in (20, 21)] == [
        "https://a.test/%C3%A9%20x%0D%0AWARC-Type:%20forged",
        "about:blank",
    ]


@pytest.mark.parametrize(
    "htmls",
    [[], [*EDGE_CASE_TEXTS, "\r\n\r\n", *["popular"] * 20]],
    ids=["no pages", "odd pages"],
)
def test_archived_pages_resolves_revisit_records(strained, tmp_path, htmls):
    pages = [(n, None, html) for n, html in enumerate(htmls)]
    invalid_pages = [(None, None, "no id"), pages[3]] if pages else []
    make_pages_df(strained, pages + invalid_pages).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    payloads = [(html or "").encode() for html in htmls]
    response_page_ids = {payload: n for n, payload in enumerate(payloads)}
    expected = [
        (n, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        + (
            ("response", None)
            if response_page_ids[payload] == n
            else ("revisit", response_page_ids[payload])
        )
        for n, payload in enumerate(payloads)
    ]
    assert rows(archived_pages(strained, str(tmp_path))) == expected
