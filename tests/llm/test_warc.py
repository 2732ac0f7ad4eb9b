"""Test lossless WARC round trips and the reader's handling of handcrafted and corrupt files."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from termloom.llm import warc
from termloom.llm.warc import (
    WarcError,
    format_record,
    list_archives,
    read_records,
    read_warc,
    resolve_revisits,
    warc_round_trip,
    write_warc,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import prose, with_colliding_columns


def make_gzip_member(block, *fields, length=None):
    header = b"\r\n".join(
        [
            b"WARC/1.0",
            *fields,
            b"content-length: %d" % (len(block) if length is None else length),
        ]
    )
    return gzip.compress(header + b"\r\n\r\n" + block + b"\r\n\r\n")


@pytest.mark.parametrize("read_bytes", [1, 7, 1 << 16])
def test_records_are_framed_by_length_for_any_read_size(monkeypatch, read_bytes):
    monkeypatch.setattr(warc, "READ_BYTES", read_bytes)
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        make_gzip_member(b"inner"),
        random.Random(1).randbytes(3000),
        b"a" * 70_000,
    ]
    members = [format_record({"WARC-Type": "resource"}, block) for block in blocks]
    archive = b"".join(members)
    records = list(read_records(io.BytesIO(archive)))
    assert [record.payload for record in records] == blocks
    assert [archive[record.offset :][: record.length] for record in records] == members
    assert all(record.digests_match for record in records)


def test_reads_third_party_record_with_folded_headers_and_base32_digest():
    digest = b"WARC-Payload-Digest: sha1:" + base64.b32encode(
        hashlib.sha1(b"body").digest()
    )
    fields = [b"Content-Type: application/http;\r\n\tmsgtype=response", digest]
    valid, corrupt = read_records(
        io.BytesIO(
            b"".join(
                make_gzip_member(b"HTTP/1.0 200 OK\n\n" + body, *fields)
                for body in (b"body", b"bod")
            )
        )
    )
    assert valid.fields["content-type"] == "application/http; msgtype=response"
    assert (valid.payload, valid.digests_match, corrupt.digests_match) == (
        b"body",
        True,
        False,
    )


# Synthetic archive members, deliberately corrupted.
CORRUPT_MEMBERS = {
    "cut short": make_gzip_member(b"abc")[:-3],
    "wrong checksum": make_gzip_member(b"abc")[:-8] + bytes(8),
    "length too small": make_gzip_member(b"abc", length=2),
    "length too large": make_gzip_member(b"abc", length=4),
    "negative length": make_gzip_member(b"abc", length=-1),
    "no header": gzip.compress(b"just text"),
    "not a record": gzip.compress(b"HTTP/1.1\r\n\r\n"),
    "not gzip": b"WARC/1.0\r\n",
}


@pytest.mark.parametrize("damage", CORRUPT_MEMBERS)
def test_corruption_error_reports_byte_offset(damage):
    valid_member = make_gzip_member(b"fine")
    with pytest.raises(WarcError, match=f"at byte {len(valid_member)}"):
        list(read_records(io.BytesIO(valid_member + CORRUPT_MEMBERS[damage])))


def test_digest_mismatch_fails_in_strict_mode_and_is_flagged_otherwise(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        make_gzip_member(b"x") + make_gzip_member(b"y", b"WARC-Block-Digest: sha256:00")
    )
    archives = list_archives(spark, str(tmp_path))
    assert_rows_equal(
        read_warc(archives, strict=False).select("payload", "digests_match"),
        [(b"x", True), (b"y", False)],
    )
    with pytest.raises(PySparkException, match=r"a\.warc\.gz.*digest"):
        read_warc(archives).collect()


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(
    spark, pages_of, tmp_path, either_join
):
    at_limit = "é" * 50
    below_limit = "x" * 99
    long = "\r\n\r\n" + prose(random.Random(2), 200_000)
    cases = [
        (7, "http://a/", at_limit, "revisit", -3),
        (-3, "http://z/", at_limit, "response", None),
        (None, "http://a/", at_limit, "revisit", -3),
        (7, "http://a/", at_limit, "revisit", -3),
        (1, "http://é/", below_limit, "response", None),
        (2, "http://b/", below_limit, "response", None),
        (3, "http://c/", None, "response", None),
        (None, "http://d/", "", "response", None),
        (4, "http://e/", long, "response", None),
        (4, "http://f/", long, "revisit", 4),
    ]
    output_dir = tmp_path / "a b%20[c]"
    archives = write_warc(
        with_colliding_columns(pages_of([case[:3] for case in cases])),
        str(output_dir),
        archive_bytes=700,
    )
    assert sum(n_records for _, n_records, _ in collect_rows(archives)) == len(cases)
    assert (output_dir / "_SUCCESS").exists() and not list(output_dir.glob("*attempt*"))
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(long.encode())
            for path in output_dir.glob("*.warc.gz")
        )
        == 1
    )

    result_df = resolve_revisits(read_warc(list_archives(spark, str(output_dir))))
    columns = [
        "page_id",
        "url",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    expected = [
        (
            page_id,
            url,
            payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *rest,
        )
        for page_id, url, html, *rest in cases
        for payload in [(html or "").encode()]
    ]
    assert_rows_equal(result_df.select(columns), expected)


def test_report_and_archives_match_python_reference(spark, corpus_tables, tmp_path):
    rng = random.Random(3)
    bodies = [
        None,
        "",
        "é" * 49,
        "é" * 50,
        "x" * 99,
        "x" * 100,
        *(prose(rng, rng.randint(1, 60)) for _ in range(30)),
    ]
    pages = [
        (n, f"http://a/{n}", rng.choice(bodies)) for n in rng.sample(range(1000), 150)
    ]
    payloads = {n: (html or "").encode() for n, _, html in pages}
    expected = []
    for n, payload in payloads.items():
        first_id = (
            min(other_id for other_id in payloads if payloads[other_id] == payload)
            if len(payload) >= 100
            else n
        )
        type_and_ref = ("response", None) if first_id == n else ("revisit", first_id)
        expected.append(
            (n, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert_rows_equal(
        warc_round_trip(spark, corpus_tables(pages=pages), str(tmp_path / "out")),
        expected,
    )

    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    )
    responses = [
        record
        for record in decompressed.split(b"WARC/1.")[1:]
        if b"WARC-Type: response" in record
    ]
    stored_payloads = [record.split(b"\r\n\r\n")[2] for record in responses]
    assert sorted(stored_payloads) == sorted(
        payloads[n] for n, *_, refers_to in expected if refers_to is None
    )


def test_urls_are_escaped_to_prevent_header_injection(pages_of, tmp_path):
    archives = write_warc(
        pages_of([(1, "a b\r\nContent-Length: 0", "x"), (2, None, "y")]),
        str(tmp_path / "out"),
    )
    expected = [("a%20b%0D%0AContent-Length:%200", b"x"), ("about:blank", b"y")]
    assert_rows_equal(read_warc(archives).select("url", "payload"), expected)


def test_task_output_is_byte_identical_regardless_of_row_order(pages_of, tmp_path):
    rows = [(n, f"http://a/{n}", f"page {n % 3} " * 20) for n in range(9)]
    for name, input_rows in (("first", rows), ("again", rows[::-1])):
        write_warc(
            pages_of(input_rows).coalesce(1),
            str(tmp_path / name),
            datetime(2024, 3, 4, tzinfo=UTC),
        )
    first_output, second_output = (
        {path.name: path.read_bytes() for path in tmp_path.glob(f"{name}/*.gz")}
        for name in ("first", "again")
    )
    assert first_output and first_output == second_output


def test_empty_input_writes_no_archive_and_existing_directory_is_rejected(
    pages_of, tmp_path
):
    assert (
        collect_rows(
            resolve_revisits(read_warc(write_warc(pages_of([]), str(tmp_path / "out"))))
        )
        == []
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_of([]), str(tmp_path / "out"))
