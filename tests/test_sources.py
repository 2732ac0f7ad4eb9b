"""Tests for text I/O, document line parsing, and the incrementally loaded table."""

import bz2
import gzip
import random
import shutil

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from termloom.operators.counts import merge_counts
from termloom.queries.text import parse_document_lines
from termloom.sources import files, keyed_text
from termloom.sources.text import (
    parse_documents,
    read_lines,
    read_tree,
    to_lines,
    write_lines,
)
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.samples import UPLOADS, edge_case_document_lines


def with_runtime_failure(df):
    """Return the DataFrame with a filter that raises an error at execution time."""
    return df.repartition(2).where(
        F.raise_error(F.spark_partition_id().cast("string")).isNull()
    )


@pytest.mark.parametrize("ending", ["", ".gz", ".bz2", ".zstd", "._COPYING_"])
def test_read_lines_handles_unusual_names_line_endings_boms_and_invalid_utf8(
    spark, tmp_path, ending
):
    random_bytes = bytes(
        random.Random(1).choices(b"a\n\r\x80\xa0\xbf\xc2\xe0\xed\xf0\xf4\xff", k=3000)
    )
    contents = {
        "a.txt": b"plain",
        **{
            name + ending: content
            for name, content in {**UPLOADS, "noise": random_bytes}.items()
        },
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    visible_files = {
        name: content for name, content in contents.items() if name[0] not in "_."
    }
    expected = [
        (name, line)
        for name, content in visible_files.items()
        for line in brute_force.file_lines(content)
    ]
    assert_rows_equal(read_lines(spark, str(tmp_path)), expected)


def test_reads_single_compressed_file(spark, tmp_path):
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(b"x\ny\n"))
    assert_rows_equal(
        read_lines(spark, str(tmp_path / "a.txt.gz")),
        [("a.txt.gz", "x"), ("a.txt.gz", "y")],
    )


@pytest.mark.parametrize("arrow_reaches_store", [True, False])
def test_codec_detection_requires_extension_and_magic_bytes(
    spark, tmp_path, monkeypatch, arrow_reaches_store
):
    monkeypatch.setattr(
        "termloom.sources.text.can_open", lambda path: arrow_reaches_store
    )
    contents = {
        "a.gz": gzip.compress(b"BZh9"),
        "b.bz2": bz2.compress(b"BZh9"),
        "c.gz": b"BZh9",
        "d.bz2": b"BZh9",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert_rows_equal(
        read_lines(spark, str(tmp_path)), [(name, "BZh9") for name in contents]
    )


def test_truncated_compressed_file_fails_job(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(
        gzip.compress(random.Random(1).randbytes(9000))[:4000]
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="a.gz"):
        read_lines(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("extras", [[], ["_a=b/x", "_metadata/x", "up._COPYING_/x"]])
def test_reads_subdirectories_recursively(spark, tmp_path, extras):
    root = tmp_path / "_root"
    names = [
        "a.txt",
        "d/b.txt",
        "day=1/b.txt",
        "day=1/late + 50%/c",
        "_staging/x",
        "d/.git/x",
        *extras,
    ]
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(name)
    visible_names = [name for name in names if not name.startswith(("_", "d/."))]
    assert_rows_equal(
        read_tree(spark, str(root)),
        [(*name.rpartition("/")[::2], name) for name in visible_names],
    )


def test_literal_path_takes_precedence_over_glob(spark, tmp_path):
    for name in ("a[1]", "a1", "a2"):
        (tmp_path / name).write_text("x")
    assert_rows_equal(read_lines(spark, str(tmp_path / "a[1]")), [("a[1]", "x")])
    assert_rows_equal(
        read_lines(spark, str(tmp_path / "a[12]")), [("a1", "x"), ("a2", "x")]
    )


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / "missing"))


def test_to_lines_matches_file_line_splitting(docs_of):
    texts = [
        None,
        "",
        "\n",
        "a",
        "a\n",
        "a\n\n",
        "a\r\nb\rc\n\rd",
        "a\x0cb\x85c\u2028d",
    ]
    expected = [
        (doc_id, line_no, line)
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(brute_force.file_lines((text or "").encode()))
    ]
    assert_rows_equal(to_lines(docs_of(list(enumerate(texts)))), expected)


def test_round_trip_preserves_leading_bom(spark, lines_of, tmp_path):
    texts = ["\ufeffa", "\ufeffb", "", "\ufeff"]
    write_lines(lines_of(texts).coalesce(2), str(tmp_path / "out"))
    assert_rows_equal(
        read_lines(spark, str(tmp_path / "out")).select("line"),
        [(text,) for text in texts],
    )


def test_postings_round_trip_is_lossless(spark, frame, tmp_path):
    rows = [
        ("a\tb,c", -(2**63), 1e-4),
        ("\t", 2, 0.0),
        ("\ufeff,", 10, 1 / 3),
        ("\x85\U00010428", 2**40, 1.5e22),
    ]
    postings_df = frame(rows, "term string, doc_id bigint, weight double")
    keyed_text.write_sharded(
        postings_df, str(tmp_path / "out"), keyed_text.POSTINGS, shards=9
    )
    assert len(list(tmp_path.glob("out/part-*"))) == 9

    stored_df = keyed_text.read_output(
        spark, str(tmp_path / "out"), keyed_text.POSTINGS, with_shard=True
    )
    assert_rows_equal(stored_df.drop("shard"), rows, tolerance=0)
    assert stored_df.where(
        F.col("shard") != keyed_text.shard_for_term("term", 9)
    ).isEmpty()


def test_failed_write_leaves_no_success_marker(spark, lines_of, tmp_path):
    with pytest.raises(PySparkException):
        write_lines(with_runtime_failure(lines_of(["a\t1"])), str(tmp_path / "out"))
    assert not (tmp_path / "out" / "_SUCCESS").exists()
    with pytest.raises(FileNotFoundError):
        keyed_text.read_output(spark, str(tmp_path / "out"), keyed_text.WORD_COUNTS)


def test_stores_valid_records_and_quarantines_invalid_ids(spark, tables_of, tmp_path):
    rows = edge_case_document_lines()
    parsed = [(line_id, line, brute_force.record(line)) for line_id, _, line, _ in rows]

    stored_df = parse_document_lines(
        spark, tables_of(doc_lines=rows), str(tmp_path / "out")
    )
    assert_rows_equal(
        stored_df, [(line_id, *record) for line_id, _, record in parsed if record]
    )
    invalid_rows = [
        (line_id, line)
        for line_id, line, record in parsed
        if not record and (line or "").strip(" ")
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")), invalid_rows
    )


@pytest.mark.parametrize("columns", [[], ["text"], ["doc_id"]])
def test_strict_parsing_fails_regardless_of_column_pruning(lines_of, columns):
    with pytest.raises(PySparkException, match="bad document id: d7"):
        parse_documents(lines_of(["1 a", "d7 b"])).select(*columns).count()


def test_strict_parsing_skips_blank_lines(lines_of):
    assert_rows_equal(
        parse_documents(lines_of([None, "", "  ", " 007  A\tb ", "8"])),
        [(7, "A\tb "), (8, "")],
    )
