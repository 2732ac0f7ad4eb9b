"""Tests for exporting a directory with one document per file to the index job's line-based input format."""

import gzip
import random

import pytest
from pyspark.errors import PySparkException

from termloom import cli, jobs
from termloom.sources import keyed_text
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.samples import UPLOADS
from tests.test_text_tree import write_file_tree

CONTENTS = {
    **UPLOADS,
    "Z": b"\n \r\n  lead  and trail \n\n",
    "copy 1": b"same text\r\n",
    "copy 2": b"same text\r\n",
    "only an ending": b"\r",
    "sub/copy 1": b"\t7 a number first",
    "\U00010400": b"sorts last by bytes",
    "\uff21": b"sorts last in UTF-16",
}


def documents(contents):
    visible_files = sorted(
        (path.rpartition("/")[2], path) for path in contents if path[0] not in "_."
    )
    return [
        (
            doc_id,
            path.rpartition("/")[0],
            file_name,
            " ".join(brute_force.file_lines(contents[path])).lstrip(" "),
        )
        for doc_id, (file_name, path) in enumerate(visible_files, 1)
    ]


def test_exports_each_visible_file_as_valid_index_job_record(spark, tmp_path):
    input_dir = write_file_tree(tmp_path / "in", CONTENTS)
    export_dir = str(tmp_path / "out")
    index_dir = str(tmp_path / "index")
    assert cli.main(["document_export_job", input_dir, export_dir], spark) == 0
    expected = documents(CONTENTS)
    assert_rows_equal(jobs.read_export(spark, export_dir), expected)
    exported_lines = [
        line
        for path in tmp_path.glob("out/export/part-*")
        for line in brute_force.file_lines(path.read_bytes())
    ]
    assert sorted(exported_lines) == sorted(
        f"{doc_id} {text}" for doc_id, _, _, text in expected
    )

    jobs.tfidf_index_job(
        spark, f"{export_dir}/{jobs.EXPORT}", index_dir, shards=2, strict=True
    )
    postings = brute_force.postings([(doc_id, text) for doc_id, _, _, text in expected])
    weights = [(term, doc_id, weight) for term, doc_id, _, _, weight in postings]
    assert_rows_equal(
        keyed_text.read_output(spark, index_dir, keyed_text.POSTINGS), weights
    )


def test_ids_are_contiguous_across_partitions(
    spark, tmp_path, many_partitions, as_if_huge
):
    rng = random.Random(1)
    contents = {
        f"d{n % 7}/{rng.randrange(300)}": f"text {n}".encode() for n in range(500)
    }
    jobs.document_export_job(
        spark, write_file_tree(tmp_path / "in", contents), str(tmp_path / "out")
    )
    assert_rows_equal(
        jobs.read_export(spark, str(tmp_path / "out")), documents(contents)
    )


def test_corrupt_file_fails_job_without_committing_output(spark, tmp_path):
    # The gzip file is deliberately truncated.
    input_dir = write_file_tree(
        tmp_path / "in",
        {"a": b"sound", "b.gz": gzip.compress(random.Random(1).randbytes(9000))[:4000]},
    )
    with pytest.raises(PySparkException, match="b.gz"):
        jobs.document_export_job(spark, input_dir, str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/**/_SUCCESS"))
    with pytest.raises(FileNotFoundError):
        jobs.read_export(spark, str(tmp_path / "out"))


def test_rejects_existing_output_without_modifying_it(spark, tmp_path):
    write_file_tree(tmp_path, {"in/a": b"text", "out/keep": b"mine"})
    assert (
        cli.main(
            ["document_export_job", str(tmp_path / "in"), str(tmp_path / "out")], spark
        )
        == 1
    )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["keep"]
