"""Tests that compare distributed file listing and split reads with a directory walk and whole-file reads."""

import bz2
import gzip
import os
import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from termloom import jobs
from termloom.session import session_settings
from termloom.sources import blocks, files, listing, text
from termloom.sources.patterns import PathPattern
from termloom.sources.text import TextTree, read_lines, read_tree
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows


def write_file_tree(root, contents):
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def random_tree(seed, num_files):
    rng = random.Random(seed)
    dir_names = ["a", "b", "day=1", "x y", "50%", "[é]", "_hidden", ".git"]
    names = (
        "/".join(
            [*rng.choices(dir_names, k=rng.randrange(5)), f"{rng.choice('ff_.')}{n}"]
        )
        for n in range(num_files)
    )
    return {name: b"x\n" * rng.randrange(3) for name in names}


def filter_visible(paths):
    return [
        path
        for path in paths
        if not any(segment[0] in "_." for segment in path.split("/"))
    ]


def compress_chunks(groups, codec):
    def compress_chunk(chunk):
        data = pa.compress(chunk, codec, asbytes=True)
        return len(data).to_bytes(4) + data

    return b"".join(
        sum(map(len, group)).to_bytes(4) + b"".join(map(compress_chunk, group))
        for group in groups
    )


@pytest.fixture(params=["by tasks", "by Hadoop"])
def either_reader(request, monkeypatch):
    """Run a test with the Arrow reader, and again with the Hadoop fallback for filesystems Arrow cannot access."""
    monkeypatch.setattr(text, "can_open", lambda path: request.param == "by tasks")


@pytest.mark.parametrize(
    ("by_tasks", "spare_folders"), [(True, 0), (True, 64), (False, 0)]
)
def test_lists_each_visible_file_once(
    spark, tmp_path, monkeypatch, by_tasks, spare_folders
):
    monkeypatch.setattr(listing, "SPARE_FOLDERS", spare_folders)
    contents = random_tree(1, 400)
    file_listing = listing.list_files(
        spark, write_file_tree(tmp_path, contents), by_tasks, size=F.sum("n_bytes")
    )
    expected = [
        (f"{tmp_path}/{name}", *name.rpartition("/")[::2], len(contents[name]))
        for name in filter_visible(contents)
    ]
    assert_rows_equal(file_listing.frame, expected)
    assert (file_listing.rows, file_listing.totals["size"]) == (
        len(expected),
        sum(row[-1] for row in expected),
    )


def test_listing_is_complete_with_unrecognized_file_status_format(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "_STATUS_FIELDS", "(no such) (wording)")
    root = write_file_tree(tmp_path, {"a": b"xy", "b/c": b""})
    assert sorted(files.folder_entries(spark, root)) == [
        (f"{root}/a", 2),
        (f"{root}/b", None),
    ]


def test_job_lists_each_directory_once_and_only_on_executors(
    spark, tmp_path, monkeypatch
):
    contents = random_tree(2, 200)
    log_path = str(tmp_path / "log")
    root = write_file_tree(tmp_path / "in", contents)

    class LoggingStore(files.Store):
        def entries(self, folder):
            with open(log_path, "a") as log_file:
                log_file.write(f"{os.getpid()} {folder}\n")
            return super().entries(folder)

    monkeypatch.setattr(listing, "Store", LoggingStore)
    monkeypatch.setattr(listing, "SPARE_FOLDERS", 3)
    for name in ("folder_entries", "count_and_size"):
        monkeypatch.delattr(files, name)
    monkeypatch.delattr(type(spark), "read")
    jobs.word_count_job(spark, root, str(tmp_path / "out"))

    list_calls = [
        line.split(" ", 1) for line in (tmp_path / "log").read_text().splitlines()
    ]
    subdirs = [
        os.path.relpath(folder, root)
        for folder, _, _ in os.walk(root)
        if folder != root
    ]
    assert sorted(folder for _, folder in list_calls) == sorted(
        [root, *(f"{root}/{name}" for name in filter_visible(subdirs))]
    )
    assert str(os.getpid()) not in {pid for pid, _ in list_calls}


PATTERNS = [
    "*",
    "*/f?",
    "[a-b]/*/",
    "[!a]*/f*[0-4]",
    "{a,b/{a,x y}}",
    "*/day=1",
    r"\[é\]/*",
    "50%/f{1,2,}*",
    "_hid*/a",
]


@pytest.mark.parametrize(("by_tasks", "spare_folders"), [(True, 2), (False, 0)])
@pytest.mark.parametrize("pattern", PATTERNS)
def test_glob_listing_matches_hadoop(
    spark, tmp_path, monkeypatch, pattern, by_tasks, spare_folders
):
    monkeypatch.setattr(listing, "SPARE_FOLDERS", spare_folders)
    contents = random_tree(4, 600)
    root = write_file_tree(tmp_path, contents)
    filesystem, glob_path = files.resolve_hadoop_path(spark, f"{root}/{pattern}")
    matches = [
        status.getPath().toString().removeprefix(f"file:{root}/")
        for status in filesystem.globStatus(glob_path)
    ]
    expected = [
        (f"{root}/{name}", name.removeprefix(match).rpartition("/")[0].lstrip("/"))
        for match in matches
        for name in contents
        if f"{name}/".startswith(f"{match}/")
        and filter_visible([name[pattern.startswith("_") :]])
    ]
    assert expected
    assert_rows_equal(
        listing.list_files(spark, f"{root}/{pattern}", by_tasks).frame.select(
            "path", "folder"
        ),
        expected,
    )


def test_glob_listing_prunes_non_matching_directories(spark, tmp_path, monkeypatch):
    names = [
        "2024/03/a.txt",
        "2024/03/b.log",
        "2024/03/old/c.txt",
        "2024/_temporary/d.txt",
        "notes/03/e.txt",
    ]
    root = write_file_tree(tmp_path, dict.fromkeys(names, b"x"))

    class RestrictedStore(files.Store):
        def entries(self, folder):
            if folder.removeprefix(root) not in ("", "/2024", "/2024/03"):
                raise OSError(f"{folder} was opened")
            return super().entries(folder)

    monkeypatch.setattr(listing, "Store", RestrictedStore)
    for name in ("folder_entries", "require_input"):
        monkeypatch.delattr(files, name)
    assert_rows_equal(read_lines(spark, f"{root}/20??/*/*.txt"), [("a.txt", "x")])


def test_overlapping_glob_matches_are_deduplicated(spark, tmp_path):
    assert_rows_equal(
        read_tree(spark, write_file_tree(tmp_path, {"a/b/c": b"x"}) + "/{a,a/b,?}"),
        [("b", "c", "x")],
    )


def test_glob_accepts_empty_directory_but_raises_on_no_match(
    spark, tmp_path, either_reader
):
    root = write_file_tree(tmp_path, {"a": b"x", "empty/_SUCCESS": b""})
    assert collect_rows(read_lines(spark, f"{root}/e*")) == []
    for pattern in ("b*", "a/*", "nowhere/*"):
        with pytest.raises(FileNotFoundError):
            read_lines(spark, f"{root}/{pattern}")


@pytest.mark.parametrize("pattern", ["/a/{b,c", "/a/[b", "/a/[]", "/a/[z-a]", "/a/b\\"])
def test_malformed_glob_raises(pattern):
    with pytest.raises(ValueError, match="malformed pattern"):
        PathPattern(pattern)


def test_plain_compressed_and_misnamed_file_paths_are_not_collected_to_driver(
    spark, tmp_path, monkeypatch
):
    content = "\ufeffone\r\ntwo".encode()
    contents = {
        "plain": content,
        "members.GZ": gzip.compress(content[:7]) + gzip.compress(content[7:]),
        "a.bz2": bz2.compress(content),
        "a.deflate": zlib.compress(content),
        "a.zst": pa.compress(content, "zstd", asbytes=True),
        "a.lz4": pa.compress(content, "lz4", asbytes=True),
        "chunks.lz4": compress_chunks(
            [[content[:2], content[2:7]], [content[7:]]], "lz4_raw"
        ),
        "chunks.snappy": compress_chunks(
            [[content[:2], content[2:7]], [content[7:]]], "snappy"
        ),
        "misnamed.gz": content,
        "misnamed.lz4": content,
    }
    root = write_file_tree(tmp_path, contents)
    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow", "toLocalIterator"):
            patch.setattr(DataFrame, action, None)
        lines_df = read_lines(spark, root)
    assert_rows_equal(
        lines_df, [(name, line) for name in contents for line in ("one", "two")]
    )


@pytest.mark.parametrize("codec", ["lz4", "snappy"])
def test_tasks_decompress_chunked_files_written_by_spark(
    spark, lines_of, tmp_path, codec
):
    rng = random.Random(5)
    # A line that overflows the writer's buffer is written as a group of several chunks.
    texts = [
        "é" * 9_000_000,
        *(f"line {n}" for n in range(60_000)),
        rng.randbytes(400_000).hex(),
        "",
    ]
    lines_of(texts).coalesce(1).write.text(str(tmp_path / "full"), compression=codec)
    lines_of([]).write.text(str(tmp_path / "empty"), compression=codec)
    assert sorted(
        line for _, line in collect_rows(read_lines(spark, str(tmp_path)))
    ) == sorted(texts)


@pytest.mark.parametrize(
    ("extension", "codec"), [("lz4", "lz4_raw"), ("snappy", "snappy")]
)
def test_truncated_chunk_group_raises(tmp_path, extension, codec):
    compressed = compress_chunks([[b"one\n" * 9, b"two\n"]], codec)
    for size in range(4, len(compressed)):
        split = blocks.FileSplit(
            f"{write_file_tree(tmp_path, {'a': compressed[:size]})}/a",
            size,
            0,
            size,
            extension,
            False,
        )
        with pytest.raises(OSError, match="ends within a chunk"):
            list(blocks.read_split(files.Store("file:"), split))


@pytest.mark.parametrize(
    ("codec", "by_hadoop"), [("lz4", 0), ("snappy", 0), ("bzip2", 1)]
)
def test_only_large_bzip2_files_use_hadoop_reader(
    spark, lines_of, tmp_path, codec, by_hadoop
):
    texts = [f"line {n}" for n in range(300)]
    lines_of(texts).coalesce(1).write.text(
        str(tmp_path / "in" / "day=1"), compression=codec
    )
    root = write_file_tree(tmp_path / "in", {"a": b"plain", "b.snappy": b"misnamed"})
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "300"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(text, "OPEN_COST_BYTES", 0)
        lines_df = read_tree(spark, root).drop("file_name")
        assert len(lines_df.inputFiles()) == by_hadoop
        assert_rows_equal(
            lines_df,
            [("", "plain"), ("", "misnamed"), *(("day=1", line) for line in texts)],
        )


@settings(
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(st.sampled_from([b"a", b"\r", b"\n", b"\xef\xbb\xbf"])).map(b"".join),
    st.data(),
)
def test_each_line_is_read_once_for_any_split_and_block_size(
    tmp_path, monkeypatch, content, data
):
    for setting in ("BLOCK_BYTES", "_PROBE_BYTES"):
        monkeypatch.setattr(blocks, setting, data.draw(st.integers(1, 5)))
    split_size = data.draw(st.integers(1, 9))
    size = len(content)
    path = f"{write_file_tree(tmp_path, {'a': content})}/a"
    splits = [
        blocks.FileSplit(path, size, start, min(start + split_size, size), None, False)
        for start in range(0, size, split_size)
    ]
    read_blocks = [
        block
        for split in splits
        for block in blocks.read_split(files.Store("file:"), split)
    ]
    assert [
        line.decode() for block in read_blocks for line in block.splitlines()
    ] == brute_force.file_lines(content)


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "compressed"])
def test_single_large_file_is_partitioned_evenly_across_cores(spark, tmp_path, pack):
    rng = random.Random(3)
    content = "".join(
        "é" * rng.randrange(90) + rng.choice(["\n", "\r", "\r\n", f"{n}\n"])
        for n in range(40_000)
    )
    name = "a.gz" if pack is gzip.compress else "a"
    lines_df = TextTree(
        spark, write_file_tree(tmp_path, {name: pack(content.encode())})
    ).lines()
    assert_rows_equal(
        lines_df, [(line,) for line in brute_force.file_lines(content.encode())]
    )
    partition_sizes = [
        count
        for _, count in collect_rows(lines_df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism and max(
        partition_sizes
    ) < 1.5 * min(partition_sizes)


def test_read_uses_listing_snapshot_and_fails_if_file_shrinks(spark, tmp_path):
    lines_df = read_lines(spark, write_file_tree(tmp_path, {"a": b"one\ntwo\n"}))
    write_file_tree(tmp_path, {"a": b"one\ntwo\nthree\n", "later": b"four"})
    assert_rows_equal(lines_df, [("a", "one"), ("a", "two")])
    write_file_tree(tmp_path, {"a": b"one"})
    with pytest.raises(PySparkException, match="/a: it has shrunk"):
        lines_df.select("line").collect()


def test_whole_file_reads_preserve_line_endings_and_empty_files(
    spark, tmp_path, either_reader
):
    content = "\ufeff\ufeffa\r\n\nb".encode() + b"\xff\r"
    contents = {"a": content, "d=1/a + b.gz": gzip.compress(content), "c.gz": content}
    contents |= {"e": b"", "f.gz": gzip.compress(b"")}
    tree = TextTree(spark, write_file_tree(tmp_path, contents))
    expected = [
        (
            *name.rpartition("/")[::2],
            "" if name[0] in "ef" else "\ufeffa\r\n\nb\ufffd\r",
        )
        for name in contents
    ]
    assert_rows_equal(tree.texts(tree.files.frame, "folder", "file_name"), expected)


def test_file_name_unsupported_by_available_readers_raises(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text, "can_open", lambda path: False)
    with pytest.raises(OSError, match="up._COPYING_"):
        read_lines(spark, write_file_tree(tmp_path, {"up._COPYING_": b"x"}))
