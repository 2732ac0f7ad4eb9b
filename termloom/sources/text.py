"""Read and write text files, split text columns into lines, and parse ``<id> <text>`` records."""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.plans.joins import lookup_join
from termloom.sources import files
from termloom.sources.blocks import (
    BLOCK_BYTES,
    EXTENSIONS,
    SIGNATURE_BYTES,
    FileSplit,
    detect_compression,
    read_split,
)
from termloom.sources.files import Store, can_open
from termloom.sources.listing import list_files

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# The low 33 bits of ``monotonically_increasing_id`` are the row index within the partition.
_PLACE_IN_PARTITION = (1 << 33) - 1

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 256 << 10
# Assign several splits per task so that short end-of-file splits do not skew task sizes.
PIECES_PER_TASK = 8
SMALLEST_PIECE_BYTES = 32 << 10

_READ_OPTIONS = {
    # Disable partition discovery for directories named key=value.
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
    # Skip Hadoop's checksum file lookup, which fails on local file names containing a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Spark's readers ignore files with this suffix.
UNLISTED_ENDING = "._COPYING_"

# An id is an integer in ASCII digits. It must also fit into 64 bits.
ID_PATTERN = r"\A[+-]?[0-9]+\z"

RECORD = "record"
BLANK = "blank"
BAD_ID = "bad_id"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, or recursively read a directory or glob pattern: ``[file_name, line]``.

    Lines end at CRLF, CR or LF. A leading byte order mark (BOM) is stripped, and invalid bytes are replaced
    with U+FFFD. Files and subdirectories named ``_*`` or ``.*`` are skipped as metadata; any other file
    is read or fails the job. A file is treated as compressed only if both its extension and its magic bytes
    indicate compression. Large files are split across tasks.
    """
    return TextTree(spark, path).lines("file_name")


def read_tree(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_lines`, plus the directory relative to `path` (empty at the root): ``[folder, file_name, line]``."""
    return TextTree(spark, path).lines("folder", "file_name")


class TextTree:
    """Reader for the text files under a path. Files are listed once on construction and can be read repeatedly.

    The listing is a DataFrame and tasks read files directly from its rows, so paths are not collected to the driver
    and the file count is unbounded. Tasks only fetch bytes; Spark handles decoding and line splitting. Spark's
    built-in reader needs an explicit path list, so it is used only where Hadoop is required: splitting a bzip2 file
    that is too large for one task, and reading filesystems that Arrow cannot access.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._store = files.filesystem_uri(files.qualify_path(spark, path))
        self._by_tasks = can_open(files.qualify_path(spark, path))
        self._task_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        #: ``[path, folder, file_name, n_bytes]``
        self.files = list_files(
            spark,
            path,
            self._by_tasks,
            n_bytes=F.zeroifnull(F.sum("n_bytes")),
            largest_unsplit=F.zeroifnull(
                F.max(F.when(_compression_extension().isNotNull(), F.col("n_bytes")))
            ),
            by_hadoop=F.count_if(self._by_hadoop),
        )
        self.n_files: int = self.files.rows
        self.n_bytes: int = self.files.totals["n_bytes"]
        total_cost_bytes = self.n_bytes + self.n_files * OPEN_COST_BYTES
        cores = min(
            spark.sparkContext.defaultParallelism,
            self.n_files + self.n_bytes // SMALLEST_PIECE_BYTES,
        )
        self._tasks = max(math.ceil(total_cost_bytes / self._task_bytes), cores, 1)

    def in_tasks(self, n_tasks: int) -> TextTree:
        """Return a copy that reuses the listing and raises parallelism to `n_tasks`, as far as input size allows."""
        tree = copy.copy(self)
        tree._tasks = max(
            min(n_tasks, self.n_bytes // (PIECES_PER_TASK * SMALLEST_PIECE_BYTES)),
            self._tasks,
        )
        return tree

    def lines(self, *columns: str) -> DataFrame:
        """Return one row per line with the given listing columns: ``[*columns, line]``."""
        split_bytes = max(
            math.ceil(self.n_bytes / self._tasks / PIECES_PER_TASK),
            SMALLEST_PIECE_BYTES,
        )
        blocks = self._read(self.files.frame, columns, split_bytes)
        cores = self.spark.sparkContext.defaultParallelism
        # Repartition to avoid skew if a compressed file, read by one task, exceeds twice the average bytes per core.
        if self.files.totals["largest_unsplit"] > max(
            2 * self.n_bytes / cores, SMALLEST_PIECE_BYTES
        ):
            blocks = blocks.repartition(self._tasks)
        return to_lines(blocks).drop("line_no")

    def texts(self, listing: DataFrame, *columns: str) -> DataFrame:
        """Return the full text of each file, including empty files, preserving line endings: ``[*columns, text]``.

        :param listing: the rows of `files`, optionally with extra columns.
        """
        empty_files = listing.where(F.col("n_bytes") == 0).select(
            *columns, F.lit("").alias("text")
        )
        return self._read(listing, columns, None).union(
            empty_files.coalesce(self._tasks)
        )

    def _read(
        self, listing: DataFrame, columns: Sequence[str], split_bytes: int | None
    ) -> DataFrame:
        """Read non-empty files as blocks of complete lines, or whole if `split_bytes` is None: ``[*columns, text]``."""
        listing = listing.where(F.col("n_bytes") > 0)
        parts = (
            [self._read_by_tasks(listing, columns, split_bytes)]
            if self._by_tasks or not self.n_bytes
            else []
        )
        for part in self._read_by_hadoop(whole=split_bytes is None):
            enriched = (
                lookup_join(
                    part, self.files.derive(listing), "path", "left", load="n_bytes"
                )
                if columns
                else part
            )
            parts.append(enriched.select(*columns, "text"))
        return reduce(DataFrame.union, parts).withColumn(
            "text", F.make_valid_utf8("text")
        )

    def _read_by_tasks(
        self, listing: DataFrame, columns: Sequence[str], split_bytes: int | None
    ) -> DataFrame:
        n_bytes = F.col("n_bytes")
        start = F.col("start")
        store_uri = self._store
        step = (
            F.when(_compression_extension().isNull(), split_bytes).otherwise(n_bytes)
            if split_bytes
            else n_bytes
        )
        split = F.struct(
            "path",
            n_bytes,
            start,
            F.least(start + step, n_bytes),
            _compression_extension(),
            self._by_hadoop,
        )
        splits = (
            listing.withColumn(
                "start",
                F.explode(
                    F.sequence(F.lit(0), n_bytes - 1, F.greatest(step, F.lit(1)))
                ),
            )
            .select(split.alias("piece"), *columns)
            .repartition(self._tasks)
        )

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store = Store(store_uri)
            for batch in batches:
                row_indices, buffer, buffered_bytes = [], [], 0
                for row_index, fields in enumerate(batch["piece"].to_pylist()):
                    blocks = read_split(store, FileSplit(*fields.values()))
                    for block in (
                        filter(None, blocks) if split_bytes else [b"".join(blocks)]
                    ):
                        if buffered_bytes >= BLOCK_BYTES:
                            yield batch.take(row_indices).set_column(
                                0, "text", pa.array(buffer, pa.binary())
                            )
                            row_indices, buffer, buffered_bytes = [], [], 0
                        row_indices.append(row_index)
                        buffer.append(block)
                        buffered_bytes += len(block)
                if row_indices:
                    yield batch.take(row_indices).set_column(
                        0, "text", pa.array(buffer, pa.binary())
                    )

        schema = StructType([*StructType.fromDDL("text binary"), *splits.schema[1:]])
        return splits.mapInArrow(read_blocks, schema).select(
            *columns, F.col("text").cast("string")
        )

    def _read_by_hadoop(self, whole: bool) -> Iterator[DataFrame]:
        """Yield ``[path, text]`` DataFrames from Spark's readers, with one row per line, or per file if `whole`."""
        encoded = F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        path = F.regexp_replace(F.url_decode(encoded), files.SCHEME_AND_HOST, "").alias(
            "path"
        )

        def strip_bom(text: Column) -> Column:
            return F.regexp_replace(
                F.make_valid_utf8(text), rf"\A{BYTE_ORDER_MARK}", ""
            ).alias("text")

        text_paths, misnamed_paths = self._hadoop_patterns
        if text_paths:
            df = self.spark.read.options(**_READ_OPTIONS).text(
                text_paths, wholetext=whole
            )
            yield df.select(
                path,
                (
                    strip_bom("value")
                    if whole
                    else F.concat("value", F.lit("\n")).alias("text")
                ),
            )
        if misnamed_paths:
            df = (
                self.spark.read.options(**_READ_OPTIONS)
                .format("binaryFile")
                .load(misnamed_paths)
            )
            yield df.select(path, strip_bom(F.col("content").cast("string")))

    @property
    def _by_hadoop(self) -> Column:
        """Whether a listed file needs Spark's reader, assuming its extension matches its content."""
        splittable = (_compression_extension() == "bz2") & (
            F.col("n_bytes") > self._task_bytes
        )
        return F.coalesce(splittable, F.lit(False)) if self._by_tasks else F.lit(True)

    @cached_property
    def _hadoop_patterns(self) -> tuple[list[str], list[str]]:
        """Escaped paths for Spark's readers: correctly named files, and uncompressed files named as compressed."""
        if not self.files.totals["by_hadoop"]:
            return [], []
        store_uri = self._store
        extension = _compression_extension().alias("extension")
        candidates = self.files.frame.where(
            self._by_hadoop & (F.col("n_bytes") > 0)
        ).select("path", extension)

        def filter_compressed(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            store = Store(store_uri)
            for batch in batches:
                is_compressed = []
                for path, extension in zip(*batch.to_pydict().values()):
                    with store.open(path) as file:
                        is_compressed.append(
                            bool(
                                detect_compression(
                                    extension, file.read(SIGNATURE_BYTES)
                                )
                            )
                        )
                yield batch.filter(is_compressed)

        def matches_extension(path: str, extension: str | None) -> bool:
            if self._by_tasks or not extension:
                return True
            return bool(
                detect_compression(
                    extension,
                    files.read_first_bytes(
                        self.spark, store_uri + path, SIGNATURE_BYTES
                    ),
                )
            )

        if self._by_tasks:
            repartitioned = candidates.repartition(
                min(self.files.totals["by_hadoop"], self._tasks)
            )
            candidates = repartitioned.mapInArrow(filter_compressed, candidates.schema)
        rows = candidates.collect()
        text_paths = []
        misnamed_paths = []
        with ThreadPoolExecutor() as pool:
            for row, is_match in zip(
                rows, pool.map(lambda row: matches_extension(*row), rows)
            ):
                (text_paths if is_match else misnamed_paths).append(
                    files.escape_glob(store_uri + row.path)
                )
                if row.path.endswith(UNLISTED_ENDING):
                    raise OSError(
                        f"cannot read {row.path}: Spark ignores that name, and Arrow cannot reach the store"
                    )
        return text_paths, misnamed_paths


def to_lines(df: DataFrame, column: str = "text") -> DataFrame:
    """Explode a text column into lines, using the same line endings as `read_lines`: ``[*, line_no, line]``."""
    normalized = F.replace(
        F.replace(column, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    split_df = df.withColumn(column, F.split(normalized, "\n"))
    other_columns = [name for name in df.columns if name != column]
    exploded = F.posexplode_outer(column).alias("line_no", "line")
    numbered = split_df.select(
        *other_columns, F.size(column).alias("_pieces"), exploded
    )
    # Keep the segment after the last line ending only if it is non-empty.
    return numbered.where(
        (F.col("line_no") < F.col("_pieces") - 1) | (F.col("line") != "")
    ).drop("_pieces")


def write_lines(lines: DataFrame, path: str, min_files: int = 0) -> None:
    """Write the ``line`` column to a new directory, with partition n in the file ``part-n*``.

    The ``_SUCCESS`` marker is written last, so output without one must be treated as incomplete.

    :param min_files: the number of leading partitions that get a file even if they are empty.
    """
    spark = lines.sparkSession
    files.require_not_exists(spark, path)
    # Readers strip a leading U+FEFF as a BOM. If it is part of the data, prepend another to preserve it.
    is_first_row = F.monotonically_increasing_id().bitwiseAND(_PLACE_IN_PARTITION) == 0
    bom_prefix = F.when(
        is_first_row & F.col("line").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    (
        lines.select(F.concat_ws("", bom_prefix, "line"))
        .write.option("maxRecordsPerFile", 0)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        .text(path)
    )
    if min_files:
        written = {
            name.split("-")[1]
            for name in files.list_names(spark, path)
            if name.startswith("part-")
        }
        for part_number in sorted({f"{n:05d}" for n in range(min_files)} - written):
            files.create_empty(spark, f"{path}/part-{part_number}-empty.txt")
    files.mark_complete(spark, path)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse and classify each ``line``: ``[*, doc_id, text, status]``.

    The id is the first space-delimited token, ignoring leading spaces. ``status`` is `RECORD`,
    `BLANK` (null or only spaces) or `BAD_ID`; ``doc_id`` is null unless the status is `RECORD`.
    """
    content = F.ltrim(F.coalesce("line", F.lit("")))
    token = F.substring_index(content, " ", 1)
    parsed_columns = {
        "doc_id": F.when(token.rlike(ID_PATTERN), token.try_cast("bigint")),
        "text": F.ltrim(F.substr(content, F.length(token) + 1)),
    }
    status = (
        F.when(F.col("doc_id").isNotNull(), RECORD)
        .when(content == "", BLANK)
        .otherwise(BAD_ID)
    )
    return lines.withColumns(parsed_columns).withColumn("status", status)


def parse_documents(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Parse lines into records, replacing ``line`` with ``doc_id`` and ``text``.

    Blank lines are skipped. A line with an invalid id fails the query, or is skipped if `strict` is False.
    """
    is_record = F.col("status") == RECORD
    if strict:
        # Validate inside the filter so the check runs even if the id column is pruned.
        error_message = F.concat(
            F.lit("bad document id: "), F.substring_index(F.ltrim("line"), " ", 1)
        )
        is_record = F.when(
            F.col("status") == BAD_ID, F.raise_error(error_message)
        ).otherwise(is_record)
    return classify_lines(lines).where(is_record).drop("line", "status")


def _compression_extension() -> Column:
    """Return the lowercase extension of ``file_name`` if it denotes a compression format, otherwise null."""
    extension = F.lower(F.substring_index("file_name", ".", -1))
    return F.when(
        F.col("file_name").contains(".") & extension.isin(EXTENSIONS), extension
    )
