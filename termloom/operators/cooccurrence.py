"""Build the co-occurrence matrix: how often ``w2`` appears anywhere after ``w1`` on the same line.

A pair is any two positions on one line, with ``w1`` the earlier term and ``w2`` the later one, so a line of
n terms has n(n-1)/2 pairs. Short lines are expanded in the task that reads them. A long line would make that task a
straggler, so it is split once into disjoint blocks, which are combined pairwise after a shuffle. No line is truncated.

On large inputs, each task dictionary-encodes its terms and pre-aggregates a few million pairs at a time. Sorting
integers avoids a hash table of strings, which causes spills when most pairs are distinct. The partial sums are
shuffled as stripes: one first term with its following terms and their counts. The matrix is hash-partitioned on both
terms into a square grid of tiles, and stripes are split at tile boundaries, so even the most frequent term is salted
across a full row of tiles. The grid grows with the number of pairs, which bounds the size of each merge; a partition
may hold many tiles.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from termloom.functions.columns import (
    tokens_after,
    bind,
    explode_range,
    histogram,
    sum_if,
)
from termloom.functions.tokens import Tokenizer, terms
from termloom.operators.counts import terms_in_context
from termloom.plans.joins import SALT, SaltingPlan, lookup_join
from termloom.plans.sized import Sized, checkpoint, store

# Up to this many pairs per core, all of a task's cells fit in memory.
MODEST_PAIRS_PER_CORE = 2_000_000

LONG_LINE_BYTES = 2_048
BLOCK_TERMS = 512
# Assumed bytes per term, used to estimate a short line's pair count from its length.
TYPICAL_TERM_BYTES = 6
PAIRS_PER_TASK = 4_000_000
# Number of cells a task can aggregate and sort in memory.
CELLS_PER_TASK = 1_000_000
# Cap on shuffle partitions, unless the session setting is higher. At the cap, tasks run longer but use no more memory.
MAX_TASKS = 1 << 14

_PACKED = "tile bigint, leaders binary, widths binary, followers binary, sums binary"
BUFFER_PAIRS = 1 << 22
# Buffer cost of one term, measured in pairs. This limits a buffer to about 2**18 terms, so two term IDs and a
# tile ID from a grid of up to MAX_GRID_SIDE tiles per side fit in one 64-bit key.
_TERM_ROOM = 16
MAX_GRID_SIDE = 1 << 13

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pair_counts(
    lines: DataFrame,
    by: Sequence[str] = (),
    tokenize: Tokenizer = terms,
    weight: str | None = None,
) -> DataFrame:
    """Count the occurrences of each ordered term pair: ``[*by, w1, w2, cnt]``.

    Small inputs use Spark's native aggregation. On large inputs its hash tables would spill in every task, so
    `merge_partial_stripes` is used instead. In both cases the lines are read twice and tokenized once.

    :param by: low-cardinality grouping columns, such as a week or a feed.
    :param weight: a non-null column giving the weight of each pair on a line. By default each pair counts as 1.
    """
    pairs = LinePairs(lines, [*by, weight] if weight else by, tokenize)
    if not pairs.is_modest:
        return merge_partial_stripes(pairs, by, weight)
    weighted_count = F.col("cnt") * F.col(weight) if weight else F.col("cnt")
    return aggregate_by_pair(pairs.counted(), F.sum(weighted_count).alias("cnt"), by=by)


def symmetric_counts(lines: DataFrame, with_diagonal: bool = True) -> DataFrame:
    """Count unordered pairs, normalized to ``w1 <= w2``: ``[w1, w2, forward_cnt, backward_cnt, cnt]``.

    ``forward_cnt`` counts the pairs in which ``w1`` comes first, including a term paired with itself.
    """
    pairs = LinePairs(lines)
    if pairs.is_modest:
        normalized = (
            pairs.counted()
            .withColumn("in_order", F.col("w1") <= F.col("w2"))
            .withColumns({"w1": F.least("w1", "w2"), "w2": F.greatest("w1", "w2")})
        )
        counts = aggregate_by_pair(
            normalized,
            sum_if(F.col("in_order"), "cnt").alias("forward_cnt"),
            F.sum("cnt").alias("cnt"),
        )
    else:
        counts = merge_partial_stripes(pairs, folded=True)
    if not with_diagonal:
        counts = counts.where(F.col("w1") != F.col("w2"))
    return counts.select(
        "w1",
        "w2",
        "forward_cnt",
        (F.col("cnt") - F.col("forward_cnt")).alias("backward_cnt"),
        "cnt",
    )


def term_margins(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row and column sums of the matrix: ``[*by, term, cnt, starts, ends]``.

    ``cnt`` counts the term's occurrences, ``starts`` the pairs where it is ``w1`` and ``ends`` those where it is
    ``w2``. These are derived from token positions alone, so the cost is linear in the size of the text.
    """
    tokens = terms_in_context(lines, by)
    return tokens.groupBy(*by, "term").agg(
        F.count("*").alias("cnt"),
        F.sum(F.size("terms") - 1 - F.col("pos")).alias("starts"),
        F.sum("pos").alias("ends"),
    )


def margin_table(lines: DataFrame) -> Sized:
    """Checkpoint `term_margins` with a unique ``term_id``, recording the ``tokens`` and ``pairs`` totals."""
    margins = term_margins(lines).withColumn("term_id", F.monotonically_increasing_id())
    return checkpoint(
        margins, tokens=F.zeroifnull(F.sum("cnt")), pairs=F.zeroifnull(F.sum("starts"))
    )


def marginals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the pairs that start with each term, omitting zero counts: ``[*by, w1, marginal]``."""
    margins = term_margins(lines, by).where(F.col("starts") > 0)
    return margins.select(
        *by, F.col("term").alias("w1"), F.col("starts").alias("marginal")
    )


def with_margins(cells: DataFrame, margins: Sized, how: str = "inner") -> DataFrame:
    """Join each cell to its margins, adding ``id1`` and ``starts`` for ``w1``, and ``id2`` and ``ends`` for ``w2``."""
    w1_margins = margins.select(
        F.col("term").alias("w1"), F.col("term_id").alias("id1"), "starts"
    )
    w2_margins = margins.select(
        F.col("term").alias("w2"), F.col("term_id").alias("id2"), "ends"
    )
    return lookup_join(
        lookup_join(cells, w1_margins, "w1", how, load="starts"),
        w2_margins,
        "w2",
        how,
        load="ends",
    )


def stored_with_margins(
    cells: DataFrame, margins: Sized, *columns: Column | str
) -> Sized:
    """Select `columns` from the result of `with_margins` and materialize them.

    Most cells pair two frequent terms. If the full vocabulary is too large to broadcast, its most frequent terms are
    still broadcast, and only cells containing a rarer term are shuffled.
    """
    if margins.fits_broadcast or not (frequent_terms := margins.heaviest("cnt")).rows:
        return store(with_margins(cells, margins).select(*columns))
    unmatched_cell = F.when(
        F.col("id1").isNull() | F.col("id2").isNull(), F.struct(*cells.columns)
    ).alias("_pending")
    first_pass = store(
        with_margins(cells, frequent_terms, "left").select(*columns, unmatched_cell)
    )
    is_matched = F.col("_pending").isNull()
    second_pass = store(
        with_margins(
            first_pass.frame.where(~is_matched).select("_pending.*"), margins
        ).select(*columns)
    )
    return first_pass.derive(
        first_pass.frame.where(is_matched).drop("_pending").union(second_pass.frame)
    )


def with_relative_frequency(
    cells: DataFrame, margins: Sized, n_rows: int | None = None
) -> DataFrame:
    """Add ``rel_freq``: each cell's ``cnt`` divided by the ``starts`` of its ``w1`` in ``[term, starts]``.

    See `lookup_join` for `n_rows`.
    """
    joined = lookup_join(
        cells,
        margins.select(F.col("term").alias("w1"), "starts"),
        "w1",
        load="starts",
        n_rows=n_rows,
    )
    return joined.select(
        *cells.columns, (F.col("cnt") / F.col("starts")).alias("rel_freq")
    )


def relative_frequency(lines: DataFrame) -> DataFrame:
    """Compute each cell's fraction of all pairs that start with its ``w1``: ``[w1, w2, cnt, rel_freq]``."""
    margins = margin_table(lines)
    return with_relative_frequency(pair_counts(lines), margins)


def merged_relative_frequency(partial_counts: DataFrame) -> DataFrame:
    """Compute `relative_frequency` from materialized ``[w1, w2, cnt]`` counts that may have a few rows per cell.

    Rows are shuffled once, by ``w1`` and a salt derived from ``w2``. This co-locates the rows of each cell with
    each other and with the total for their ``w1``.
    """
    totals = partial_counts.groupBy("w1").agg(
        F.sum("cnt").alias("starts"), F.count("*").alias("cells")
    )
    margins = checkpoint(totals, cells=F.zeroifnull(F.sum("cells")))
    default_partitions = int(
        partial_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(
        min(math.ceil(margins.totals["cells"] / CELLS_PER_TASK), MAX_TASKS),
        default_partitions,
    )
    salting = SaltingPlan.for_loads(margins.frame, ["w1"], F.col("cells"), n_partitions)
    join_keys = ["w1", SALT]
    salted = salting.scatter(partial_counts, by=["w2"]).repartition(
        n_partitions, *join_keys
    )
    cells = salted.groupBy(*join_keys, "w2").agg(F.sum("cnt").alias("cnt"))
    joined = cells.join(
        salting.replicate(margins.frame)
        .repartition(n_partitions, *join_keys)
        .hint("merge"),
        join_keys,
    )
    return joined.select(
        "w1", "w2", "cnt", (F.col("cnt") / F.col("starts")).alias("rel_freq")
    )


def filter_to_vocabulary(
    lines: DataFrame, vocabulary: Sized, load: str, tokenize: Tokenizer = terms
) -> DataFrame:
    """Deduplicate lines, then remove terms not in `vocabulary`: ``[line, copies]``. Tokenize the result with `spaced`.

    Rather than regrouping all tokens to rebuild a line, this collects only the few positions to remove.

    :param load: the vocabulary column that holds each term's frequency.
    """
    distinct_lines = lines.groupBy("line").agg(F.count("*").alias("copies"))
    columns = {
        "line": F.array_join(tokenize("line"), " "),
        "_line": F.monotonically_increasing_id(),
    }
    indexed_lines = checkpoint(distinct_lines.withColumns(columns)).frame.where(
        F.col("line") != ""
    )
    tokens = indexed_lines.select(
        "_line", F.posexplode(spaced("line")).alias("pos", "term")
    )
    oov_tokens = lookup_join(
        tokens, vocabulary.select("term", load), "term", "left_anti", load=load
    )
    oov_positions = oov_tokens.groupBy("_line").agg(F.collect_list("pos").alias("gaps"))

    def remove_oov_terms(line_terms: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(line_terms) - 1), "gaps")
        return F.array_join(F.transform(positions, lambda pos: line_terms[pos]), " ")

    line = F.when(F.col("gaps").isNull(), F.col("line")).otherwise(
        bind(spaced("line"), remove_oov_terms)
    )
    filtered = indexed_lines.join(oov_positions.hint("merge"), "_line", "left").select(
        line.alias("line"), "copies"
    )
    return checkpoint(filtered).frame.where(F.col("line") != "")


def spaced(line: Column | str) -> Column:
    """Tokenize a line whose terms are separated by single spaces."""
    return F.split(line, " ")


def aggregate_by_pair(
    pairs: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows by term pair: ``[*by, w1, w2, *aggregates]``.

    Terms contain no spaces, so both are concatenated into one key, which is faster to hash and shuffle. Casting the
    key to binary bypasses Spark's small first-level aggregation hash map, which only helps with low-cardinality keys.
    Shuffling on both terms distributes the cells of a hot ``w1`` across all partitions.
    """
    cells = pairs.groupBy(
        *by, F.concat_ws(" ", "w1", "w2").cast("binary").alias("_pair")
    ).agg(*aggregates)
    w1, w2 = (
        F.substring_index(F.col("_pair").cast("string"), " ", side) for side in (1, -1)
    )
    return cells.select(
        *by, w1.alias("w1"), w2.alias("w2"), *cells.columns[len(by) + 1 :]
    )


class LinePairs:
    """Views of the term pairs in a DataFrame of lines, retaining the columns in `keep`.

    The constructor reads the lines once to estimate the pair count and checkpoint the blocks of long lines. Each view
    reads the lines again, and no line is tokenized twice.

    :param spread: whether to repartition a large input so that no task generates more than about
        `PAIRS_PER_TASK` pairs. Use this when tasks must hold all their pairs in memory.
    """

    def __init__(
        self,
        lines: DataFrame,
        keep: Sequence[str] = (),
        tokenize: Tokenizer = terms,
        spread: bool = False,
    ):
        self.keep = list(keep)
        n_bytes = F.octet_length("line")
        n_terms = F.size("terms")
        is_short = n_bytes <= LONG_LINE_BYTES
        self._ordinary_lines = lines.where(is_short)
        self._tokenize = tokenize
        self._ordinary = self._ordinary_lines.select(
            *keep, tokenize("line").alias("span")
        )

        observation = Observation()
        short_line_pairs = F.sum(F.when(is_short, _estimate_line_pairs())).alias(
            "pairs"
        )
        long_lines = (
            lines.select(*keep, "line")
            .observe(observation, short_line_pairs)
            .where(~is_short)
        )
        blocks = (
            long_lines.select(
                *keep,
                F.monotonically_increasing_id().alias("_line"),
                tokenize("line").alias("terms"),
            )
            .withColumn(
                "_blocks",
                F.greatest(F.ceil(n_terms / BLOCK_TERMS), F.lit(1)).cast("int"),
            )
            .withColumn("_block", explode_range(F.col("_blocks")))
            .withColumns(
                {
                    "_terms": n_terms,
                    "terms": F.slice(
                        "terms", F.col("_block") * BLOCK_TERMS + 1, BLOCK_TERMS
                    ),
                }
            )
        )
        self._blocks = checkpoint(
            blocks, pairs=F.zeroifnull(F.sum(_estimate_block_pairs()))
        )
        #: estimated number of pairs
        self.estimate: float = (
            observation.get.get("pairs") or 0
        ) + self._blocks.totals["pairs"]
        self._cores = lines.sparkSession.sparkContext.defaultParallelism
        self._widest = max(
            MAX_TASKS, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        #: whether Spark's native aggregation can sum the pairs without spilling
        self.is_modest = self.estimate <= MODEST_PAIRS_PER_CORE * self._cores
        if spread and not self.is_modest:
            repartitioned = self._ordinary_lines.select(*keep, "line").repartition(
                self.tasks_for(self.estimate)
            )
            self._ordinary = repartitioned.select(*keep, tokenize("line").alias("span"))

    def tasks_for(self, pairs: float) -> int:
        """Return the number of tasks to use for the given pair count."""
        return max(min(math.ceil(pairs / PAIRS_PER_TASK), self._widest), self._cores)

    def sample(self, n_pairs: int) -> DataFrame:
        """Draw a roughly representative ``[w1, w2]`` sample of about `n_pairs` rows, tokenizing only sampled lines."""

        def sample_rows(rows: DataFrame, pairs: Column) -> DataFrame:
            draws = F.floor(pairs * (n_pairs / max(self.estimate, n_pairs)) + F.rand(0))
            return rows.withColumn("draws", draws).where(F.col("draws") > 0)

        short_lines = sample_rows(self._ordinary_lines, _estimate_line_pairs()).select(
            "draws", self._tokenize("line").alias("terms")
        )
        spans = short_lines.union(
            sample_rows(self._blocks.frame, _estimate_block_pairs()).select(
                "draws", "terms"
            )
        )
        n_terms = F.size("terms")
        anchor_pos = F.col("one")
        sampled_positions = (
            spans.select("terms", explode_range(F.col("draws")))
            .withColumn("one", (F.rand(1) * n_terms).cast("int"))
            .withColumn(
                "other",
                F.try_mod(
                    anchor_pos + 1 + (F.rand(2) * (n_terms - 1)).cast("int"), n_terms
                ),
            )
        )
        w1, w2 = (
            F.get("terms", select_pos("one", "other"))
            for select_pos in (F.least, F.greatest)
        )
        return sampled_positions.select(w1.alias("w1"), w2.alias("w2")).dropna()

    def spans(self) -> DataFrame:
        """Return bounded-size spans that cover each pair exactly once: ``[*keep, span, beyond]``.

        If ``beyond`` is null, the row represents the pairs within ``span``. Otherwise it represents the Cartesian
        product of ``span`` and ``beyond``.
        """
        short_spans = self._ordinary.withColumn(
            "beyond", F.lit(None).cast("array<string>")
        )
        if not self._blocks.rows:
            return short_spans
        block_pair_keys = {
            "_low": F.least("_block", "_other"),
            "_high": F.greatest("_block", "_other"),
        }
        is_first = F.col("_block") == F.col("_low")
        block_pairs = self._gather(
            explode_range(F.col("_blocks")), block_pair_keys
        ).agg(
            F.first(F.when(is_first, F.col("terms")), ignorenulls=True).alias("span"),
            F.first(F.when(~is_first, F.col("terms")), ignorenulls=True).alias(
                "beyond"
            ),
        )
        return short_spans.unionByName(block_pairs.select(*short_spans.columns))

    def tails(self) -> DataFrame:
        """Return ``[*keep, w1, tail]``, where ``w1`` pairs with each term in ``tail``. Long tails span several rows.

        Filter on ``w1`` before calling `followers` to avoid generating pairs for other terms.
        """
        return _explode_first_terms(self.spans()).select(
            *self.keep, "w1", _following_terms().alias("tail")
        )

    def counted(self) -> DataFrame:
        """Return partial pair counts, ready to be summed: ``[*keep, w1, w2, cnt]``.

        Long lines repeat terms, so most of their pairs are counted by multiplying frequencies rather than enumerated.
        """
        if not self._blocks.rows:
            return followers(self.tails()).withColumn("cnt", F.lit(1).cast("long"))
        is_cross_block = F.col("beyond").isNotNull()
        left_hist, right_hist = (
            F.when(is_cross_block, histogram(side, "term", "cnt"))
            for side in ("span", "beyond")
        )
        with_histograms = self.spans().withColumns(
            {"here": left_hist, "there": right_hist}
        )
        compacted = with_histograms.select(
            *self.keep,
            F.coalesce("here.term", "span").alias("span"),
            F.col("here.cnt").alias("span_counts"),
            F.col("there.term").alias("beyond"),
            F.col("there.cnt").alias("beyond_counts"),
        )
        first_terms = _explode_first_terms(compacted).withColumn(
            "times", F.get("span_counts", "offset")
        )
        pairs = first_terms.select(
            "*", F.posexplode(_following_terms()).alias("index", "w2")
        )
        product = F.col("times") * F.get("beyond_counts", "index")
        return pairs.select(
            *self.keep, "w1", "w2", F.coalesce(product, F.lit(1)).alias("cnt")
        )

    def occurrences(self) -> DataFrame:
        """Return each term occurrence with all subsequent terms on its line: ``[*keep, pos, w1, tail]``."""
        spans = self._ordinary.withColumns({"start": F.lit(0), "width": F.size("span")})
        if self._blocks.rows:
            suffix = F.flatten(
                F.sort_array(F.collect_list(F.struct("_block", "terms")))["terms"]
            ).alias("span")
            suffixes = self._gather(
                explode_range(F.col("_block") + 1),
                {"start": F.col("_other") * BLOCK_TERMS},
            ).agg(suffix)
            spans = spans.unionByName(
                suffixes.withColumn("width", F.lit(BLOCK_TERMS)).select(*spans.columns)
            )
        first_terms = spans.select(
            "*", F.posexplode(F.slice("span", 1, F.col("width"))).alias("offset", "w1")
        )
        pos = F.col("start") + F.col("offset")
        tail = tokens_after("span", F.col("offset"))
        return first_terms.select(
            *self.keep, pos.alias("pos"), "w1", tail.alias("tail")
        )

    def _gather(
        self, other_blocks: Column, group_keys: dict[str, Column]
    ) -> GroupedData:
        """Replicate each block once per ``_other`` block of its line, and group the replicas by line and `group_keys`.

        Blocks are repartitioned before replication to balance the shuffle write across tasks.
        """
        blocks = self._blocks.frame
        n_partitions = self.tasks_for(self._blocks.totals["pairs"])
        replicas = (
            blocks.repartition(n_partitions, "_line", "_block")
            .withColumn("_other", other_blocks)
            .withColumns(group_keys)
        )
        return replicas.repartition(n_partitions, "_line", *group_keys).groupBy(
            "_line", *group_keys, *self.keep
        )


def followers(tails: DataFrame) -> DataFrame:
    """Explode the ``tail`` column into one row per following term ``w2``."""
    other_columns = [name for name in tails.columns if name != "tail"]
    # A plain explode would make Spark compute every tail two more times just to check whether it is empty.
    return tails.select(*other_columns, F.explode_outer("tail").alias("w2")).where(
        F.col("w2").isNotNull()
    )


def merge_partial_stripes(
    pairs: LinePairs,
    by: Sequence[str] = (),
    weight: str | None = None,
    folded: bool = False,
) -> DataFrame:
    """Sum pair counts per group: ``[*by, w1, w2, cnt]``. The `by` columns should have low cardinality.

    :param weight: a column giving the weight of each pair on a line. By default each pair counts as 1.
    :param folded: whether to combine both orders under ``w1 <= w2``, reporting that order's count as ``forward_cnt``.
    """
    spans = pairs.spans()
    n_partitions = pairs.tasks_for(pairs.estimate)
    side = min(
        math.isqrt(2 * max(math.ceil(pairs.estimate / PAIRS_PER_TASK), n_partitions)),
        MAX_GRID_SIDE,
    )
    is_integral = weight is None or isinstance(
        spans.schema[weight].dataType, IntegralType
    )
    sql_type, dtype = ("bigint", np.int64) if is_integral else ("double", np.float64)

    def build_schema(columns: str) -> StructType:
        return StructType(
            [*(spans.schema[name] for name in by), *StructType.fromDDL(columns)]
        )

    def build_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            rows for buffer in buffers(batches) for rows in _iter_groups(buffer, by)
        ):
            packed = _pack_cells(sum_spans(rows, side, weight), dtype)
            if folded:
                row, column = np.divmod(packed["tile"], side)
                packed["tile"] = np.minimum(row, column) * side + np.maximum(
                    row, column
                )
            yield pa.record_batch(
                {name: pa.repeat(rows[name][0], len(packed["tile"])) for name in by}
                | packed
            )

    def merge_tile(stripes: pa.Table) -> pa.Table:
        cells = _merge_stripes(stripes, dtype, folded)
        return pa.table(
            {name: pa.repeat(stripes[name][0], len(cells["cnt"])) for name in by}
            | cells
        )

    output_schema = build_schema(
        f"w1 string, w2 string, cnt {sql_type}"
        + (f", forward_cnt {sql_type}" if folded else "")
    )
    shuffled = spans.mapInArrow(build_stripes, build_schema(_PACKED)).repartition(
        n_partitions, *by, "tile"
    )
    return shuffled.groupBy(*by, "tile").applyInArrow(merge_tile, output_schema)


class Cells(NamedTuple):
    """Aggregated pair counts, sorted by tile and first term. Terms are encoded as indices into `vocabulary`."""

    vocabulary: pa.Array
    tiles: np.ndarray
    firsts: np.ndarray
    seconds: np.ndarray
    sums: np.ndarray


def buffers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows from `LinePairs.spans` into buffers of about `BUFFER_PAIRS` pairs each."""
    buffered, buffered_cost = [], 0
    for batch in batches:
        left_sizes = _list_lengths(batch["span"])
        right_sizes = _list_lengths(batch["beyond"])
        row_costs = np.where(
            right_sizes > 0, left_sizes * right_sizes, left_sizes * left_sizes // 2
        ) + _TERM_ROOM * (left_sizes + right_sizes + 1)
        buffer_ids = (buffered_cost + np.cumsum(row_costs)) // BUFFER_PAIRS
        start = 0
        for end in np.flatnonzero(np.diff(buffer_ids, prepend=0)) + 1:
            yield pa.concat_batches([*buffered, batch[start:end]])
            buffered, start = [], end
        buffered.append(batch[start:])
        buffered_cost = (buffered_cost + row_costs.sum()) % BUFFER_PAIRS
    if buffered:
        yield pa.concat_batches(buffered)


def sum_spans(spans: pa.RecordBatch, side: int = 1, weight: str | None = None) -> Cells:
    """Aggregate the pairs in a buffer, counting each as 1 or as the `weight` of its row.

    Each term is hashed into one of `side` buckets, and the buckets of a cell's two terms determine its tile.
    """
    left_sizes = _list_lengths(spans["span"])
    right_sizes = _list_lengths(spans["beyond"])
    encoded = pa.concat_arrays(
        [spans["span"].flatten(), spans["beyond"].flatten()]
    ).dictionary_encode()
    n_terms = len(encoded.dictionary)
    term_bytes = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    buckets = np.fromiter(map(zlib.crc32, term_bytes), np.int64) % side
    # A pair's key is the sum of its w1 and w2 components.
    w1_keys = (buckets * side * n_terms + np.arange(n_terms)) * n_terms
    w2_keys = buckets * n_terms * n_terms + np.arange(n_terms)
    left_ids, right_ids = np.split(encoded.indices.to_numpy(), [left_sizes.sum()])
    left_ends = np.cumsum(left_sizes)
    right_ends = np.cumsum(right_sizes)
    weights = spans[weight].to_numpy() if weight else np.ones(len(left_sizes), np.int64)

    tail_sizes = (
        np.repeat(left_ends, left_sizes) - np.arange(1, len(left_ids) + 1)
    ) * np.repeat(right_sizes == 0, left_sizes)
    w2_positions = np.repeat(
        np.arange(1, len(left_ids) + 1) - (np.cumsum(tail_sizes) - tail_sizes),
        tail_sizes,
    )
    w2_positions += np.arange(len(w2_positions))
    keys = np.repeat(w1_keys[left_ids], tail_sizes)
    keys += w2_keys[left_ids][w2_positions]
    partials = [
        (
            (keys, np.repeat(np.repeat(weights, left_sizes), tail_sizes))
            if weight
            else np.unique(keys, return_counts=True)
        )
    ]

    for row in np.flatnonzero(right_sizes):
        w1_ids, w1_counts = np.unique(
            left_ids[left_ends[row] - left_sizes[row] : left_ends[row]],
            return_counts=True,
        )
        w2_ids, w2_counts = np.unique(
            right_ids[right_ends[row] - right_sizes[row] : right_ends[row]],
            return_counts=True,
        )
        products = np.outer(w1_counts * weights[row], w2_counts)
        partials.append(
            (np.add.outer(w1_keys[w1_ids], w2_keys[w2_ids]).ravel(), products.ravel())
        )

    keys, sums = (
        sum_by_key(*map(np.concatenate, zip(*partials)))
        if weight or len(partials) > 1
        else partials[0]
    )
    stripe_keys = keys // max(n_terms, 1)
    tiles = stripe_keys // max(n_terms, 1)
    return Cells(
        encoded.dictionary,
        tiles,
        stripe_keys - tiles * n_terms,
        keys - stripe_keys * n_terms,
        sums,
    )


def sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order, followed by the per-key sums of each value array."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], *(
        np.add.reduceat(values[order], starts) for values in value_arrays
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def _iter_groups(rows: pa.RecordBatch, by: Sequence[str]) -> Iterator[pa.RecordBatch]:
    if not by:
        yield rows
        return
    group_ids = rows[by[0]].dictionary_encode(null_encoding="encode").indices.to_numpy()
    for group_id in np.unique(group_ids):
        yield from _iter_groups(rows.filter(group_ids == group_id), by[1:])


def _pack_cells(cells: Cells, dtype: type) -> dict:
    """Serialize cells to the `_PACKED` schema, with space-delimited terms and numbers as contiguous bytes."""
    stripe_starts = run_starts(cells.tiles * len(cells.vocabulary) + cells.firsts)
    tile_stripe_offsets = np.append(
        run_starts(cells.tiles[stripe_starts]), len(stripe_starts)
    )
    stripe_cell_offsets = np.append(stripe_starts, len(cells.sums))
    tile_cell_offsets = stripe_cell_offsets[tile_stripe_offsets]
    vocabulary = cells.vocabulary.cast(pa.binary())

    def pack_terms(term_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, vocabulary.take(term_ids)), b" "
        )

    def pack_numbers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [values[start:end].tobytes() for start, end in zip(offsets, offsets[1:])],
            pa.binary(),
        )

    return {
        "tile": cells.tiles[tile_cell_offsets[:-1]],
        "leaders": pack_terms(cells.firsts[stripe_starts], tile_stripe_offsets),
        "widths": pack_numbers(
            np.diff(stripe_cell_offsets).astype(np.int32), tile_stripe_offsets
        ),
        "followers": pack_terms(cells.seconds, tile_cell_offsets),
        "sums": pack_numbers(cells.sums.astype(dtype, copy=False), tile_cell_offsets),
    }


def _merge_stripes(stripes: pa.Table, dtype: type, folded: bool) -> dict:
    def unpack_numbers(name: str, value_dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(stripes[name].to_pylist()), value_dtype)

    widths = unpack_numbers("widths", np.int32)
    sums = unpack_numbers("sums", dtype)
    joined_terms = b" ".join(
        [*stripes["leaders"].to_pylist(), *stripes["followers"].to_pylist()]
    )
    encoded = (
        pc.split_pattern(pa.array([joined_terms]), " ").flatten().dictionary_encode()
    )
    vocabulary = encoded.dictionary.cast(pa.string())
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    if folded:
        order = pc.sort_indices(vocabulary).to_numpy()
        vocabulary = vocabulary.take(order)
        term_ids = np.argsort(order)[term_ids]
    w1_ids = np.repeat(term_ids[: len(widths)], widths)
    w2_ids = term_ids[len(widths) :]
    counts = {"cnt": sums}
    if folded:
        counts["forward_cnt"] = sums * (w1_ids <= w2_ids)
        w1_ids, w2_ids = np.minimum(w1_ids, w2_ids), np.maximum(w1_ids, w2_ids)
    keys, *totals = sum_by_key(w1_ids << 32 | w2_ids, *counts.values())
    return {
        "w1": vocabulary.take(keys >> 32),
        "w2": vocabulary.take(keys & 0xFFFFFFFF),
        **dict(zip(counts, totals)),
    }


def _explode_first_terms(spans: DataFrame) -> DataFrame:
    return spans.select("*", F.posexplode_outer("span").alias("offset", "w1")).where(
        F.col("w1").isNotNull()
    )


def _following_terms() -> Column:
    """Return the terms that pair with ``w1`` in a row from `_explode_first_terms`."""
    return F.coalesce("beyond", tokens_after("span", F.col("offset")))


def _estimate_line_pairs() -> Column:
    return (F.octet_length("line") / TYPICAL_TERM_BYTES) ** 2 / 2


def _estimate_block_pairs() -> Column:
    """Estimate a block's proportional share of the pairs in its long line."""
    return F.size("terms") / 2 * F.col("_terms")
