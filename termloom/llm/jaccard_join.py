"""
Exact Jaccard similarity self-join on word shingles, using multiple prefix filters (Rong et al. 2013).

With every set sorted by the same global ordering, two sets can have similarity at least t only if their prefixes
overlap, where a prefix is the first floor((1 - t) * size) + 1 shingles. This holds for any ordering, so candidates must
pass the filter under several. The first ordering is by frequency and generates candidates; the others are random and
prune them.

Every ordering starts with the singleton shingles, which occur in only one set. A set whose prefix contains only
singletons has no matches, which eliminates most documents before any set is shuffled. When many sets share a prefix,
those close to a pivot set are first grouped into a cluster, within which pairwise comparisons are skipped. The rest are
compared in tiles, where each filter is a bitmap of sets and pairs are verified using only the few shingles in which
both differ from the tile's majority.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.columns import bind, hash_bucket, explode_range
from termloom.llm.batches import (
    DOC_KEY_COLUMNS,
    lengths_to_offsets,
    coalesce_slices,
    key_columns,
    list_offsets,
    map_slices,
    map_partition_slices,
    split_by_key,
    pack_metadata,
    unpack_metadata,
)
from termloom.llm.words import Words, ngram_hashes, permute_uint64
from termloom.operators.components import connected_components
from termloom.plans.joins import lookup_join, salted_join
from termloom.plans.sized import Sized, checkpoint, repartition_small_input

SHINGLE_WORDS = 5
THRESHOLD = 0.8
ORDERS = 3

# Bounds on the number of shingles per block of a cell. Each set counts as at least SMALLEST_LOAD shingles.
MIN_BLOCK_LOAD, MAX_BLOCK_LOAD = 1 << 14, 1 << 19
SMALLEST_LOAD = 256

TILE_SCHEMA = "node long, root long, outside long"
_RESULT_BYTES = 1 << 16


def jaccard_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Assign documents to connected components, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    docs = repartition_small_input(spark.read.parquet(f"{table_dir}/documents.parquet"))
    return jaccard_join(docs, shingle_words=4, threshold=0.85)


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), held AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN held USING (doc_id) GROUP BY doc_id
), shares AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common FROM held a JOIN held b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shares JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE one <> other AND 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    orders: int = ORDERS,
) -> DataFrame:
    """Return ``[doc_id, n_shingles, component_id, n_links]`` for each row of `docs`.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document becomes a set of distinct shingles, compared
    by 64-bit hash; a text with fewer than `shingle_words` words is a single shingle. Two rows are linked if the Jaccard
    similarity of their sets is at least `threshold`. ``n_links`` counts a row's links, and ``component_id`` is the
    smallest id in its connected component.

    Text that is null or has no words has no links, and long text is never truncated. Rows with the same id are
    separate documents, so duplicate rows link to each other. ``component_id`` is null only if every id in the component
    is null. Other columns are ignored regardless of name, and empty input produces no rows.
    """
    labelled = _JaccardJoin(
        shingle_words, Fraction(str(threshold)), orders, counts_links=True
    ).label(docs)
    return labelled.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    orders: int = ORDERS,
) -> DataFrame:
    """Deduplicate `docs`, keeping only the row with the smallest id in each `jaccard_join` component.

    Ties on id are broken by a hash of the text. If both are equal, an arbitrary row is kept. Rows without words are
    always kept. Other columns are passed through regardless of name.
    """
    labelled = _JaccardJoin(
        shingle_words, Fraction(str(threshold)), orders, counts_links=False
    ).label(docs)
    is_representative = (F.col("first.rank") == F.col("rank")) & (
        F.col("first.text_hash") == F.col("text_hash")
    )
    linked = (
        labelled.where(F.col("n_links") > 0)
        .groupBy(*DOC_KEY_COLUMNS, is_representative.alias("leads"))
        .agg(F.count("*").alias("rows"))
    )
    duplicate_keys = checkpoint(
        linked.where(~F.col("leads") | (F.col("rows") > 1)),
        repeated_leaders=F.count_if("leads"),
    )

    flagged_docs = lookup_join(
        pack_metadata(docs, *key_columns()),
        duplicate_keys,
        DOC_KEY_COLUMNS,
        "left",
        load="rows",
    )
    deduplicated = flagged_docs.where(F.col("leads").isNull())
    if duplicate_keys.totals["repeated_leaders"]:
        deduplicated = deduplicated.unionByName(
            flagged_docs.where(F.col("leads")).dropDuplicates(list(DOC_KEY_COLUMNS))
        )
    return unpack_metadata(deduplicated, docs)


@dataclass(frozen=True)
class _JaccardJoin:
    """A configured similarity join. If `counts_links` is false, ``n_links`` only indicates whether a row has links."""

    shingle_words: int
    threshold: Fraction
    orders: int
    counts_links: bool

    def __post_init__(self):
        if self.shingle_words < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words and orders must be positive, and threshold above 0 and at most 1"
            )

    def label(self, docs: DataFrame) -> DataFrame:
        """Return ``[doc_id, rank, text_hash, size]`` for each row. Linked rows also get ``n_links`` and ``first``,
        the first document of their component."""
        texts = docs.select(
            "doc_id", *key_columns(), F.make_valid_utf8("text").alias("text")
        )
        fingerprints = checkpoint(
            self._sets(texts, ["doc_id", *DOC_KEY_COLUMNS], with_shingles=False)
        ).frame
        fingerprint_groups = checkpoint(
            fingerprints.where(F.col("size") > 0)
            .groupBy("fingerprint")
            .agg(
                F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first"),
                F.count("*").alias("copies"),
            )
        ).frame

        candidate_ids = self._screen(texts, fingerprints, fingerprint_groups)
        candidate_texts = lookup_join(
            texts, candidate_ids, "doc_id", "left_semi", load="rows", match_nulls=True
        )
        sets = (
            self._sets(candidate_texts)
            .dropDuplicates(["fingerprint"])
            .join(fingerprint_groups.hint("merge"), "fingerprint")
        )
        ordered_sets = self._rarest_first(
            checkpoint(sets.withColumn("node", F.monotonically_increasing_id())).frame
        )

        exact_duplicates = fingerprint_groups.where(F.col("copies") > 1).withColumn(
            "n_links", F.col("copies") - 1
        )
        all_duplicates = exact_duplicates.unionByName(self._near_copies(ordered_sets))
        by_fingerprint = all_duplicates.groupBy("fingerprint", "copies")
        linked = checkpoint(
            by_fingerprint.agg(
                F.min("first").alias("first"), F.max("n_links").alias("n_links")
            )
        )
        # Empty sets all share one fingerprint that is not in the lookup table, so exclude them from the join.
        labelled = lookup_join(
            fingerprints.where(F.col("size") > 0),
            linked,
            "fingerprint",
            "left",
            load="copies",
        )
        return labelled.unionByName(
            fingerprints.where(F.col("size") == 0), allowMissingColumns=True
        )

    def _sets(
        self,
        texts: DataFrame,
        keep: list[str] | None = None,
        with_shingles: bool = True,
    ) -> DataFrame:
        """Compute ``[size, fingerprint, shingles]`` for each row. Equal sets have the same 128-bit fingerprint."""
        shingle_words = self.shingle_words
        keep = keep or []

        def compute_set_columns(rows: pa.RecordBatch) -> list:
            sets = shingle_sets(rows["text"], shingle_words)
            columns = [
                [len(shingle_set) for shingle_set in sets],
                [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
            ]
            if with_shingles:
                columns.append(
                    pa.ListArray.from_arrays(
                        lengths_to_offsets(columns[0]),
                        np.concatenate(sets).view(np.int64),
                    )
                )
            return columns

        schema = "size long, fingerprint binary" + (
            ", shingles array<long>" if with_shingles else ""
        )
        return map_slices(
            texts.select(*keep, "text"), compute_set_columns, schema, keep
        )

    def _screen(
        self, texts: DataFrame, fingerprints: DataFrame, fingerprint_groups: DataFrame
    ) -> Sized:
        """Return ``[doc_id, rows]`` for one document per set, pruning sets whose prefix is provably all singletons.

        A set can be pruned once it has enough singleton shingles to fill its prefix. To find them, it is usually enough
        to count a hash-based sample of shingles across all documents, sampled at twice the prefix fraction. Sampling
        and hash collisions can only leave extra candidates, never drop a match.
        """
        shingle_words, hash_bits = self.shingle_words, 48
        hash_cutoff = math.ceil(
            2**hash_bits * min(max(2 * (1 - self.threshold), Fraction(1, 16)), 1)
        )

        def sample_shingles(rows: pa.RecordBatch) -> list:
            sets = shingle_sets(rows["text"], shingle_words)
            shingles = np.concatenate(sets) >> np.uint64(64 - hash_bits)
            row_indices = np.repeat(
                np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
            )
            return [
                shingles[shingles < hash_cutoff].view(np.int64),
                rows["doc_id"].take(row_indices[shingles < hash_cutoff]),
            ]

        postings = map_slices(
            texts.select("doc_id", "text"), sample_shingles, "shingle long, doc_id long"
        )
        frequencies = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.max("doc_id").alias("doc_id")
        )
        doc_signals = (
            frequencies.where(F.col("holders") == 1)
            .select("doc_id", F.lit(True).alias("private"))
            .unionByName(
                fingerprints.select("doc_id", "size"), allowMissingColumns=True
            )
            .unionByName(
                fingerprint_groups.select("first.doc_id", F.lit(True).alias("leads")),
                allowMissingColumns=True,
            )
        )
        # Singleton shingles are tracked only by doc_id, so they cannot be used to prune rows with duplicate ids.
        may_match = (F.count("size") > 1) | (
            F.count("private") < self._prefix_length(F.max("size"))
        )
        is_candidate = (F.count("leads") > 0) & may_match
        ids = doc_signals.groupBy("doc_id").agg(
            F.count("size").alias("rows"), is_candidate.alias("open")
        )
        return checkpoint(ids.where(F.col("open")).drop("open"))

    def _rarest_first(self, sets: DataFrame) -> DataFrame:
        """Replace ``shingles`` with ``shared``, the shingles also in another candidate set, by ascending frequency.

        ``reach`` is the number of shared shingles in the prefix; sets with none are dropped.
        """
        postings = sets.select("node", F.explode("shingles").alias("shingle"))
        frequencies = checkpoint(
            postings.groupBy("shingle")
            .agg(F.count("*").alias("df"))
            .where(F.col("df") > 1)
        )
        sorted_shingles = F.sort_array(F.collect_list(F.struct("df", "shingle")))[
            "shingle"
        ].alias("shared")
        shared = (
            salted_join(postings, frequencies.frame, ["shingle"], load="df")
            .groupBy("node")
            .agg(sorted_shingles)
        )
        shared_prefix_length = self._prefix_length(F.col("size")) - (
            F.col("size") - F.size("shared")
        )
        # Equal-sized sets that differ only in singletons (e.g. templated text) have the same links, so search them once.
        signature = F.struct(
            "size",
            F.xxhash64("shared").alias("high"),
            F.xxhash64(F.lit(1), "shared").alias("low"),
        )
        ordered_sets = shared.join(
            sets.drop("shingles").hint("merge"), "node"
        ).withColumns({"reach": shared_prefix_length, "form": signature})
        return checkpoint(ordered_sets.where(F.col("reach") > 0)).frame

    def _near_copies(self, ordered_sets: DataFrame) -> DataFrame:
        """Return ``[fingerprint, copies, first, n_links]`` for the sets that may link to a different set."""
        n_shared = F.max(F.size("shared"))
        is_similar = self._reaches(n_shared, 2 * F.max("size") - n_shared)
        signature_groups = checkpoint(
            ordered_sets.groupBy("form").agg(
                F.min("node").alias("node"),
                F.sum("copies").alias("weight"),
                F.min("first").alias("first"),
                is_similar.alias("alike"),
            )
        )
        links = checkpoint(
            self._search(
                ordered_sets.join(
                    signature_groups.select("node", "weight").hinted, "node"
                )
            )
        ).frame
        roots = connected_components(
            links.select("node", F.col("root").alias("neighbour"))
        ).frame
        link_counts = (
            links.drop("root")
            .unionByName(roots, allowMissingColumns=True)
            .groupBy("node")
        )
        link_counts = link_counts.agg(
            F.sum("outside").alias("outside"), F.min("root").alias("root")
        )

        joined = signature_groups.frame.join(
            link_counts.hint("merge"), "node", "left"
        ).withColumn("root", F.coalesce("root", "node"))
        linked = checkpoint(joined.where(F.col("alike") | (F.col("outside") > 0)))
        representatives = linked.frame.groupBy("root").agg(
            F.min("first").alias("first"), F.count("*").alias("forms")
        )
        labelled = linked.derive(
            lookup_join(
                linked.frame.drop("first"),
                linked.derive(representatives),
                "root",
                load="forms",
            )
        )
        n_links = (
            F.zeroifnull("outside")
            + F.when(F.col("alike"), F.col("weight")).otherwise(F.col("copies"))
            - 1
        )
        members = lookup_join(
            ordered_sets.select("fingerprint", "copies", "form"),
            labelled,
            "form",
            load="weight",
        )
        return members.select(
            "fingerprint", "copies", "first", n_links.alias("n_links")
        )

    def _search(self, sets: DataFrame) -> DataFrame:
        """Find all links between sets and return them as `TILE_SCHEMA` rows.

        Sets that share a prefix shingle form a bucket and must be compared. Near-duplicates share many buckets, so
        buckets with the same smallest node are merged into a cell, and each set is sent once to each of its cells.
        """
        prefix = F.posexplode(F.slice("shared", 1, F.col("reach").cast("int"))).alias(
            "place", "shingle"
        )
        postings = sets.select("node", "size", prefix)
        buckets = postings.groupBy("shingle").agg(
            F.min("node").alias("cell"), F.count("*").alias("holders")
        )
        cell_postings = lookup_join(
            postings,
            checkpoint(buckets.where(F.col("holders") > 1)),
            "shingle",
            load="holders",
        )
        by_cell = cell_postings.groupBy("cell", "node", "size")
        members = checkpoint(
            by_cell.agg(
                F.collect_list("place").alias("owned"), F.max("holders").alias("crowd")
            )
        ).frame

        clusters = self._clusters(sets, members)
        totals = clusters.frame.groupBy("cluster").agg(
            F.min("node").alias("root"),
            F.sum("weight").alias("total"),
            F.count("*").alias("members"),
        )
        intra_cluster = lookup_join(
            clusters.frame,
            clusters.derive(totals.where(F.col("members") > 1)),
            "cluster",
            load="members",
        )
        # Node ids are non-negative, so -1 - node gives each unclustered set a unique cluster id.
        labelled = members.join(
            clusters.select("node", "cluster").hinted, "node", "left"
        )
        inter_cluster = self._search_cells(
            sets,
            labelled.withColumn("cluster", F.coalesce("cluster", -1 - F.col("node"))),
        )
        return inter_cluster.union(
            intra_cluster.select("node", "root", F.col("total") - F.col("weight"))
        )

    def _clusters(self, sets: DataFrame, members: DataFrame) -> Sized:
        """Return ``[node, weight, cluster]`` for the sets in hot cells that can be clustered with one comparison.

        Each set is compared with its cell's pivot, the set with the lowest share of singleton shingles. To be in the
        same component, sets only need to link to the pivot. To count links without pairwise comparisons, they must be
        close enough to the pivot's shared shingles that any two link even if their missing and extra shingles differ.
        """
        hot_members = members.where(F.col("crowd") * _load() > MIN_BLOCK_LOAD)
        assignments = checkpoint(
            hot_members.groupBy("node").agg(F.min("cell").alias("cluster"))
        )
        assigned_sets = sets.select("node", "size", "weight", "shared").join(
            assignments.hinted, "node"
        )
        pivot = F.max(
            F.struct(F.size("shared") / F.col("size"), "node", "size", "shared")
        ).alias("centre")
        cluster_stats = assigned_sets.groupBy("cluster").agg(
            pivot, F.count("*").alias("members")
        )
        pivots = checkpoint(cluster_stats.where(F.col("members") > 1))

        size = F.col("size")
        core_size = F.size("centre.shared").cast("long")

        def is_near_pivot(overlap: Column) -> Column:
            if self.counts_links:
                return self._reaches(
                    core_size - 2 * (core_size - overlap),
                    core_size + 2 * (size - overlap),
                )
            return self._reaches(overlap, size + F.col("centre.size") - overlap)

        in_cluster = bind(
            F.size(F.array_intersect("shared", "centre.shared")).cast("long"),
            is_near_pivot,
        )
        sets_with_pivot = lookup_join(assigned_sets, pivots, "cluster", load="members")
        return checkpoint(
            sets_with_pivot.where(in_cluster).select("node", "weight", "cluster")
        )

    def _search_cells(self, sets: DataFrame, members: DataFrame) -> DataFrame:
        """Find the links between different clusters.

        Large cells are split into blocks, and each pair of blocks forms a tile processed by one task. A cell's largest
        cluster gets dedicated blocks, which are numbered last and never paired with each other. A cell's tiles are
        assigned to partitions round-robin.
        """
        threshold = self.threshold
        orders = self.orders
        counts_links = self.counts_links
        n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

        def count_blocks(load: Column, n_members: Column) -> Column:
            blocks_for_parallelism = F.least(
                F.ceil(load / MIN_BLOCK_LOAD), F.lit(math.isqrt(2 * n_partitions))
            )
            return F.least(
                F.greatest(F.ceil(load / MAX_BLOCK_LOAD), blocks_for_parallelism),
                n_members,
            ).cast("int")

        cluster_loads = members.groupBy("cell", "cluster").agg(
            F.sum(_load()).alias("load"), F.count("*").alias("members")
        )
        main_cluster = F.max(
            F.when(F.col("members") > 1, F.struct("load", "members", "cluster"))
        )
        main_load = F.zeroifnull(main_cluster["load"])
        main_members = F.zeroifnull(main_cluster["members"])
        cells = cluster_loads.groupBy("cell").agg(
            main_cluster["cluster"].alias("main"),
            count_blocks(main_load, main_members).alias("main_blocks"),
            count_blocks(
                F.sum("load") - main_load, F.sum("members") - main_members
            ).alias("blocks"),
            F.sum("members").alias("members"),
        )
        cell_members = lookup_join(
            members,
            checkpoint(cells.where(F.col("blocks") > 0)),
            "cell",
            load="members",
        )
        cell_sets = cell_members.join(
            sets.select("node", "weight", "shared").hint("merge"), "node"
        )

        in_main = F.col("cluster") == F.col("main")
        n_blocks = F.col("blocks")
        n_main_blocks = F.col("main_blocks")
        block = F.when(
            in_main, n_blocks + hash_bucket(n_main_blocks, "node")
        ).otherwise(hash_bucket(n_blocks, "node"))
        other_block = explode_range(
            F.when(in_main, n_blocks).otherwise(n_blocks + n_main_blocks)
        )
        block_pairs = cell_sets.withColumn("block", block).withColumn(
            "other", other_block
        )
        low = F.least("block", "other").cast("long")
        high = F.greatest("block", "other")
        tile_index = (
            low * (n_blocks + n_main_blocks) - F.shiftright(low * (low + 1), 1) + high
        )
        tiles = block_pairs.repartitionById(
            n_partitions,
            ((hash_bucket(n_partitions, "cell") + tile_index) % n_partitions).cast(
                "int"
            ),
        ).select(
            F.xxhash64("cell", tile_index).alias("tile"),
            (low == high).alias("diagonal"),
            *("block", "node", "cluster", "size", "weight", "shared", "owned"),
        )

        def link_tiles(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, tile_slices in groupby(split_by_key(slices, "tile"), itemgetter(0)):
                tile = pa.concat_batches([rows for _, rows in tile_slices])
                yield link_tile(
                    tile, tile["diagonal"][0].as_py(), threshold, orders, counts_links
                )

        def link_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
            return (
                links.columns
                for links in coalesce_slices(
                    filter(len, link_tiles(slices)), _RESULT_BYTES
                )
            )

        return map_partition_slices(
            tiles.sortWithinPartitions("tile", "block", "node"),
            link_partition,
            TILE_SCHEMA,
        )

    def _reaches(self, intersection: Column, union: Column) -> Column:
        return (
            self.threshold.denominator * intersection
            >= self.threshold.numerator * union
        )

    def _prefix_length(self, size: Column) -> Column:
        distance_numerator = self.threshold.denominator - self.threshold.numerator
        return F.floor(size * distance_numerator / self.threshold.denominator) + 1


def _load() -> Column:
    return F.greatest("size", F.lit(SMALLEST_LOAD))


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text under `shingle_words` is one shingle."""
    words = Words.of(texts)
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, shingle_words)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
        else:
            sets.append(ngram_hashes(hashes[start:end], max(end - start, 1)))
    return sets


def link_tile(
    tile: pa.RecordBatch,
    diagonal: bool,
    threshold: Fraction,
    orders: int,
    counts_links: bool,
) -> pa.RecordBatch:
    """Find the links between a tile's two blocks of sets, or within its single block if it is `diagonal`.

    Links are aggregated rather than returned as pairs. Each linked set gets one `TILE_SCHEMA` row, with the smallest
    node reachable from it within the tile and the total weight of its neighbours.

    :param tile: ``[block, node, cluster, size, weight, shared, owned]``, sorted by block. ``shared`` holds the shingles
        that also occur in other sets, rarest first; ``owned`` holds the positions in ``shared`` of the shingles whose
        pairs this tile handles. Sets in the same ``cluster`` are already connected, so their pairs are neither compared
        nor counted.
    :param counts_links: if false, also skip pairs that are already connected by the links found so far.
    """
    nodes = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    _, first_rows, clusters = np.unique(
        tile["cluster"].to_numpy(), return_index=True, return_inverse=True
    )
    components = first_rows[clusters]
    link_counts = np.zeros(len(nodes), np.int64)
    for row, neighbours in _find_links(
        tile, clusters if counts_links else components, diagonal, threshold, orders
    ):
        link_counts[row] += weights[neighbours].sum()
        link_counts[neighbours] += weights[row]
        if (components[neighbours] != components[row]).any():
            merge_mask = np.zeros(len(nodes), bool)
            merge_mask[components[neighbours]] = True
            components[merge_mask[components]] = components[row]
    roots = nodes.copy()
    np.minimum.at(roots, components, nodes)
    is_linked = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[is_linked],
            "root": roots[components[is_linked]],
            "outside": link_counts[is_linked],
        }
    )


def _find_links(
    tile: pa.RecordBatch,
    labels: np.ndarray,
    diagonal: bool,
    threshold: Fraction,
    orders: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each linked row of the first block with the later, differently labelled rows that it links to.

    The caller may merge `labels` in place between iterations.
    """
    sizes = tile["size"].to_numpy()
    blocks = tile["block"].to_numpy()
    numerator = threshold.numerator
    denominator = threshold.denominator
    shingles = tile["shared"].flatten()
    items = shingles.dictionary_encode().indices.to_numpy()
    offsets = list_offsets(tile["shared"])
    set_ids = np.repeat(np.arange(len(tile)), np.diff(offsets))

    # Singleton shingles sort first in every ordering, so they take up part of each prefix.
    prefix_lengths = (
        (denominator - numerator) * sizes // denominator
        + 1
        - (sizes - np.diff(offsets))
    )
    in_prefix = np.arange(len(items)) - offsets[set_ids] < prefix_lengths[set_ids]
    frequency_index = _PrefixIndex(items[in_prefix], prefix_lengths)
    # Sort by set id first, then by the high bits of the permuted shingle hash.
    id_bits = len(tile).bit_length()
    hashes = shingles.to_numpy().view(np.uint64)
    sort_keys = (
        set_ids.astype(np.uint64) << 64 - id_bits
        | permute_uint64(hashes, seed) >> id_bits
        for seed in range(1, orders)
    )
    random_indexes = [
        _PrefixIndex(items[np.argsort(keys, kind="stable")][in_prefix], prefix_lengths)
        for keys in sort_keys
    ]
    owned_mask = np.zeros(frequency_index.bounds[-1], bool)
    owned_mask[
        frequency_index.bounds[tile["owned"].value_parent_indices()]
        + tile["owned"].flatten().to_numpy()
    ] = True

    encoded_sets = None
    second_block_start = np.searchsorted(blocks, blocks[0], "right")
    for row in range(second_block_start - diagonal):
        # A pair can appear in several cells. Count it only in the cell that owns its first common shingle.
        candidates = frequency_index.meeting_first_on(row, owned_mask)
        for prefix_index in random_indexes:
            candidates &= prefix_index.meeting(row)
        start = row + 1 if diagonal else second_block_start
        is_candidate = np.unpackbits(
            candidates.view(np.uint8), count=len(tile), bitorder="little"
        ).view(bool)
        other_rows = (
            np.flatnonzero(is_candidate[start:] & (labels[start:] != labels[row]))
            + start
        )
        if len(other_rows):
            encoded_sets = encoded_sets or _DeltaEncodedSets(items, set_ids, len(tile))
            overlaps = encoded_sets.overlaps(row, other_rows)
            other_rows = other_rows[
                (denominator + numerator) * overlaps
                >= numerator * (sizes[row] + sizes[other_rows])
            ]
        if len(other_rows):
            yield row, other_rows


class _PrefixIndex:
    """A tile's concatenated prefixes under one ordering, with an inverted index from each item to a bitmap of sets."""

    def __init__(self, items: np.ndarray, lengths: np.ndarray):
        self.bounds = lengths_to_offsets(lengths)
        # Items that occur in only one prefix all map to bitmap 0, which stays empty.
        is_repeated = np.bincount(items) > 1
        self._numbers = (is_repeated.cumsum() * is_repeated)[items]
        self._bitmaps = np.zeros(
            (self._numbers.max() + 1, len(lengths) // 64 + 1), "<u8"
        )
        word_indices, bit_offsets = np.divmod(
            np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths), 64
        )
        np.bitwise_or.at(
            self._bitmaps,
            (self._numbers, word_indices),
            (self._numbers > 0) << bit_offsets,
        )

    def meeting(self, own: int) -> np.ndarray:
        """Return a bitmap of the sets whose prefixes overlap the prefix of set `own`."""
        return np.bitwise_or.reduce(
            self._bitmaps[self._numbers[self.bounds[own] : self.bounds[own + 1]]]
        )

    def meeting_first_on(self, own: int, mask: np.ndarray) -> np.ndarray:
        """Return the subset of `meeting` whose first common item is at a position selected by `mask`."""
        positions = slice(self.bounds[own], self.bounds[own + 1])
        matches = np.bitwise_or.accumulate(self._bitmaps[self._numbers[positions]])
        matches[1:] ^= matches[:-1]
        return np.bitwise_or.reduce(matches[mask[positions]])


class _DeltaEncodedSets:
    """Sets stored as deltas from their *core*, the items that occur in more than half of them.

    Near-duplicates have small deltas regardless of their length, and comparisons only read the deltas.
    """

    def __init__(self, items: np.ndarray, set_ids: np.ndarray, n_sets: int):
        is_core = 2 * np.bincount(items) > n_sets
        core = np.flatnonzero(is_core)
        is_added = ~is_core[items]
        is_missing = np.ones((n_sets, len(core)), bool)
        is_missing[set_ids[~is_added], (is_core.cumsum() - 1)[items[~is_added]]] = False
        missing_set_ids, missing_core_indices = np.nonzero(is_missing)
        self._core_size = len(core)
        self._n_lacked = np.bincount(missing_set_ids, minlength=n_sets)

        items = np.append(items[is_added], core[missing_core_indices])
        set_ids = np.append(set_ids[is_added], missing_set_ids)
        is_repeated = np.bincount(items)[items] > 1
        items = items[is_repeated]
        set_ids = set_ids[is_repeated]
        self._items = items[np.argsort(set_ids)]
        self._set_bounds = lengths_to_offsets(np.bincount(set_ids, minlength=n_sets))
        self._holders = set_ids[np.argsort(items)]
        self._item_bounds = lengths_to_offsets(np.bincount(items))

    def overlaps(self, own: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size of set `own` with each set in `others`."""
        items = self._items[self._set_bounds[own] : self._set_bounds[own + 1]]
        ends = self._item_bounds[items + 1]
        lengths = self._item_bounds[items + 1] - self._item_bounds[items]
        offsets = np.repeat(ends - lengths.cumsum(), lengths)
        delta_overlaps = np.bincount(
            self._holders[offsets + np.arange(len(offsets))],
            minlength=len(self._n_lacked),
        )
        return (
            self._core_size
            - self._n_lacked[own]
            + (delta_overlaps - self._n_lacked)[others]
        )
