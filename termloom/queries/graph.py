"""Term graph queries: PageRank, community detection, connected components and shortest paths.

Each iteration of an algorithm is a join and an aggregation, materialized before the next iteration.
"""

from __future__ import annotations

import logging
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.columns import hash_bucket, dot, sum_if
from termloom.functions.tokens import terms
from termloom.operators.components import connected_components
from termloom.operators.cooccurrence import (
    margin_table,
    filter_to_vocabulary,
    pair_counts,
    spaced,
    stored_with_margins,
    symmetric_counts,
    term_margins,
)
from termloom.operators.counts import normalize_watch_list
from termloom.operators.matrix import SparseMatrix
from termloom.operators.tfidf import idf_table
from termloom.operators.ties import TIE_BREAK, PartitionedAdjacency
from termloom.plans.joins import IterativeLookupJoin, lookup_join
from termloom.plans.ranking import with_sequential_ids
from termloom.plans.sized import Sized, checkpoint, repartition_small_input, store
from termloom.queries import sql
from termloom.sources.tables import CORPUS_LINES, WATCH_TERMS

log = logging.getLogger(__name__)

HISTORY = 6
# Anderson acceleration may not converge, so fall back to power iteration after this many iterations.
PLAIN_AFTER = 60
MAX_PASSES = 400

# Two terms share an association edge if they co-occur in at least MIN_SHARED_LINES lines, and that
# count is at least 1 / ONE_LINE_IN of the sum of their line-level document frequencies.
MIN_SHARED_LINES = 3
ONE_LINE_IN = 10

# Above this many levels, BFS compacts its completed levels into one table to keep the query plan small.
MAX_STORED_LEVELS = 32

_LINKS = f"""(
    WITH held AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY term) AS df FROM (SELECT DISTINCT row_id, term FROM {sql.TERMS})
    )
    SELECT a.term, b.term AS neighbour FROM held a JOIN held b ON a.row_id = b.row_id AND a.term <> b.term
    GROUP BY a.term, b.term, a.df, b.df HAVING count(*) >= 3 AND 10 * count(*) >= a.df + b.df
)"""


def term_centrality(
    spark: SparkSession, table_dir: str, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank of each term: ``[term, score]``, with scores summing to 1.

    With probability `damping` the random walk moves to a follower, chosen by relative frequency. Otherwise,
    and from dangling nodes (terms that start no pair), it teleports to a uniformly random term.

    Scores are scaled by the number of terms during iteration. Once no scaled score changes by more than
    ``tolerance * (1 - damping)``, each is within a relative `tolerance` of its limit. Every iteration starts
    from the combination of recent iterates that minimizes the residual (Anderson acceleration), which takes
    about a third as many iterations as power iteration.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    vocabulary = margin_table(lines)
    n_terms = vocabulary.rows
    if n_terms == 0:
        return vocabulary.frame.select("term", F.lit(0.0).alias("score"))
    cells = stored_with_margins(pair_counts(lines), vocabulary, "id1", "id2", "cnt")

    state = _store_state(
        vocabulary.frame, F.lit([1.0] * HISTORY), F.lit([0.0] * HISTORY)
    )
    mixing_weights = np.eye(HISTORY)[0]
    gram_matrix = np.zeros((HISTORY, HISTORY))
    with SparseMatrix(cells, long_rows=True) as pairs:
        for iteration in range(1, MAX_PASSES + 1):
            state = _pagerank_step(state, pairs, mixing_weights, damping)
            log.info(
                "centrality pass %d: largest change %.3g",
                iteration,
                state.totals["largest_change"],
            )
            if state.totals["largest_change"] <= tolerance * (1 - damping):
                term_scores = state.frame.join(
                    vocabulary.select("term_id", "term").hinted, "term_id"
                )
                return term_scores.select(
                    "term", (F.col("scores")[0] / n_terms).alias("score")
                )
            gram_matrix = np.roll(gram_matrix, 1, axis=(0, 1))
            gram_matrix[0, :] = gram_matrix[:, 0] = state.totals["products"]
            mixing_weights = _solve_mixing_weights(
                gram_matrix, min(iteration, HISTORY) if iteration < PLAIN_AFTER else 1
            )
    raise RuntimeError(f"term centrality did not converge in {MAX_PASSES} passes")


def _pagerank_step(
    state: Sized, pairs: SparseMatrix, mixing_weights: np.ndarray, damping: float
) -> Sized:
    """Run one PageRank iteration, starting from the recent scores combined with `mixing_weights`."""
    current = state.frame.withColumn(
        "start", dot("scores", F.lit(mixing_weights.tolist()))
    )
    contribution = F.array(F.zeroifnull(F.try_divide("start", "starts")))
    flows = pairs.transpose_times(
        current.select(F.col("term_id").alias("row"), contribution.alias("vector")), 1
    )
    inflows = flows.select(
        F.col("column").alias("term_id"), F.col("vector")[0].alias("inflow")
    )

    teleport = (
        1
        - damping
        + damping * float(mixing_weights @ state.totals["stranded"]) / state.rows
    )
    score = teleport + damping * F.zeroifnull("inflow")

    def push_history(value: Column, history_col: str) -> Column:
        return F.concat(F.array(value), F.slice(history_col, 1, HISTORY - 1))

    joined = current.join(inflows.hint("merge"), "term_id", "left")
    return _store_state(
        joined,
        push_history(score, "scores"),
        push_history(score - F.col("start"), "changes"),
    )


def _store_state(terms: DataFrame, scores: Column, residuals: Column) -> Sized:
    """Checkpoint each term's score and residual history, with the aggregates needed by the next iteration."""
    score = F.col("scores")
    residual = F.col("changes")
    is_dangling = F.col("starts") == 0
    return checkpoint(
        terms.select(
            "term_id", "starts", scores.alias("scores"), residuals.alias("changes")
        ),
        largest_change=F.max(F.abs(residual[0])),
        stranded=F.array(*(sum_if(is_dangling, score[lag]) for lag in range(HISTORY))),
        products=F.array(
            *(F.sum(residual[0] * residual[lag]) for lag in range(HISTORY))
        ),
    )


def _solve_mixing_weights(products: np.ndarray, depth: int) -> np.ndarray:
    """Solve for the weights of the last `depth` iterates that minimize the residual, given the residual Gram matrix."""
    products = products[:depth, :depth]
    scale = 1 / np.sqrt(np.diag(products))
    cosines = products * np.outer(scale, scale)
    weights = scale * np.linalg.solve(cosines + 1e-10 * np.eye(depth), scale)
    return np.pad(weights / weights.sum(), (0, HISTORY - depth))


def term_communities(
    spark: SparkSession,
    table_dir: str,
    resolution: float = 1.0,
    min_gain: float = 0.005,
) -> DataFrame:
    """Detect communities of co-occurring terms with the Louvain method: ``[term, community, community_size]``.

    The graph has an edge between any two distinct terms that share a line, weighted by their pair count in both
    orders. A community is named after its member with the most pairs. A term that never shares a line with
    another forms a singleton community.

    :param resolution: higher values give smaller communities.
    :param min_gain: the minimum modularity gain required to run another iteration.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    vocabulary = checkpoint(with_sequential_ids(term_margins(lines), "term", "term_id"))
    counts = symmetric_counts(lines, with_diagonal=False).select("w1", "w2", "cnt")
    cells = stored_with_margins(counts, vocabulary, "id1", "id2", "cnt").frame
    both_directions = F.stack(F.lit(2), "id1", "id2", "id2", "id1").alias(
        "node", "other"
    )
    edges = cells.select(both_directions, F.col("cnt").alias("weight"))
    assignments = louvain(edges, resolution, min_gain).select(
        F.col("node").alias("term_id"), "community"
    )

    members = vocabulary.frame.join(assignments.hinted, "term_id", "left")
    members = checkpoint(
        members.withColumn("community", F.coalesce("community", "term_id"))
    )
    summary = members.frame.groupBy("community").agg(
        F.min_by("term", F.struct(-(F.col("starts") + F.col("ends")), "term")).alias(
            "name"
        ),
        F.count("*").alias("community_size"),
    )
    labelled = lookup_join(
        members.frame, members.derive(summary), "community", load="community_size"
    )
    return labelled.select("term", F.col("name").alias("community"), "community_size")


def louvain(
    edges: DataFrame, resolution: float = 1.0, min_gain: float = 0.005
) -> Sized:
    """Return ``[node, community]`` for symmetric edges ``[node, other, weight]`` with numeric node ids.

    This is a parallel variant of the Louvain method (Blondel et al. 2008). All nodes move simultaneously to their
    best neighbouring community. When modularity plateaus, each community is contracted into one node of a much
    smaller graph, and the process repeats.
    """
    graph = store(edges, weight=F.sum("weight"))
    total_weight = float(graph.totals["weight"] or 1)
    membership = None
    while True:
        with PartitionedAdjacency(graph) as adjacency:
            labels, gain = _move_nodes(adjacency, total_weight, resolution, min_gain)
            if membership is None:
                membership = labels
            else:
                membership = checkpoint(_relabel(membership.frame, "community", labels))
            if gain < min_gain:
                return membership
            contracted = _relabel(
                adjacency.ties(labels.frame).withColumnRenamed("target", "other"),
                "node",
                labels,
            )
            graph = store(
                contracted.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
            )


def _move_nodes(
    edges: PartitionedAdjacency, total_weight: float, resolution: float, min_gain: float
) -> tuple[Sized, float]:
    """Run the local moving phase from singleton communities. Return the best membership and its modularity gain."""
    members = edges.nodes.select("node", "degree", F.col("node").alias("community"))
    initial = best = _propose_moves(
        edges, members, total_weight, resolution, uphill_only=True
    )
    n_buckets = 1
    while best.totals["movers"]:
        label = F.when(
            hash_bucket(n_buckets, "node", "proposal") == 0, F.col("proposal")
        ).otherwise(F.col("community"))
        candidate = _propose_moves(
            edges,
            best.select("node", "degree", label.alias("community")),
            total_weight,
            resolution,
        )
        gain = candidate.totals["modularity"] - best.totals["modularity"]
        log.info(
            "community sweep over %d nodes: modularity %.4f",
            candidate.rows,
            candidate.totals["modularity"],
        )
        if gain > 0:
            best = candidate
        if gain <= 0 and n_buckets == 1:
            # Simultaneous moves conflicted, so apply only about half of them per iteration from now on.
            n_buckets = 2
        elif gain < min_gain:
            break
    return (
        best.select("node", "degree", "community"),
        best.totals["modularity"] - initial.totals["modularity"],
    )


def _propose_moves(
    edges: PartitionedAdjacency,
    members: Sized,
    total_weight: float,
    resolution: float,
    uphill_only: bool = False,
) -> Sized:
    """Add each node's best ``proposal`` to ``[node, degree, community]``, and compute the current ``modularity``."""
    volumes = members.frame.groupBy("community").agg(F.sum("degree").alias("volume"))

    def hash_fraction(community_col: str) -> Column:
        return hash_bucket(1 << 20, F.col(community_col).cast("long")) / (1 << 20)

    enriched = lookup_join(
        members.frame, members.derive(volumes), "community"
    ).withColumn("lot", hash_fraction("community"))
    candidates = lookup_join(
        edges.options(enriched, resolution / total_weight),
        members,
        "node",
        load="degree",
    )

    degree = F.col("degree")
    volume = F.col("volume")
    is_current = F.col("target") == F.col("community")

    def expected_weight(target_volume: Column) -> Column:
        return degree * (resolution / total_weight) * target_volume

    move_score = F.col("pull") - expected_weight(
        F.when(is_current, volume - degree).otherwise(volume)
    )
    tie_break = F.when(is_current, 1.0).otherwise(hash_fraction("target")) * TIE_BREAK
    target = F.col("target")
    if uphill_only:
        # Two singletons that choose each other would only swap communities, so the higher-degree node does not move.
        is_move_allowed = (volume > degree) | (
            (volume == degree) & (target < F.col("community"))
        )
        target = F.when(is_move_allowed, target).otherwise(F.col("community"))
    proposals = candidates.groupBy("node", "degree", "community").agg(
        F.max_by(target, move_score + tie_break).alias("proposal"),
        sum_if(is_current, F.col("weight") - expected_weight(volume)).alias("surplus"),
    )
    return checkpoint(
        proposals,
        modularity=F.zeroifnull(F.sum("surplus")) / total_weight,
        movers=F.count_if(F.col("proposal") != F.col("community")),
    )


def _relabel(rows: DataFrame, column: str, labels: Sized) -> DataFrame:
    """Replace each node id in `column` with its community id."""
    lookup = labels.select(
        F.col("node").alias(column),
        F.col("community").alias("_new"),
        F.col("degree").alias("_load"),
    )
    return (
        lookup_join(rows, lookup, column, load="_load")
        .withColumn(column, F.col("_new"))
        .drop("_new", "_load")
    )


def term_association_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the connected components of the term association graph: ``[term, group_term, group_size, links]``.

    A component is named after its first term in byte order. Isolated terms are omitted.
    """
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    edges = build_association_edges(
        lines, line_document_frequencies(lines)
    ).withColumnRenamed("term", "node")
    members = connected_components(edges.where(F.col("node") < F.col("neighbour")))
    sizes = members.derive(
        members.frame.groupBy("root").agg(F.count("*").alias("group_size"))
    )
    degrees = edges.groupBy("node").agg(F.count("*").alias("links"))
    node_stats = lookup_join(
        degrees.join(members.hinted, "node"), sizes, "root", load="group_size"
    )
    return node_stats.select(
        F.col("node").alias("term"),
        F.col("root").alias("group_term"),
        "group_size",
        "links",
    )


TERM_ASSOCIATION_GROUPS_SQL = f"""
WITH RECURSIVE edges AS MATERIALIZED {_LINKS},
reached(source, term) AS (
    SELECT term, term FROM edges UNION SELECT source, neighbour FROM reached JOIN edges USING (term)
)
SELECT term, group_term, group_size, links
FROM (SELECT source, min(term) AS group_term, count(*) AS group_size FROM reached GROUP BY source)
JOIN (SELECT term, count(*) AS links FROM edges GROUP BY term) ON term = source
"""


def watch_term_reach(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find terms reachable by association edges from watch terms in the corpus: ``[watch_term, term, hops, via]``."""
    lines = repartition_small_input(
        spark.read.schema(CORPUS_LINES).parquet(f"{table_dir}/corpus_lines.parquet")
    )
    watch_terms = normalize_watch_list(
        spark.read.schema(WATCH_TERMS).parquet(f"{table_dir}/watch_terms.parquet")
    )
    frequencies = line_document_frequencies(lines)
    sources = frequencies.frame.join(watch_terms.hinted, "term", "left_semi")
    return shortest_paths(
        build_association_edges(lines, frequencies), sources
    ).withColumnRenamed("source", "watch_term")


WATCH_TERM_REACH_SQL = f"""
WITH RECURSIVE edges AS MATERIALIZED {_LINKS},
reached(watch_term, term, hops, via) USING KEY (watch_term, term) AS (
    SELECT term, term, 0, NULL::VARCHAR FROM {sql.WATCHED_TERMS} SEMI JOIN {sql.TERMS} USING (term)
    UNION ALL
    SELECT reached.watch_term, neighbour, min(reached.hops) + 1, min(reached.term)
    FROM reached JOIN edges ON edges.term = reached.term
    ANTI JOIN recurring.reached known ON known.watch_term = reached.watch_term AND known.term = neighbour
    GROUP BY reached.watch_term, neighbour
)
SELECT * FROM reached
"""


def line_document_frequencies(lines: DataFrame) -> Sized:
    """Count the lines that contain each term: ``[term, df]``."""
    return idf_table(lines, terms, "line").select("term", "df")


def build_association_edges(lines: DataFrame, frequencies: Sized) -> DataFrame:
    """Build symmetric association edges: ``[term, neighbour]``. Terms too rare to qualify are pruned before pairing."""
    frequent_terms = frequencies.where(F.col("df") >= MIN_SHARED_LINES)
    filtered = filter_to_vocabulary(
        lines,
        frequent_terms,
        "df",
        lambda line: F.sort_array(F.array_distinct(terms(line))),
    )
    candidates = pair_counts(filtered, tokenize=spaced, weight="copies").where(
        F.col("cnt") >= MIN_SHARED_LINES
    )
    for term_col in ("w1", "w2"):
        doc_freqs = frequent_terms.select(
            F.col("term").alias(term_col), F.col("df").alias(f"df_{term_col}")
        )
        candidates = lookup_join(candidates, doc_freqs, term_col, load=f"df_{term_col}")
    edges = candidates.where(
        F.col("cnt") * ONE_LINE_IN >= F.col("df_w1") + F.col("df_w2")
    )
    return checkpoint(
        edges.select(
            F.stack(F.lit(2), "w1", "w2", "w2", "w1").alias("term", "neighbour")
        )
    ).frame


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run breadth-first search over symmetric edges from all source terms at once: ``[source, term, hops, via]``.

    ``via`` is the predecessor on a shortest path, with ties broken by ascending byte order.
    """

    def build_level(
        rows: DataFrame, source_col: str, term_col: str, hops: int, via: Column
    ) -> DataFrame:
        return rows.select(source_col, term_col, F.lit(hops), via).toDF(
            "source", "term", "hops", "via"
        )

    levels = [
        checkpoint(build_level(sources, "term", "term", 0, F.lit(None).cast("string")))
    ]
    with IterativeLookupJoin(edges, "term") as edge_lookup:
        for hops in count(1):
            if not levels[-1].rows:
                break
            if len(levels) > MAX_STORED_LEVELS:
                levels[:-2] = [
                    checkpoint(
                        reduce(
                            DataFrame.unionByName,
                            (level.frame for level in levels[:-2]),
                        )
                    )
                ]
            frontier_edges = edge_lookup.join(levels[-1].select("source", "term"))
            candidates = build_level(
                frontier_edges, "source", "neighbour", hops, F.col("term")
            )
            # Edges are symmetric, so any neighbour that was already visited is in the last two levels.
            recent = reduce(
                DataFrame.unionByName,
                (level.frame for level in levels[-2:]),
                candidates,
            )
            shortest = recent.groupBy("source", "term").agg(
                F.min("hops").alias("hops"), F.min("via").alias("via")
            )
            levels.append(checkpoint(shortest.where(F.col("hops") == hops)))
    return reduce(DataFrame.unionByName, (level.frame for level in levels))
