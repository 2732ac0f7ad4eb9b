"""Tests for TF-IDF weighting and the exported index tables."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termloom.operators import tfidf
from termloom.queries import index
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import edge_case_records


def test_records_with_same_doc_id_are_merged_only_for_term_frequency(
    spark, docs_of, tables_of
):
    records = [(1, "a b"), (1, "A"), (2, "  b "), (3, None)]
    docs = docs_of(records)
    tables = tables_of(doc_records=records)
    idf = math.log10(2)
    assert_rows_equal(index.corpus_size(spark, tables), [(4, 3, 1, 4, 2, 3)])
    assert_rows_equal(index.document_frequency(spark, tables), [("a", 2), ("b", 2)])
    assert_rows_equal(
        tfidf.tfidf(docs), [("a", 1, 2 * idf), ("b", 1, idf), ("b", 2, idf)]
    )


def test_both_tfidf_implementations_match_brute_force(docs_of):
    docs = docs_of(edge_case_records())
    expected = brute_force.postings(edge_case_records())
    assert_rows_equal(tfidf.compute_weighted_index(tfidf.index_entries(docs)), expected)
    assert_rows_equal(
        tfidf.tfidf(docs),
        [(term, doc_id, weight) for term, doc_id, _, _, weight in expected],
    )


def test_postings_for_term_in_every_document_are_split_into_full_blocks(
    spark, tables_of, many_partitions
):
    tables = tables_of(doc_records=[(doc_id, "all all") for doc_id in range(-100, 200)])
    block_starts = enumerate(range(-100, 200, 128))
    blocks = [
        (block_id, tuple(range(start, min(start + 128, 200))))
        for block_id, start in block_starts
    ]
    expected = [
        ("all", block_id, doc_ids, (2,) * len(doc_ids), 0.0)
        for block_id, doc_ids in blocks
    ]
    assert_rows_equal(index.posting_blocks(spark, tables), expected)


def test_stored_dictionary_is_sorted_across_part_files(
    spark, odd_tables, tmp_path, many_partitions
):
    index.sorted_term_dictionary(spark, odd_tables, str(tmp_path / "out"))
    parts = [
        collect_rows(pq.read_table(path, columns=["term_id", "term"]))
        for path in sorted(tmp_path.glob("out/part-*"))
    ]
    terms = sorted(
        {posting[0] for posting in brute_force.postings(edge_case_records())}
    )
    assert len(parts) > 1
    assert [row for part in parts for row in part] == list(enumerate(terms))


def test_weights_round_trip_through_exported_matrix_and_terms(
    spark, odd_tables, tmp_path
):
    output_dir = str(tmp_path / "out")
    index.document_unit_vectors(spark, odd_tables, output_dir)
    joined = spark.read.parquet(f"{output_dir}/matrix").join(
        spark.read.parquet(f"{output_dir}/terms"), "term_id"
    )
    expected = [
        (term, doc_id, weight)
        for term, doc_id, _, _, weight in brute_force.postings(edge_case_records())
    ]
    assert_rows_equal(
        joined.select("term", "doc_id", F.col("unit_weight") * F.col("norm")), expected
    )
    with pytest.raises(FileExistsError):
        index.document_unit_vectors(spark, odd_tables, output_dir)
