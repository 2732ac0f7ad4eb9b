"""Test the pipeline on a synthetic corpus with one case targeting each stage."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from termloom.llm.byte_bpe import decode, load_multilingual_vocabulary
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, prose, with_colliding_columns
from tests.samples import to_arrow

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = prose(random.Random(0), 20)


def documents(texts):
    return [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]


@pytest.fixture
def tables_with(spark, tmp_path):
    def write_tables(texts):
        pq.write_table(
            to_arrow(documents(texts), DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
        )
        pq.write_table(
            to_arrow([(1, QUESTION)], "item_id bigint, text string"),
            tmp_path / "benchmark.parquet",
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_targeted_content(spark, tables_with, tmp_path):
    rng = random.Random(1)
    clean, passage, first, second, third = (
        prose(rng, n_words) for n_words in (100, 60, 70, 70, 70)
    )
    texts = {
        1: clean,
        2: prose(rng, 100).upper(),
        3: None,
        4: clean,
        5: f"{clean} and more",
        6: f"{first} {passage}",
        7: f"{passage}\n{second}",
        8: f"{third} {QUESTION}",
    }
    tokens_df = corpus_pipeline.run_pipeline(
        spark, tables_with([*texts.items(), (1, clean)]), str(tmp_path / "out")
    )

    def read_stage_output(stage):
        return spark.read.parquet(str(tmp_path / "out" / stage))

    deduped = texts | {7: second}
    assert_rows_equal(
        read_stage_output("quality_rules"),
        documents((n, texts[n]) for n in (1, 1, 4, 5, 6, 7, 8)),
    )
    assert_rows_equal(
        read_stage_output("near_duplicates"),
        documents((n, texts[n]) for n in (1, 6, 7, 8)),
    )
    assert_rows_equal(
        read_stage_output("substring_dedup"),
        documents((n, deduped[n]) for n in (1, 6, 7, 8)),
    )
    assert_rows_equal(
        read_stage_output("decontamination"),
        documents((n, deduped[n]) for n in (1, 6, 7)),
    )
    assert_rows_equal(
        decode(tokens_df, load_multilingual_vocabulary()).select("doc_id", "text"),
        [(n, deduped[n]) for n in (1, 6, 7)],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, frame, tables_with, name, stage
):
    docs_df = with_colliding_columns(
        frame(
            documents((n % 3 or None, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
            DOCUMENTS_SCHEMA,
        )
    )
    result_df = stage(spark, docs_df, tables_with([]))
    assert len(collect_rows(result_df)) == (
        0 if name == "quality_rules" else len(EDGE_CASE_TEXTS)
    )
    assert name == "tokenization" or result_df.dtypes == docs_df.dtypes


def test_each_stage_processes_long_texts_without_truncation(
    spark, tables_with, tmp_path
):
    rng = random.Random(2)
    first, second, third, fourth = (prose(rng, 60_000) for _ in range(4))
    passage = prose(rng, 60)
    texts = {
        1: f"{first} {passage}",
        2: f"{third} " + "buy it now " * 21_000,
        3: f"{first} and {passage}",
        4: f"{second} {passage}",
        5: " ".join([fourth, *[QUESTION] * 160]),
    }
    tokens_df = corpus_pipeline.run_pipeline(
        spark, tables_with(texts.items()), str(tmp_path / "out")
    )
    for (name, _), expected_ids in zip(
        corpus_pipeline.STAGES, [(1, 3, 4, 5), (1, 4, 5), (1, 4, 5), (1, 4)]
    ):
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / "out" / name)).select("doc_id"),
            zip(expected_ids),
        )
    assert_rows_equal(
        decode(tokens_df, load_multilingual_vocabulary()).select("doc_id", "text"),
        [(1, texts[1]), (4, second)],
    )


def test_empty_corpus_returns_no_tokens(spark, tables_with):
    assert collect_rows(corpus_pipeline.run_pipeline(spark, tables_with([]))) == []
