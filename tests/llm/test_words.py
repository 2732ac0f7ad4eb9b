import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termloom.llm import batches
from termloom.llm.words import Words, merge_ranges, ngram_hashes
from tests.llm.texts import lower_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbÉ中\U00010400 \n\x0b\x85"), min_size=1))
def test_words_and_spans_match_regex_tokenizer(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [lower_words(text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert [word.decode() for word in words.strings().to_pylist()] == sum(expected, [])
    assert len(set(words.hashes())) == len(set(sum(expected, [])))
    for text_index, (text, tokens) in enumerate(zip(texts, expected)):
        spans = words.character_spans(
            text_index, [(pos, pos + 1) for pos in range(len(tokens))]
        )
        assert [lower_words(text[start:end]) for start, end in spans] == [
            [word] for word in tokens
        ]


def test_ngram_hash_depends_on_word_order():
    hashes = Words.of(pa.array(["a b a b"])).hashes()
    ab, ba, second_ab = ngram_hashes(hashes, 2)
    assert ab == second_ab != ba
    assert len(ngram_hashes(hashes, 5)) == 0


def test_ranges_are_merged_across_gaps():
    assert merge_ranges([(5, 6), (0, 2), (1, 2), (2, 3)]) == [(0, 3), (5, 6)]
    assert merge_ranges([(5, 6), (0, 3)], gap=2) == [(0, 6)]


def test_map_slices_limits_slice_size_without_splitting_rows(spark):
    lengths = [3 * batches.SLICE_BYTES, *[100_000] * 40]
    text = F.repeat(F.lit("x"), F.col("n")).alias("text")
    df = (
        spark.createDataFrame([(n,) for n in lengths], "n int").select(text).coalesce(1)
    )
    sizes = batches.map_slices(
        df, lambda batch: [[batch.num_rows], [batch.nbytes]], "rows int, bytes long"
    ).collect()
    assert np.sum([row.rows for row in sizes]) == len(lengths)
    assert all(row.rows == 1 or row.bytes <= batches.SLICE_BYTES for row in sizes)
