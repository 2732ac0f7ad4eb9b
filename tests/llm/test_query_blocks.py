"""Test pre-search duplicate pruning against a brute-force count of each row's duplicates with smaller IDs."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm.lexical_search import CorpusStats, SketchSearch
from termloom.llm.query_blocks import drop_excess_duplicates
from termloom.llm.vector_search import SegmentSearch

IDS = st.sampled_from([-(2**63), 0, 1, 2, 3, 2**63 - 1])
LISTS = st.sampled_from([[], [0], [0, 0], [0, 1]])
ROWS = st.lists(
    st.fixed_dictionaries({"id": IDS, "length": st.integers(0, 1), "terms": LISTS}),
    min_size=1,
)
SCHEMA = pa.schema(
    {"id": pa.int64(), "length": pa.int64(), "terms": pa.list_(pa.int32())}
)


@settings(deadline=None, database=None, max_examples=300)
@given(ROWS, ROWS, st.integers(1, 3))
def test_keeps_k_smallest_distinct_ids_per_duplicate_group(prefix_rows, rows, k):
    def smaller_duplicate_ids(row):
        return {
            other["id"]
            for other in rows
            if other["id"] < row["id"] and other | {"id": 0} == row | {"id": 0}
        }

    batch = pa.RecordBatch.from_pylist(prefix_rows + rows, SCHEMA).slice(
        len(prefix_rows)
    )
    expected = [row for row in rows if len(smaller_duplicate_ids(row)) < k]
    assert drop_excess_duplicates(batch, "id", k).to_pylist() == expected


def test_vector_search_prunes_duplicates_before_scoring():
    batch = pa.record_batch(
        {"vec_id": np.arange(5_000)[::-1], "vector": [[3, -1, 4, 1]] * 5_000}
    )
    search = SegmentSearch(batch.take([4_998, 0]), k=3)
    search.add(batch)
    assert (
        search.leaders.entries()[1].tolist() == [0, 2, 3, 0, 1, 2]
        and search.n_scored <= 8
    )


def test_lexical_search_prunes_duplicates_before_scoring():
    columns = {
        "length": [9] * 5_000,
        "terms": [[5, 7]] * 5_000,
        "counts": [[2, 1]] + [[1, 2]] * 4_999,
    }
    search = SketchSearch(
        pa.array([[{"term": 5, "weight": 10}]]),
        CorpusStats(5_000, 45_000),
        k=3,
        width=16,
    )
    search.add(pa.record_batch({"id": np.arange(5_000)[::-1], **columns}))
    assert (
        search.leaders.entries()[1].tolist() == [4_999, 0, 1] and search.n_scored <= 4
    )
