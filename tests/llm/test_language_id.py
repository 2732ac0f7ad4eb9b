"""Test profiles against a per-trigram reference implementation, and prediction accuracy on held-out data."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm.language_id import (
    identify_language,
    fit_prototypes,
    letter_vector,
    predicted_languages,
    compute_profiles,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import prose, with_colliding_columns
from tests.samples import read_rows

TRAINING_SAMPLES = [
    ("the weather is nice and the children are playing in the garden", "en"),
    ("das Wetter ist schön und die Kinder spielen im Garten", "de"),
    ("погода хорошая и дети играют в саду", "ru"),
    ("no language is given", None),
    (None, "fr"),
    ("123", "xx"),
]


@pytest.fixture
def lessons_of(frame):
    return lambda rows: frame(rows, "text string, lang string")


def reference_profile(text, dimensions):
    letters = re.sub(r"[\W\d]+", " ", f" {text or ''} ".lower())
    profile = np.zeros(dimensions)
    for trigram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
        rotated = [
            np.roll(letter_vector(letter, dimensions), 2 - pos)
            for pos, letter in enumerate(trigram)
        ]
        profile += math.ceil(math.sqrt(count)) * np.prod(rotated, axis=0)
    return profile


def test_profile_is_weighted_sum_of_trigram_vectors():
    texts = [
        None,
        "a",
        "",
        "?1",
        "Ab, ab ab!",
        " É中\U00020000 ",
        prose(random.Random(1), 3000),
    ]
    assert compute_profiles(pa.array(texts), 100).tolist() == [
        reference_profile(text, 100).tolist() for text in texts
    ]


def test_prototypes_scores_and_predictions_match_reference(docs_of, lessons_of):
    rng = random.Random(2)
    alphabets = {"aa": "abcde  ", "bb": "cdefg  ", "cc": "aefgé  "}
    train_rows = [
        ("x" + "".join(rng.choices(alphabets[lang], k=200)), lang)
        for lang in [*alphabets] * 8
    ]
    expected = {
        lang: sum(
            reference_profile(text, 256) for text, label in train_rows if label == lang
        )
        for lang in alphabets
    }
    prototypes = fit_prototypes(lessons_of(train_rows), 256)
    assert dict(zip(prototypes.languages, prototypes.vectors.tolist())) == {
        lang: list(vec) for lang, vec in expected.items()
    }

    def predict(text):
        profile = reference_profile(text, 256)
        cosines = {
            lang: profile @ vec / math.sqrt((profile @ profile) * (vec @ vec))
            for lang, vec in expected.items()
        }
        return max(cosines, key=cosines.get), float(max(0, *cosines.values()))

    records = [
        (n, "a" + "".join(rng.choices("abcdefgé ", k=rng.randint(0, 60))))
        for n in range(60)
    ]
    assert_rows_equal(
        identify_language(docs_of(records), prototypes),
        [(n, *predict(text)) for n, text in records],
        1e-6,
    )


def test_predictions_for_edge_case_rows(docs_of, lessons_of):
    prototypes = fit_prototypes(lessons_of(TRAINING_SAMPLES))
    assert prototypes.languages == ["de", "en", "ru"]
    cases = [("THE GARDEN", "en"), ("die Kinder " * 50_000, "de"), ("дети", "ru")]
    cases += [(text, "und") for text in (None, "", "12 ½ …\u0301")]
    docs_df = with_colliding_columns(
        docs_of([(n or None, text) for n, (text, _) in enumerate(cases)] * 2)
    )
    rows = collect_rows(identify_language(docs_df, prototypes))
    assert_rows_equal(
        [row[:2] for row in rows],
        [(n or None, language) for n, (_, language) in enumerate(cases)] * 2,
    )
    assert all(
        score == 0 if language == "und" else 0 < score <= 1
        for _, language, score in rows
    )


def test_language_ties_are_broken_alphabetically(docs_of, lessons_of):
    prototypes = fit_prototypes(lessons_of([("same", "b"), ("same", "a")]))
    assert_rows_equal(
        identify_language(docs_of([(1, "same")]), prototypes), [(1, "a", 1.0)]
    )


def test_prototypes_do_not_depend_on_partitioning(lessons_of, tiny_transfers):
    train_df = lessons_of(TRAINING_SAMPLES * 5)
    assert np.array_equal(
        fit_prototypes(train_df.coalesce(1)).vectors,
        fit_prototypes(train_df.repartition(7)).vectors,
    )


def test_empty_tables(docs_of, lessons_of):
    assert_rows_equal(
        identify_language(docs_of([(1, "word")]), fit_prototypes(lessons_of([]))),
        [(1, "und", 0.0)],
    )
    assert (
        collect_rows(
            identify_language(docs_of([]), fit_prototypes(lessons_of(TRAINING_SAMPLES)))
        )
        == []
    )


def test_accuracy_on_held_out_sample_documents(spark, medium_tables):
    labels = dict(read_rows(medium_tables, "documents", "doc_id", "lang"))
    rows = collect_rows(predicted_languages(spark, medium_tables))
    assert_rows_equal(
        [row[:2] for row in rows],
        [(n, zlib.crc32(str(n).encode()) % 3 == 1) for n in labels],
    )
    assert (
        np.mean(
            [
                labels[doc_id] == language
                for doc_id, held_out, language, _ in rows
                if held_out
            ]
        )
        > 0.96
    )
