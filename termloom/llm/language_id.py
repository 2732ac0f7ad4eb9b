"""
Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Each letter has a fixed random bipolar vector. A trigram is encoded by binding its letters: their vectors are rotated by
position and multiplied element-wise. A text's profile is the sum (bundle) of its trigram vectors, and a language's
prototype is the sum of its text profiles. All sums are integers, so results do not depend on partitioning.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.batches import (
    lengths_to_offsets,
    map_slices,
    map_partition_slices,
    to_python,
)
from termloom.plans.sized import checkpoint, repartition_small_input

DIMENSIONS = 2048
UNDETERMINED = "und"
# Prototypes are broadcast, so reject a label column with more distinct values than there are written languages.
MAX_LANGUAGES = 4096

_SPACE = ord(" ")
_LETTER_BITS = 21
# Maximum number of trigram vectors held in memory at once.
_TRIGRAM_BLOCK = 1024


def predicted_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit language prototypes on two thirds of the documents and predict the language of every document."""
    docs = repartition_small_input(spark.read.parquet(f"{table_dir}/documents.parquet"))
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = identify_language(docs, fit_prototypes(docs.where(~is_held_out)))
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


@dataclass(frozen=True)
class Prototypes:
    """Language labels in ascending order, with one row of `vectors` per language."""

    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> Prototypes:
    """Sum the profiles of ``[text, lang]`` rows by language. Rows with a null language or no letters are ignored."""

    def sum_partition_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sums: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(dimensions, np.int64)
        )
        for rows in batches:
            languages = rows["lang"].dictionary_encode()
            group_mask = (
                languages.indices.to_numpy()
                == np.arange(len(languages.dictionary))[:, None]
            )
            for language, vector in zip(
                to_python(languages.dictionary),
                compute_profiles(rows["text"], dimensions, group_mask),
            ):
                sums[language] += vector.astype(np.int64)
            _validate_language_count(len(sums))
        fitted_languages = [
            language for language, vector in sums.items() if vector.any()
        ]
        yield [fitted_languages, [sums[language] for language in fitted_languages]]

    labelled_df = docs.select(
        F.make_valid_utf8("text").alias("text"), F.col("lang").cast("string")
    ).dropna()
    partial_sums_df = map_partition_slices(
        labelled_df, sum_partition_profiles, "lang string, vector array<long>"
    )
    exploded_df = partial_sums_df.select(
        "lang", F.posexplode("vector").alias("dimension", "value")
    )
    totals = checkpoint(
        exploded_df.groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
    )
    _validate_language_count(totals.rows // dimensions)
    table = totals.frame.toArrow().sort_by(
        [("lang", "ascending"), ("dimension", "ascending")]
    )
    return Prototypes(
        table["lang"].to_pylist()[::dimensions],
        table["value"].to_numpy().reshape(-1, dimensions),
    )


def identify_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Predict the language from the text alone, returning ``[doc_id, lang_pred, score]`` for each row of `docs`.

    The score is the cosine similarity to the nearest prototype, clipped at 0. Ties go to the first language.
    Null texts and texts with no letters get ``und`` and 0, as do all texts if there are no prototypes. Null and
    duplicate ids are passed through. Texts are never truncated. Other columns are ignored regardless of name, and
    empty input returns no rows.
    """
    if not prototypes.languages:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    prototypes_bc = docs.sparkSession.sparkContext.broadcast(
        (prototypes.languages, prototypes.vectors.astype(np.float64))
    )

    def predict(rows: pa.RecordBatch) -> list:
        languages, vectors = prototypes_bc.value
        profiles = compute_profiles(rows["text"], vectors.shape[1])
        norms = np.linalg.norm(profiles, axis=1)
        similarities = (
            profiles
            @ vectors.T
            / np.outer(np.maximum(norms, 1), np.linalg.norm(vectors, axis=1))
        )
        predictions = [
            languages[best] if norm else UNDETERMINED
            for best, norm in zip(similarities.argmax(axis=1), norms)
        ]
        return [predictions, similarities.max(axis=1).clip(0, 1).round(9)]

    texts_df = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return map_slices(
        texts_df, predict, "lang_pred string, score double", keep=["doc_id"]
    )


def compute_profiles(
    texts: pa.Array, dimensions: int, group_mask: np.ndarray | None = None
) -> np.ndarray:
    """Return each text's profile, or the summed profile of each group if `group_mask` (groups x texts) is given.

    Each trigram is weighted by ``ceil(sqrt(count))`` so that a few frequent trigrams cannot dominate the profile.
    """
    trigrams, text_indices = _extract_trigrams(texts)
    encoded = pa.array(trigrams).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    flat_indices, counts = np.unique(
        codes.astype(np.int64) * len(texts) + text_indices, return_counts=True
    )
    profiles = np.zeros((len(texts if group_mask is None else group_mask), dimensions))
    for start in range(0, len(vocabulary), _TRIGRAM_BLOCK):
        block = vocabulary[start : start + _TRIGRAM_BLOCK]
        block_slice = slice(
            *np.searchsorted(
                flat_indices, [start * len(texts), (start + len(block)) * len(texts)]
            )
        )
        weights = np.zeros((len(block), len(texts)), np.float32)
        weights.flat[flat_indices[block_slice] - start * len(texts)] = np.ceil(
            np.sqrt(counts[block_slice])
        )
        weights = (
            weights.T
            if group_mask is None
            else group_mask.astype(np.float32) @ weights.T
        )
        profiles += weights @ _encode_trigrams(block, dimensions)
    return profiles


def letter_vector(letter: str, dimensions: int) -> np.ndarray:
    """Return a letter's random bipolar vector, derived from its hash so that it is identical across tasks."""
    digest = hashlib.shake_128(letter.encode()).digest(-(-dimensions // 8))
    return (
        np.unpackbits(np.frombuffer(digest, np.uint8), count=dimensions).view(np.int8)
        * 2
        - 1
    )


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    encoded = np.ones((len(trigrams), dimensions), np.int8)
    for position in range(3):
        letters, inverse = np.unique(
            (trigrams >> position * _LETTER_BITS) % (1 << _LETTER_BITS),
            return_inverse=True,
        )
        vectors = np.array(
            [letter_vector(chr(letter), dimensions) for letter in letters]
        )
        encoded *= np.roll(vectors, position, axis=1)[inverse]
    return encoded.astype(np.float32)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all trigrams, each packed into an integer, and their text indices. Texts with no letters are skipped.

    Each text is normalised to lower-case letters and combining marks. Runs of other characters collapse to a single
    space, and both ends are padded with one space.
    """
    padded = [f" {text} " for text in to_python(texts.fill_null(""))]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )

    char_counts = np.bincount(code_points)
    char_map = np.full(len(char_counts), _SPACE)
    is_letter = np.zeros(len(char_counts), bool)
    for code_point in np.flatnonzero(char_counts):
        is_letter[code_point] = chr(code_point).isalpha()
        if is_letter[code_point] or unicodedata.category(chr(code_point)).startswith(
            "M"
        ):
            char_map[code_point] = ord(chr(code_point).lower()[0])

    symbols = char_map[code_points]
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[starts] = True
    keep_mask &= np.repeat(
        np.logical_or.reduceat(is_letter[code_points], starts),
        [len(text) for text in padded],
    )
    symbols = symbols[keep_mask]
    text_indices = np.repeat(
        np.arange(len(padded), dtype=np.int32), np.add.reduceat(keep_mask, starts)
    )
    trigrams = (
        (symbols[:-2] << 2 * _LETTER_BITS)
        | (symbols[1:-1] << _LETTER_BITS)
        | symbols[2:]
    )
    within_text = text_indices[:-2] == text_indices[2:]
    return trigrams[within_text], text_indices[2:][within_text]


def _validate_language_count(n_languages: int) -> None:
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
