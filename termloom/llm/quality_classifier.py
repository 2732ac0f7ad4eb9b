"""Document scoring that combines text features with site priors, using hierarchical empirical Bayes.

A logistic regression scores the text from its surface statistics and each word's association with a label. The
training base rate is then replaced by a prior estimated from the document's host and path.

A host's label rate is modelled as a draw from a beta distribution centred on the corpus rate, and a path's as a draw
from one centred on its host's rate. The prior strengths are estimated from the variance between sites. A site with few
documents is therefore shrunk towards its parent's rate, while a large site's estimate is dominated by its own data.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.batches import map_slices, to_python
from termloom.llm.words import ALPHANUMERIC, Words, ngram_hashes
from termloom.plans.joins import lookup_join
from termloom.plans.sized import Sized, checkpoint, repartition_small_input

TRAINING_ROWS = 10_000
# Number of feature hashing buckets, which fixes the model size regardless of the vocabulary.
WORD_FEATURES = 1 << 20
# Prefixes of these lengths also count as words, so that inflections of a stem share their sparse training examples.
STEM_LENGTHS = (5, 7)
# Long texts contain most words by chance, so a word rarer than one in this many counts as only partially present.
PRESENCE_WORDS = 150
RIDGE_PENALTY = 1.0

# Byte classes whose proportions are used as surface features.
_BYTE_KINDS = (
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.!?]",
    rb"[,;:]",
    rb"[#*$%&|<>=_~^@\\/]",
    rb"[ \t]",
    rb"\n",
    rb"[\x80-\xff]",
)
_KIND_OF_BYTE = np.array(
    [
        [bool(re.match(kind, bytes([value]))) for kind in _BYTE_KINDS]
        for value in range(256)
    ]
)
# Features are square roots of proportions scaled by this factor, so that a single ridge penalty suits them all.
_FEATURE_SCALE = 10.0
# Additive smoothing for word lifts: the number of pseudo-documents at the base rate.
_LIFT_SMOOTHING = 4
# Prior odds that a word is associated with a label, and the fraction of its lift retained if it is not.
_TELLING_ODDS, _CHANCE_SHARE = 1e-3, 0.1
# Exponents for pooling lifts. The lowest reflects all words, while the highest emphasises the most predictive.
_POOLING_POWERS = (1, 2, 4)

# Bounds on the prior strength: the weight of the parent's rate, in pseudo-documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 10_000.0
# Priors are clipped to this distance from 0 and 1, so that strong text evidence always overrides the site prior.
PRIOR_LIMIT = 0.01

# Maps word feature indices (one row per word form) and each word's text index to one array of lifts per label.
LiftLookup = Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]]


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score quality and toxicity from text and site, and flag high-quality, non-toxic documents as ``kept``.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = repartition_small_input(spark.read.parquet(f"{table_dir}/documents.parquet"))
    labels_df = spark.read.parquet(f"{table_dir}/labels.parquet")
    classifier = fit_classifier(docs, labels_df, ["quality", "toxic"])
    scored_df = score_documents(docs, classifier, F.col("source"), F.col("lang"))
    is_high_quality = F.col("has_text") & (F.col("quality_score") >= 0.5)
    is_toxic = F.col("toxic_score") > 0.5
    flag_cols = [
        (is_high_quality & ~is_toxic).alias("kept"),
        is_high_quality.alias("high_quality"),
        is_toxic.alias("toxic"),
    ]
    score_cols = ["quality_score", "quality_prior", "quality_evidence", "toxic_score"]
    return scored_df.select(
        "doc_id", *flag_cols, *(F.round(name, 6).alias(name) for name in score_cols)
    )


@dataclass(frozen=True)
class WordCounts:
    """Per-feature document counts (`rows`) and label `sums` for one label, weighted by `compute_presence`."""

    rows: np.ndarray
    sums: np.ndarray
    base_rate: float

    def without_own(
        self, feature_indices: np.ndarray, presence: np.ndarray, labels: np.ndarray
    ) -> WordCounts:
        """Return leave-one-out counts for the given features. Nothing is subtracted where the label is NaN."""
        own_counts = presence * ~np.isnan(labels)
        own_sums = presence * np.nan_to_num(labels)
        return WordCounts(
            self.rows[feature_indices] - own_counts,
            self.sums[feature_indices] - own_sums,
            self.base_rate,
        )

    def lifts(self) -> np.ndarray:
        """Return each feature's shift from the base rate, scaled to [-1, 1] and shrunk if it may be due to chance."""
        doc_counts, label_sums = self.rows, self.sums
        excess_rate = (label_sums - doc_counts * self.base_rate) / (
            doc_counts + _LIFT_SMOOTHING
        )
        class_counts = (label_sums, doc_counts * self.base_rate), (
            doc_counts - label_sums,
            doc_counts * (1 - self.base_rate),
        )
        log_ratio = sum(
            observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
            for observed, expected in class_counts
        )
        posterior = (1 + np.tanh((log_ratio + math.log(_TELLING_ODDS)) / 2)) / 2
        max_shift = np.where(excess_rate > 0, 1 - self.base_rate, self.base_rate)
        return (
            excess_rate / max_shift * (posterior + (1 - posterior) * _CHANCE_SHARE)
        ).astype(np.float32)


@dataclass(frozen=True)
class Classifier:
    """A fitted model with a training base rate, a row of word `lifts` and a column of `weights` per label."""

    labels: Sequence[str]
    lifts: np.ndarray
    weights: np.ndarray
    base_rates: np.ndarray

    def evidence(self, rows: pa.RecordBatch) -> list[np.ndarray]:
        """Return each text's log-likelihood ratio for each label. Null and empty texts get 0."""
        features = extract_text_features(
            rows["text"],
            self.lifts.shape[1],
            lambda indices, _: self.lifts.take(indices, axis=1),
        )
        has_text = pc.binary_length(rows["text"]).fill_null(0).to_numpy() > 0
        return list((features @ self.weights - _logit(self.base_rates)).T * has_text)


def fit_classifier(
    docs: DataFrame,
    labels_df: DataFrame,
    label_cols: Sequence[str] = ("quality",),
    training_rows: int = TRAINING_ROWS,
    word_features: int = WORD_FEATURES,
) -> Classifier:
    """Fit the binary `label_cols` of `labels_df` on at most `training_rows` labelled documents, sampled by hash.

    Null labels, ids and texts are ignored, and conflicting labels are averaged. Documents are deduplicated by id,
    keeping the text that sorts first. A label with no examples gets a model whose evidence is always 0.

    No text is collected to the driver, only the word feature counts and a few dozen values per training row.
    """
    sample = _training_sample(docs, labels_df, label_cols, training_rows)
    word_counts = _count_words(sample, len(label_cols), word_features)

    def extract_training_features(rows: pa.RecordBatch) -> list[list]:
        # Compute each row's lifts from the other rows only, as for unseen text, to avoid target leakage.
        def leave_one_out_lifts(
            feature_indices: np.ndarray, text_indices: np.ndarray
        ) -> Iterator[np.ndarray]:
            presence = compute_presence(feature_indices, text_indices)[0]
            batch_labels = _to_matrix(rows["y"], len(word_counts)).T.astype(np.float32)
            return (
                counts.without_own(feature_indices, presence, y[text_indices]).lifts()
                for counts, y in zip(word_counts, batch_labels)
            )

        return [
            list(
                extract_text_features(rows["text"], word_features, leave_one_out_lifts)
            )
        ]

    table = map_slices(
        sample.frame, extract_training_features, "x array<float>", keep=["y"]
    ).toArrow()
    width = extract_text_features(
        pa.array([""]), word_features, lambda indices, _: [indices] * len(label_cols)
    ).shape[1]
    features = _to_matrix(table["x"], width)
    targets = _to_matrix(table["y"], len(label_cols))
    base_rates = np.array([counts.base_rate for counts in word_counts])
    is_labelled = ~np.isnan(targets)
    weights = [
        _fit_logistic_regression(features[mask], y[mask], rate)
        for mask, y, rate in zip(is_labelled.T, targets.T, base_rates)
    ]
    return Classifier(
        tuple(label_cols),
        np.array([counts.lifts() for counts in word_counts]),
        np.column_stack(weights),
        base_rates,
    )


def score_documents(
    docs: DataFrame, classifier: Classifier, host: Column, path: Column
) -> DataFrame:
    """Score each row of `docs`, returning ``[doc_id, host, path, has_text]`` and three columns per label.

    ``<label>_evidence`` is the text's log-likelihood ratio, ``<label>_prior`` is the label probability estimated from
    the site's other documents, and ``<label>_score`` is the posterior given both. A null or empty text has zero
    evidence, so its score equals its prior. A null host or path forms its own group. Null and duplicate ids are passed
    through. Texts are never truncated. Other columns are ignored regardless of name. Empty input returns no rows.

    :param host: the row's site, such as `termloom.llm.url_filter.url_host` of its URL.
    :param path: the row's section within that site.
    """
    has_text = F.coalesce(F.col("text") != "", F.lit(False)).alias("has_text")
    text = F.make_valid_utf8("text").alias("text")
    texts_df = docs.select(
        "doc_id", host.alias("host"), path.alias("path"), has_text, text
    )
    schema = ", ".join(f"`{label}_evidence` double" for label in classifier.labels)
    evidence_df = map_slices(
        texts_df, classifier.evidence, schema, keep=texts_df.columns[:-1]
    )
    return with_site_priors(
        checkpoint(evidence_df).frame,
        dict(zip(classifier.labels, classifier.base_rates.tolist())),
    )


def extract_text_features(
    texts: pa.Array, word_features: int, lookup_lifts: LiftLookup
) -> np.ndarray:
    """Return one feature row per text: intercept, byte class proportions, repetition metrics and pooled word lifts.

    Rare words have too few examples to fit individual weights, so lifts are pooled per label, with separate features
    for positive and negative lifts. Each word contributes once, using whichever form (the full word or one of its
    stems) has the largest absolute lift.
    """
    words = Words.of(texts, ALPHANUMERIC)
    stems = words.stem_hashes(STEM_LENGTHS)
    hashes = stems[:, 0]
    trigrams = ngram_hashes(hashes, 3)
    surface_features = []
    for text, start, end in zip(
        to_python(texts.fill_null("").cast(pa.large_binary())),
        words.bounds,
        words.bounds[1:],
    ):
        byte_fractions = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _KIND_OF_BYTE
            / max(len(text), 1)
        )
        lines = text.split(b"\n")
        duplicate_fractions = _duplicate_fraction(
            hashes[start:end]
        ), _duplicate_fraction(trigrams[start : max(end - 2, start)])
        surface_features.append(
            [
                *byte_fractions,
                *duplicate_fractions,
                1 - len(set(lines)) / len(lines),
                1 / (1 + end - start),
            ]
        )

    feature_blocks = [surface_features]
    text_indices = words.text_numbers()
    for lifts in lookup_lifts(_word_form_features(stems, word_features), text_indices):
        max_lift = lifts.max(axis=0)
        min_lift = lifts.min(axis=0)
        magnitude = np.maximum(max_lift, -min_lift)
        pool_indices = 2 * text_indices + (max_lift < -min_lift)
        for power in _POOLING_POWERS:
            pooled = np.bincount(
                pool_indices, magnitude**power, 2 * len(texts)
            ).reshape(-1, 2)
            feature_blocks.append(pooled / np.maximum(words.counts, 1)[:, None])
    return np.hstack(
        [np.ones((len(texts), 1)), _FEATURE_SCALE * np.sqrt(np.hstack(feature_blocks))]
    )


def compute_presence(
    feature_indices: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return presence weights (up to 1) for `_word_form_features`, and flat indices of distinct features per text."""
    _, first_indices, inverse, counts = np.unique_all(
        text_indices << 32 | feature_indices
    )
    frequency = counts[inverse] / np.bincount(text_indices)[text_indices]
    return (
        np.minimum(frequency * PRESENCE_WORDS, 1, dtype=np.float32) ** 2,
        first_indices,
    )


def _word_form_features(stems: np.ndarray, word_features: int) -> np.ndarray:
    """Map `Words.stem_hashes` to feature indices, with one row per word form and one column per word."""
    return (stems.T % word_features).astype(np.intp, order="C")


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        pc.list_flatten(lists)
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(-1, width)
    )


def _duplicate_fraction(values: np.ndarray) -> float:
    sorted_values = np.sort(values)
    return np.count_nonzero(sorted_values[1:] == sorted_values[:-1]) / max(
        len(sorted_values), 1
    )


def _training_sample(
    docs: DataFrame, labels_df: DataFrame, label_cols: Sequence[str], training_rows: int
) -> Sized:
    """Sample ``[y, text]`` rows, where ``y`` is the label array. The total ``rate<i>`` is the base rate of label i."""
    texts_df = docs.select("doc_id", F.make_valid_utf8("text").alias("text")).dropna()
    targets = F.array(
        *(F.avg(F.col(name).cast("double")) for name in label_cols)
    ).alias("y")
    targets_df = (
        labels_df.dropna(how="all", subset=list(label_cols))
        .groupBy("doc_id")
        .agg(targets)
    )
    matched_df = targets_df.join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
    )
    sampled_labels = checkpoint(
        matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    sample_df = (
        lookup_join(texts_df, sampled_labels, "doc_id")
        .groupBy("doc_id", "y")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )
    label_exprs = (F.col("y")[i] for i in range(len(label_cols)))
    base_rates = {
        f"rate{i}": (F.zeroifnull(F.sum(y)) + 0.5) / (F.count(y) + 1)
        for i, y in enumerate(label_exprs)
    }
    return checkpoint(sample_df, **base_rates)


def _count_words(sample: Sized, n_labels: int, word_features: int) -> list[WordCounts]:
    """Count every word and stem in the training sample, at most once per document."""

    def extract_distinct_features(rows: pa.RecordBatch) -> list:
        words = Words.of(rows["text"], ALPHANUMERIC)
        feature_indices = _word_form_features(
            words.stem_hashes(STEM_LENGTHS), word_features
        )
        text_indices = words.text_numbers()
        presence, first_indices = compute_presence(feature_indices, text_indices)
        return [
            feature_indices.flat[first_indices],
            presence.flat[first_indices],
            rows["y"].take(np.tile(text_indices, len(feature_indices))[first_indices]),
        ]

    features_df = map_slices(
        sample.frame,
        extract_distinct_features,
        "feature int, present float, y array<double>",
    )
    presence = F.col("present")
    label_exprs = (F.col("y")[i] for i in range(n_labels))
    measures = [
        measure
        for y in label_exprs
        for measure in (F.when(y.isNotNull(), presence), presence * y)
    ]
    agg_exprs = [F.zeroifnull(F.sum(measure)).cast("float") for measure in measures]
    table = features_df.groupBy("feature").agg(*agg_exprs).toArrow()
    dense = np.zeros((len(agg_exprs), word_features), np.float32)
    dense[:, table["feature"].to_numpy()] = [
        column.to_numpy() for column in table.columns[1:]
    ]
    return [
        WordCounts(*dense[2 * i : 2 * i + 2], sample.totals[f"rate{i}"])
        for i in range(n_labels)
    ]


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, base_rate: float
) -> np.ndarray:
    """Fit a ridge logistic regression using Newton's method with backtracking line search."""
    initial_weights = np.zeros(features.shape[1])
    initial_weights[0] = _logit(base_rate)
    # Centring the features keeps the intercept near the base rate's logit, so it can be penalised like other weights.
    means = np.append(0, features[:, 1:].sum(axis=0) / max(len(features), 1))
    centred = features - means

    def loss(weights: np.ndarray) -> float:
        margins = centred @ weights
        return np.sum(
            np.logaddexp(0, margins) - targets * margins
        ) + RIDGE_PENALTY / 2 * np.sum((weights - initial_weights) ** 2)

    weights, step = initial_weights, np.ones(len(initial_weights))
    while np.abs(step).max() > 1e-7:
        probs = (1 + np.tanh(centred @ weights / 2)) / 2
        hessian = centred.T * (probs * (1 - probs)) @ centred + RIDGE_PENALTY * np.eye(
            len(initial_weights)
        )
        step = np.linalg.solve(
            hessian,
            centred.T @ (probs - targets) + RIDGE_PENALTY * (weights - initial_weights),
        )
        while loss(weights - step) >= loss(weights) and np.abs(step).max() > 1e-7:
            step /= 2
        weights = weights - step
    return np.append(weights[0] - means @ weights, weights[1:])


def _logit(rate: np.ndarray | float) -> np.ndarray:
    return np.log(rate / (1 - rate))


def with_site_priors(
    evidence_df: DataFrame, base_rates: Mapping[str, float]
) -> DataFrame:
    """Add ``<label>_prior`` and ``<label>_score`` to materialised ``[host, path, has_text, <label>_evidence]`` rows.

    A site's label count is the sum of its documents' text-only probabilities under the label's base rate. Each
    document is excluded from its own host and path counts (leave-one-out) to avoid double-counting its text.
    Documents without text do not contribute to any count.
    """
    doc_weight = F.col("has_text").cast("int")
    text_probs = {
        label: doc_weight
        * _sigmoid(F.col(f"{label}_evidence") + math.log(rate / (1 - rate)))
        for label, rate in base_rates.items()
    }
    measures = {"n": doc_weight} | {
        f"sum_{label}": prob for label, prob in text_probs.items()
    }
    by_path_df = evidence_df.groupBy("host", "path").agg(
        *(F.sum(measures[name]).alias(f"path_{name}") for name in measures)
    )
    path_stats = checkpoint(
        by_path_df, **{name: F.zeroifnull(F.sum(f"path_{name}")) for name in measures}
    )
    corpus_totals = path_stats.totals
    corpus_rates = {
        label: (corpus_totals[f"sum_{label}"] + rate) / (corpus_totals["n"] + 1)
        for label, rate in base_rates.items()
    }

    by_host_df = path_stats.frame.groupBy("host").agg(
        F.count("*").alias("paths"),
        *(F.sum(f"path_{name}").alias(f"host_{name}") for name in measures),
    )
    host_stats = checkpoint(
        by_host_df,
        **{
            label: _estimate_prior_strength("host", label, F.lit(corpus_rates[label]))
            for label in text_probs
        },
    )

    def estimate_host_rate(label: str, *own_contribution: Column) -> Column:
        return _posterior_mean(
            "host",
            label,
            F.lit(corpus_rates[label]),
            host_stats.totals[label],
            *own_contribution,
        )

    path_host_df = lookup_join(
        path_stats.frame, host_stats, "host", load="paths", match_nulls=True
    )
    site_stats = checkpoint(
        path_host_df,
        **{
            label: _estimate_prior_strength("path", label, estimate_host_rate(label))
            for label in text_probs
        },
    )

    new_cols = {}
    for label, prob in text_probs.items():
        rate = _posterior_mean(
            "path",
            label,
            estimate_host_rate(label, prob, doc_weight),
            site_stats.totals[label],
            prob,
            doc_weight,
        )
        prior = F.greatest(F.lit(PRIOR_LIMIT), F.least(rate, F.lit(1 - PRIOR_LIMIT)))
        new_cols[f"{label}_prior"] = prior
        new_cols[f"{label}_score"] = _sigmoid(
            F.col(f"{label}_evidence") + F.ln(prior / (1 - prior))
        )
    joined_df = lookup_join(evidence_df, site_stats, ["host", "path"], match_nulls=True)
    return joined_df.withColumns(new_cols).select(*evidence_df.columns, *new_cols)


def _posterior_mean(
    level: str,
    label: str,
    parent_rate: Column,
    prior_strength: float,
    own_sum: Column | int = 0,
    own_n: Column | int = 0,
) -> Column:
    """Return the posterior mean of a site's label rate."""
    return (F.col(f"{level}_sum_{label}") - own_sum + prior_strength * parent_rate) / (
        F.col(f"{level}_n") - own_n + prior_strength
    )


def _estimate_prior_strength(level: str, label: str, parent_rate: Column) -> Column:
    """Return an aggregate expression over sites that estimates the beta prior's strength by the method of moments.

    With intra-site correlation r, a site's count has variance n v (1 + (n - 1) r), where v is the variance of a single
    document. The strength is 1 / r - 1.
    """
    n = F.nullif(F.col(f"{level}_n"), F.lit(0))
    variance = parent_rate * (1 - parent_rate)
    excess_variance = (
        F.col(f"{level}_sum_{label}") - n * parent_rate
    ) ** 2 / n - variance
    correlation = F.greatest(
        F.try_divide(F.sum(excess_variance), F.sum((n - 1) * variance)),
        F.lit(1 / (MAX_STRENGTH + 1)),
    )
    return F.greatest(1 / correlation - 1, F.lit(MIN_STRENGTH))


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2
