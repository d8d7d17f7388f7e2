"""A text quality classifier trained with weak supervision instead of manual labels.

The `heuristics` vote on every document, and the `label_model` estimates their accuracies from those votes. Its
posteriors serve as soft labels for a logistic regression over hashed words, word shapes and repetitions. The classifier
also scores documents on which the heuristics abstain or disagree. It measures well-formedness, not toxicity.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from siteledger.functions import ColumnOrName
from siteledger.llm.batches import (
    as_bytes,
    make_batch_udf,
    cache_per_worker,
    run_offsets,
    sanitize_text,
)
from siteledger.llm.heuristics import HEURISTICS, Heuristic, Profile, word_shapes
from siteledger.llm.label_model import LabelModel, fit_label_model
from siteledger.llm.linear import fit_logistic, sigmoid
from siteledger.llm.words import generate_hash_multipliers, hash_ngrams, hash_words
from siteledger.session import materialize
from siteledger.sources import files

FEATURE_BITS = 18
EXAMPLES_PER_TASK = 2_500

# Added to the word count when computing frequencies, so that very short texts provide only weak evidence.
SMOOTHING_WORDS = 20

_PAIR_WEIGHTS = generate_hash_multipliers(2, "word pairs")
_FAMILY_SALTS = generate_hash_multipliers(4, "feature families")
_EXAMPLE_TYPE = pa.struct(
    {
        "features": pa.list_(pa.int32()),
        "values": pa.list_(pa.float32()),
        "label": pa.float64(),
    }
)


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over `hashed_features`, and the label model that produced its training labels."""

    weights: np.ndarray
    label_model: LabelModel

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words."""
        get_weights = cache_per_worker(self.weights, np.asarray)

        def compute_log_odds(text: bytes) -> float:
            features, values = hashed_features(text)
            return get_weights()[features] @ values if len(features) else -np.inf

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(np.fromiter(map(compute_log_odds, as_bytes(texts)), float))
            )

        return make_batch_udf(score_batch, "double")(sanitize_text(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        fields = {"weights": self.weights, **vars(self.label_model)}
        files.write_text(spark, path, json.dumps(fields, default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Read a saved model."""
        if (model_json := files.read_text(spark, path)) is None:
            raise FileNotFoundError(path)
        fields = json.loads(model_json)
        label_model = LabelModel(
            fields["good_share"], np.array(fields["right"]), np.array(fields["wrong"])
        )
        return cls(np.array(fields["weights"]), label_model)


def train_quality_model(
    documents: DataFrame,
    heuristics: Sequence[Heuristic] = HEURISTICS,
    sample_size: int = 20_000,
) -> QualityModel:
    """Train a quality model on the `text` column of `documents`.

    The label model is fitted on the votes for all documents that contain words; at most 3 ** len(heuristics) counts are
    collected to the driver. The classifier is fitted on a hash-based sample of up to about `sample_size` distinct
    texts. If no document contains words, the model scores every text that has words as 0.5.
    """
    texts_df = documents.select(sanitize_text("text").alias("text"))
    vote_udf = make_batch_udf(
        partial(_compute_batch_votes, heuristics=heuristics), "array<byte>"
    )
    pattern_counts_df = (
        texts_df.select(vote_udf("text").alias("votes")).groupBy("votes").count()
    )
    pattern_counts = sorted(row for row in pattern_counts_df.collect() if row.votes)
    patterns = np.array([votes for votes, _ in pattern_counts]).reshape(
        -1, len(heuristics)
    )
    doc_counts = np.array([count for _, count in pattern_counts])
    label_model = fit_label_model(patterns, doc_counts)

    population_size = max(int(doc_counts.sum()), 1)
    sample_df = texts_df.filter(
        pmod(xxhash64("text"), population_size) < sample_size
    ).distinct()
    num_partitions = math.ceil(min(sample_size, population_size) / EXAMPLES_PER_TASK)
    shuffled_df = sample_df.repartitionById(
        num_partitions, F.hash("text")
    ).sortWithinPartitions(xxhash64("text"))
    build_examples = partial(
        _build_training_examples, heuristics=heuristics, label_model=label_model
    )
    example_udf = make_batch_udf(
        build_examples, "features array<int>, values array<float>, label double"
    )
    examples_df = (
        materialize(shuffled_df.select(example_udf("text").alias("example")))
        .select("example.*")
        .dropna()
    )
    return QualityModel(fit_logistic(examples_df, 2**FEATURE_BITS), label_model)


def with_quality(
    documents: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add `quality_score` and `kept` using `model`, or a model trained on `documents` if none is given.

    Each row, including duplicates, is scored independently from `text` alone. `kept` is false if the text is null or
    has no words. Existing `quality_score` and `kept` columns are replaced, and all others are preserved. Empty input
    produces empty output.
    """
    scored_df = documents.withColumn(
        "quality_score", (model or train_quality_model(documents)).score("text")
    )
    return scored_df.withColumn("kept", col("quality_score") >= threshold)


def drop_low_quality(
    documents: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that `with_quality` marks as `kept`, preserving the input schema."""
    return documents.filter(
        (model or train_quality_model(documents)).score("text") >= threshold
    )


def hashed_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted feature indices and the square roots of their frequencies. Both are empty if there are no words.

    Features are the lowercased words, their shapes, a bias term and bigram repetition buckets. A bigram is either
    unique or counted at every power of two its count reaches, so weights learned for low repetition also apply to high.
    """
    word_hashes = hash_words(text.lower())
    bigram_counts = np.diff(
        run_offsets(np.sort(hash_ngrams(word_hashes, _PAIR_WEIGHTS)))
    )
    bucket_counts = np.bincount(np.frexp(bigram_counts)[1], bigram_counts).astype(
        np.int64
    )
    bucket_counts[2:] = np.cumsum(bucket_counts[:1:-1])[::-1]
    repetitions = np.repeat(
        np.arange(len(bucket_counts), dtype=np.uint64), bucket_counts
    )
    bias = np.ones(len(word_hashes) and len(word_hashes) + SMOOTHING_WORDS, np.uint64)
    families = zip(
        (word_hashes, hash_words(word_shapes(text)), repetitions, bias), _FAMILY_SALTS
    )
    hashes = np.concatenate([family * salt for family, salt in families])
    features = np.sort((hashes >> 64 - FEATURE_BITS).astype(np.int32))
    offsets = run_offsets(features)
    return features[offsets[:-1]], np.sqrt(np.diff(offsets) / len(bias))


def _compute_votes(text: bytes, heuristics: Sequence[Heuristic]) -> list[int]:
    profile = Profile(text)
    return [heuristic(profile) for heuristic in heuristics] if profile.words else []


def _compute_batch_votes(texts: pa.Array, heuristics: Sequence[Heuristic]) -> pa.Array:
    return pa.array(
        [_compute_votes(text, heuristics) for text in as_bytes(texts)],
        pa.list_(pa.int8()),
    )


def _build_training_examples(
    texts: pa.Array, heuristics: Sequence[Heuristic], label_model: LabelModel
) -> pa.Array:
    def build_example(text: bytes) -> tuple:
        votes, (features, values) = _compute_votes(text, heuristics), hashed_features(
            text
        )
        return (
            features,
            values.astype(np.float32),
            label_model.posterior(np.array(votes)) if votes else None,
        )

    return pa.array(map(build_example, as_bytes(texts)), _EXAMPLE_TYPE)
