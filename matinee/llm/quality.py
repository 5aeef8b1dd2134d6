"""A weighted k-nearest-neighbors classifier for document quality.

Each text is represented by hashed features: words, word shapes (``Word,`` has the shape ``Aa,``),
shape bigrams and repetition flags. Latent semantic analysis (LSA), fitted on the labelled examples,
reduces the features to low-dimensional vectors. The example vectors are broadcast, documents are
compared with all of them in batches by cosine similarity, and the nearest vote with weights that
rise steeply with similarity. Scoring uses only the text and requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from matinee.functions.vectors import from_matrix
from matinee.llm.batches import iter_chunk_slices, encode_utf8
from matinee.llm.expressions import WORD, to_valid_utf8
from matinee.llm.sampling import hash_sample
from matinee.llm.vectors import to_padded_matrix
from matinee.sources.scratch import materialize

MAX_EXAMPLES = 6000
DIMENSIONS = 48
NEIGHBORS = 15
THRESHOLD = 0.7

# Number of hash buckets per feature type.
_WORD_SLOTS = 384
_SHAPE_SLOTS = 256
_PAIR_SLOTS = 380
_REPEAT_SLOTS = 4
_N_FEATURES = _WORD_SLOTS + _SHAPE_SLOTS + _PAIR_SLOTS + _REPEAT_SLOTS
_SHAPES = {r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a", r"[\p{Lu}\p{Lt}]+": "A", r"\p{N}+": "0"}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A neighbor's weight is its cosine similarity raised to this power.
_SHARPNESS = 8
# Weight of the prior (the mean label), small enough to matter only when no example is similar.
_PRIOR_WEIGHT = 1e-9


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model that holds the broadcast projection matrix, example vectors and labels."""

    model: Broadcast
    neighbors: int = NEIGHBORS

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        dimensions: int = DIMENSIONS,
        neighbors: int = NEIGHBORS,
    ) -> "QualityClassifier":
        """Fit on ``doc_id, text`` documents and ``doc_id, quality`` labels, where 1 is good.

        At most ``max_examples`` labelled documents are sampled by id hash, which limits the
        broadcast to ``max_examples * dimensions`` floats. Labels other than 0 and 1 are ignored, as
        are labels for documents that are missing or have no words. Duplicate labels are averaged,
        and documents are deduplicated by id, keeping the greatest text.
        """
        examples = _sample_training_examples(documents, labels, max_examples)
        features = to_padded_matrix(examples["bag"], _N_FEATURES)
        projection = _fit_lsa_projection(features, dimensions)
        fitted = (
            projection,
            _normalize_rows(features @ projection),
            examples["quality"].to_numpy(),
        )
        return cls(documents.sparkSession.sparkContext.broadcast(fitted), neighbors)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` for every row, from 0 to 1; higher means more likely good.

        Text that is null or has no words scores 0. A model with no training examples has no basis
        for rejecting other text and scores it 1. All examples tied for the k-th neighbor vote.
        """
        return documents.select("doc_id", self._score().alias("score"))

    def keep_good(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return documents.filter(self._score() >= threshold)

    def _score(self) -> Column:
        model, neighbors = self.model, self.neighbors

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            projection, examples, labels = model.value
            scores = np.zeros(len(texts))
            for chunk in iter_chunk_slices(texts):
                features = extract_features(texts[chunk])
                similarities = _normalize_rows(features @ projection) @ examples.T
                scores[chunk] = predict_knn(
                    similarities, labels, neighbors
                ) * features.any(axis=1)
            return pa.array(scores)

        return score(to_valid_utf8())


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, with values ``sqrt(feature count / word count)``."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_dict = pc.dictionary_encode(tokens.flatten().filter(is_word))
    shapes = word_dict.dictionary
    for pattern, replacement in _SHAPES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_hashes, shape_hashes = (
        _hash_strings(strings)[word_dict.indices.to_numpy()]
        for strings in (word_dict.dictionary, shapes)
    )

    has_previous = np.diff(text_indices, prepend=-1) == 0

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * has_previous

    trigram_hashes = (
        lag(lag(word_hashes) * _HASH_MULTIPLIER + word_hashes) * _HASH_MULTIPLIER
        + word_hashes
    ) ^ text_indices.astype(np.uint64)
    # Codes are assigned in first-seen order, so a code is new only if it exceeds the running max.
    codes = pc.dictionary_encode(pa.array(trigram_hashes)).indices.to_numpy()
    is_repeated_trigram = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0

    features = [
        (word_hashes, _WORD_SLOTS),
        (shape_hashes, _SHAPE_SLOTS),
        (lag(shape_hashes) * _HASH_MULTIPLIER + shape_hashes, _PAIR_SLOTS),
        (2 * is_repeated_trigram + (word_hashes == lag(word_hashes)), _REPEAT_SLOTS),
    ]
    counts = [
        np.bincount(
            text_indices * n_buckets + (feature % n_buckets).astype(np.int64),
            None,
            len(texts) * n_buckets,
        )
        for feature, n_buckets in features
    ]
    word_counts = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
    frequencies = (
        np.hstack([histogram.reshape(len(texts), -1) for histogram in counts])
        / word_counts[:, None]
    )
    return np.sqrt(frequencies, dtype=np.float32)


def predict_knn(
    similarities: np.ndarray, labels: np.ndarray, neighbors: int
) -> np.ndarray:
    """Return the nearest examples' weighted mean label for each row of cosine similarities."""
    if not len(labels):
        return np.ones(len(similarities))
    kth_index = max(len(labels) - neighbors, 0)
    cutoff = np.maximum(
        np.partition(similarities, kth_index, axis=1)[:, [kth_index]],
        np.finfo(np.float32).eps,
    )
    rows, neighbor_indices = np.nonzero(similarities >= cutoff)
    weights = similarities[rows, neighbor_indices].astype(np.float64) ** _SHARPNESS
    weighted_sums = (
        np.bincount(rows, weights * labels[neighbor_indices], len(similarities))
        + _PRIOR_WEIGHT * labels.mean()
    )
    return weighted_sums / (
        np.bincount(rows, weights, len(similarities)) + _PRIOR_WEIGHT
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> pa.Table:
    """Collect the features (``bag``) and ``quality`` of at most ``limit`` labelled documents."""

    @arrow_udf("array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        return from_matrix(
            np.vstack(
                [extract_features(texts[chunk]) for chunk in iter_chunk_slices(texts)]
            )
        )

    labelled = materialize(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(hash_sample(labelled, limit, "doc_id")), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max(to_valid_utf8()).alias("text"))
        .filter(col("text").rlike(WORD))
    )
    features_df = examples.select("doc_id", "quality", featurize("text").alias("bag"))
    return features_df.toArrow().sort_by("doc_id")


def _fit_lsa_projection(features: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a matrix that applies IDF weighting and projects onto the top singular vectors."""
    idf = 1 + np.log(
        (1 + len(features)) / (1 + np.count_nonzero(features, axis=0)), dtype=np.float32
    )
    weighted = _normalize_rows(features * idf)
    _, eigenvectors = np.linalg.eigh(weighted.T @ weighted)
    return idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(features))]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encode_utf8(strings)), np.uint64)
