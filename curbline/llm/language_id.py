"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed letter n-grams. Each language's
examples are clustered with spherical k-means, so different registers or scripts get their own
centroids. A text is assigned the language of the centroid with the highest cosine similarity, and
is rejected if that similarity is far below the typical value for the language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm.ngrams import NUM_FEATURES, Vectors, ngram_counts
from curbline.llm.stages import sum_over_partitions
from curbline.llm.texts import Texts, struct_column

UNDETERMINED = "und"
MIN_RELATIVE_SIMILARITY = 0.35

# At 256 KiB per centroid, this limits the model sent to every task to 256 MiB.
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 8
_MINOR_CLUSTER_SHARE = 0.2
# Approximate number of letters needed to cover half of a language's n-gram profile.
_HALF_SATURATION_LETTERS = 500


@dataclass(frozen=True)
class LanguageModel:
    """One `centroids` column per cluster, with its language and that language's typical cosine."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    usual_cosines: np.ndarray


def train(
    docs: DataFrame, num_clusters: int = 4, examples: int = 1000
) -> LanguageModel:
    """Train a model using only `text` and `lang`, ignoring rows where either is null.

    Document frequencies are computed over all labelled rows. Each language's `num_clusters`
    centroids are fitted on a hash-based sample of at most `examples` distinct, untruncated texts.
    The model is independent of row order. With no labelled rows, it contains no languages.
    """
    labelled = (
        docs.select("lang", "text").dropna().withColumn("hash", F.xxhash64("text"))
    )
    max_languages = _MAX_CENTROIDS // num_clusters
    count_exprs = F.count("*").alias("rows"), F.count_distinct("hash").alias("texts")
    lang_counts = (
        labelled.groupBy("lang").agg(*count_exprs).limit(max_languages + 1).toArrow()
    )
    if lang_counts.num_rows > max_languages:
        raise ValueError(
            f"over {max_languages} languages of {num_clusters} clusters do not fit"
        )

    frequencies = sum_over_partitions(
        labelled.select("text"), _document_frequencies, (NUM_FEATURES,)
    )
    idf = 1 + np.log(
        (1 + sum(lang_counts["rows"].to_pylist())) / (1 + frequencies), dtype=np.float32
    )

    def fit_group(group: pa.Table) -> pa.Table:
        return _fit_language(
            group.sort_by("hash").slice(0, examples), idf, num_clusters
        )

    # Hashes are uniform, so this fraction of the hash range holds about `examples` distinct texts.
    in_sample = F.col("hash") / 2.0**64 + 0.5 <= examples / F.col("texts")
    with_counts = labelled.join(
        F.broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    sample = with_counts.where(in_sample).select("lang", "hash", "text").distinct()
    schema = "lang string, members long, usual_cosine double, total binary"
    fitted = sample.groupBy("lang").applyInArrow(fit_group, schema).toArrow()
    return _build_model(
        idf, fitted.sort_by([("lang", "ascending"), ("members", "descending")])
    )


def predict_language(
    text: Column,
    model: LanguageModel,
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> Column:
    """Predict the language of the full text and return the result as a struct.

    Fields:
        lang_pred: The language of the nearest centroid. Ties go to the first language by name.
        score: The cosine similarity to that centroid, from 0 to 1.
        rejected: Whether the score is below `min_relative_similarity` times the expected score for
            a text of that language and length, as it is for unknown languages and noise.

    A text that is null or has no letters is labelled `und`, scores 0 and is rejected. A model with
    no languages labels every text `und`, but does not reject texts that contain letters.
    """

    def classify(column: pa.Array) -> pa.Array:
        chunks = Texts.of(column).portions()
        return pa.concat_arrays(
            [_classify(model, min_relative_similarity, t) for _, t in chunks]
        )

    return F.arrow_udf(classify, "lang_pred string, score double, rejected boolean")(
        text
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Add the `predict_language` fields to every input row, without a shuffle.

    IDs and duplicate rows do not affect predictions. See `curbline.llm` for other edge cases.
    """
    prediction = predict_language(F.col("text"), model, min_relative_similarity)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def _classify(
    model: LanguageModel, min_relative_similarity: float, texts: Texts
) -> pa.StructArray:
    vectors = _tf_idf(ngram_counts(texts), model.idf)
    language = np.full(len(texts), UNDETERMINED, object)
    score = np.zeros(len(texts))
    rejected = vectors.letters == 0
    if len(model.languages):
        cosines = vectors.times(model.centroids)
        nearest = cosines.argmax(axis=1)
        score = cosines.max(axis=1).clip(0, 1)
        language = np.where(rejected, language, model.languages[nearest])
        expected_score = model.usual_cosines[nearest] * _length_correction_factor(
            vectors.letters
        )
        rejected |= score < min_relative_similarity * expected_score
    return struct_column(
        lang_pred=pa.array(language, "string"), score=score, rejected=rejected
    )


def _length_correction_factor(letter_counts: np.ndarray) -> np.ndarray:
    """Return the factor that lowers the expected cosine of short texts, which lack most n-grams."""
    return np.sqrt(letter_counts / (letter_counts + _HALF_SATURATION_LETTERS))


def _tf_idf(counts: Vectors, idf: np.ndarray) -> Vectors:
    weights = (1 + np.log(counts.weights)) * idf[counts.features]
    for start, end in pairwise(counts.offsets):
        weights[start:end] /= np.linalg.norm(weights[start:end])
    return replace(counts, weights=weights)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    frequencies = np.zeros(NUM_FEATURES)
    for batch in batches:
        for _, texts in Texts.of(batch["text"]).portions():
            frequencies += np.bincount(
                ngram_counts(texts).features, minlength=NUM_FEATURES
            )
    return frequencies


def _fit_language(examples: pa.Table, idf: np.ndarray, num_clusters: int) -> pa.Table:
    """Cluster one language's examples. Return a row per cluster, with its vector sum as `total`."""
    texts = Texts.of(examples["text"].cast("large_string").combine_chunks())
    vectors = Vectors.stacked(
        [_tf_idf(ngram_counts(t), idf) for _, t in texts.portions()]
    )
    cluster_sizes, cluster_sums, median_cosine = [], [], 0.0
    if len(vectors):
        cluster_ids = _spherical_kmeans(vectors, num_clusters)
        cluster_sizes, cluster_sums = np.bincount(cluster_ids), vectors.totals(
            cluster_ids
        )
        cosines = _leave_one_out_cosines(vectors, cluster_ids, cluster_sums)
        median_cosine = np.median(
            cosines / _length_correction_factor(vectors.letters)
        ).clip(0, 1)
    return pa.table(
        {
            "lang": pa.repeat(examples["lang"][0], len(cluster_sizes)),
            "members": pa.array(cluster_sizes, pa.int64()),
            "usual_cosine": pa.repeat(float(median_cosine), len(cluster_sizes)),
            "total": pa.array([total.tobytes() for total in cluster_sums], pa.binary()),
        }
    )


def _spherical_kmeans(vectors: Vectors, num_clusters: int) -> np.ndarray:
    """Return each vector's cluster ID, using k-means++ initialisation. IDs are contiguous."""
    rng = np.random.default_rng(0)
    distances = np.ones(len(vectors))
    seeds = []
    while len(seeds) < num_clusters and distances.max() > 1e-4:
        seeds.append(
            vectors.dense(rng.choice(len(vectors), p=distances / distances.sum()))
        )
        distances = np.minimum(
            distances, 1 - vectors.times(seeds[-1][:, None])[:, 0]
        ).clip(0)
    cluster_sums = np.array(seeds)
    for _ in range(_KMEANS_ITERATIONS):
        nearest = vectors.times(_to_unit_columns(cluster_sums)).argmax(axis=1)
        _, cluster_ids = np.unique(nearest, return_inverse=True)
        cluster_sums = vectors.totals(cluster_ids)
    return cluster_ids


def _leave_one_out_cosines(
    vectors: Vectors, cluster_ids: np.ndarray, cluster_sums: np.ndarray
) -> np.ndarray:
    """Return each example's highest cosine, excluding it from its centroid to mimic unseen text."""
    dot_products = vectors.times(np.ascontiguousarray(cluster_sums.T))
    is_member = cluster_ids[:, None] == np.arange(len(cluster_sums))
    sq_norms = np.square(cluster_sums, dtype=float).sum(axis=1) + is_member * (
        1 - 2 * dot_products
    )
    return ((dot_products - is_member) / np.sqrt(sq_norms.clip(1))).max(axis=1)


def _build_model(idf: np.ndarray, fitted: pa.Table) -> LanguageModel:
    """Build the model, dropping small clusters that are closer to another language than their own.

    These clusters consist of mislabelled examples and would misclassify the other language's texts.
    """
    languages, sizes, median_cosines = (
        fitted[name].to_numpy() for name in fitted.column_names[:3]
    )
    cluster_sums = np.frombuffer(
        b"".join(fitted["total"].to_pylist()), np.float32
    ).reshape(-1, NUM_FEATURES)
    centroids = _to_unit_columns(cluster_sums)
    same_lang = languages[:, None] == languages
    cosines = centroids.T @ _to_unit_columns(
        same_lang.astype(np.float32) @ cluster_sums
    )
    matches_label = cosines.diagonal() >= np.where(same_lang, 0, cosines).max(
        axis=1, initial=0
    )
    valid = matches_label | (sizes >= _MINOR_CLUSTER_SHARE * (same_lang @ sizes))
    return LanguageModel(
        idf, centroids[:, valid].copy(), languages[valid], median_cosines[valid]
    )


def _to_unit_columns(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows.T / np.linalg.norm(rows, axis=1))
