"""Nearest-centroid language identification with several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.llm.frames import with_row_number
from heliovane.llm.texts import CharacterLookupTable, code_points, map_texts
from heliovane.session import materialize

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 3
FEATURE_BITS = 16

_DIMENSIONS = 1 << FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEPARATOR_CODE_POINT = ord(" ")
_NGRAM_COUNTS_TYPE = pa.struct(
    [("features", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]
)
_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm centroids (one per column), with each cluster's language, median cosine and median n-gram count."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual_cosine: np.ndarray
    usual_size: np.ndarray

    def predict(self, text: Column, min_similarity_ratio: float) -> Column:
        """Return a struct column of lang_pred, score and rejected; see ``identify_language``."""
        char_lookup = CharacterLookupTable(_normalize_character)

        def predict_text(string: str) -> tuple[str, float, bool]:
            features, counts = _count_hashed_ngrams(string, char_lookup)
            if not len(features) or not self.languages:
                return UNDETERMINED, 0.0, not len(features)
            cosines = _normalized_tfidf(
                features, counts, self.idf
            ) @ self.centroids.take(features, axis=0)
            best = cosines.argmax()
            # Short texts cover few of a language's n-grams, so their cosine scales with the square root of their size.
            expected = self.usual_cosine[best] * min(
                1.0, np.sqrt(counts.sum() / self.usual_size[best])
            )
            return (
                self.languages[best],
                min(float(cosines[best]), 1.0),
                bool(cosines[best] < min_similarity_ratio * expected),
            )

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [predict_text(string) for string in texts.to_pylist()], _PREDICTION_TYPE
            )

        return map_texts(
            text, predict_batch, "lang_pred string, score double, rejected boolean"
        )


def fit_language_model(
    docs: DataFrame,
    per_language: int = 2000,
    max_clusters: int = 4,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit at most ``max_clusters`` centroids per language from ``docs`` (doc_id, text, lang).

    Document frequencies use every labelled row. Centroids are fitted on a sample: the full texts of the
    ``per_language`` distinct ids with the smallest hashes in each language. Rows with a null id, a null language or no
    letters are ignored. Each centroid takes 256 kB in every task, so more than ``max_languages`` distinct values of
    ``lang`` raise a ValueError, which also catches a column that does not contain language labels. Increase the limit
    for a corpus with more languages; languages are never dropped to meet it.
    """
    labelled = docs.select("doc_id", "lang", "text").dropna(subset=["doc_id", "lang"])
    ranked_ids = with_row_number(
        labelled.select("doc_id", "lang").distinct(),
        "lang",
        [F.xxhash64("doc_id"), "doc_id"],
        "draw",
    )
    sampled_ids = materialize(ranked_ids.filter(F.col("draw") < per_language))
    if sampled_ids.filter("draw = 0").count() > max_languages:
        raise ValueError(
            f"The documents name more than {max_languages} languages; raise max_languages if they should."
        )
    sampled_docs = labelled.join(F.broadcast(sampled_ids), ["doc_id", "lang"])
    vectors = sampled_docs.select(
        "lang", "draw", _ngram_counts_column(F.col("text")).alias("grams")
    )
    vectors = (
        vectors.groupBy("lang", "draw")
        .agg(F.max("grams").alias("grams"))
        .select("lang", "draw", "grams.*")
    )
    idf = inverse_document_frequencies(labelled)

    def fit_clusters(sample: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(sample.sort_by("draw"), idf, max_clusters)

    schema = (
        "lang string, cluster long, centroid array<float>, cosine double, size double"
    )
    clusters = (
        vectors.filter(F.size("features") > 0)
        .groupBy("lang")
        .applyInArrow(fit_clusters, schema)
        .toArrow()
    )
    clusters = clusters.sort_by([("lang", "ascending"), ("cluster", "ascending")])
    centroids = (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _DIMENSIONS)
        .T.copy()
    )
    cosines = clusters["cosine"].to_numpy()
    sizes = clusters["size"].to_numpy()
    return LanguageModel(idf, centroids, clusters["lang"].to_pylist(), cosines, sizes)


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each hashed n-gram over all rows whose text has a letter, including duplicates.

    Each task pre-aggregates into one array, so ``FEATURE_BITS`` bounds its shuffle output and the collected table.
    """
    char_lookup = CharacterLookupTable(_normalize_character)
    total_index = _DIMENSIONS

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_DIMENSIONS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                features, _ = _count_hashed_ngrams(text.as_py(), char_lookup)
                np.add.at(doc_counts, features, 1)
                doc_counts[total_index] += len(features) > 0
        nonzero_indices = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            [nonzero_indices, doc_counts[nonzero_indices]], ["feature", "n_texts"]
        )

    partial_counts = (
        docs.select(F.col("text").cast("string"))
        .dropna()
        .mapInArrow(count_doc_frequencies, "feature long, n_texts long")
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    doc_counts = np.zeros(_DIMENSIONS + 1)
    doc_counts[totals["feature"].to_numpy()] = totals["n_texts"].to_numpy()
    return (
        1 + np.log((1 + doc_counts[total_index]) / (1 + doc_counts[:total_index]))
    ).astype(np.float32)


def identify_language(
    docs: DataFrame, model: LanguageModel, min_similarity_ratio: float = 0.5
) -> DataFrame:
    """Return doc_id, lang_pred, score and rejected for each row of ``docs``, based only on its full text.

    ``score`` is the cosine similarity to the nearest centroid; ties go to the first language by name. A text is
    rejected when its score is below ``min_similarity_ratio`` times the expected score for a cluster member of the same
    size, but lang_pred still holds the nearest language. Null texts and texts without letters are labelled "und",
    score 0 and are rejected. An empty model labels every text "und" and rejects only null or letterless texts.
    Duplicate rows are preserved and other columns are ignored. Empty input returns no rows.
    """
    predicted = docs.select(
        "doc_id", model.predict(F.col("text"), min_similarity_ratio).alias("prediction")
    )
    return predicted.select("doc_id", "prediction.*")


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_similarity_ratio: float = 0.5
) -> DataFrame:
    """Return the rows that ``identify_language`` does not reject, with all columns unchanged."""
    return docs.filter(~model.predict(F.col("text"), min_similarity_ratio)["rejected"])


def _normalize_character(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else _SEPARATOR_CODE_POINT


def _count_hashed_ngrams(
    text: str, char_lookup: CharacterLookupTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased text's hashed n-grams and their counts. Runs of non-letters collapse to one separator."""
    chars = char_lookup(code_points(f" {text} ")).view(np.uint32)
    is_letter = chars != _SEPARATOR_CODE_POINT
    if not is_letter.any():
        return np.empty(0, np.int32), np.empty(0, np.int32)
    chars = chars.compress(np.concatenate([[True], is_letter[1:] | is_letter[:-1]]))
    hashes = [chars * _HASH_MULTIPLIER]
    for order in range(1, MAX_NGRAM_ORDER):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + chars[order:]) * _HASH_MULTIPLIER
        )
    hashes[0] = hashes[0].compress(chars != _SEPARATOR_CODE_POINT)
    # Append a sentinel larger than any real feature to terminate the last run after sorting.
    features = (np.concatenate([*hashes, hashes[0][:1]]) >> (32 - FEATURE_BITS)).view(
        np.int32
    )
    features[-1] = _DIMENSIONS
    features.sort()
    (run_ends,) = (features[1:] != features[:-1]).nonzero()
    counts = (run_ends + 1).astype(np.int32)
    counts[1:] = run_ends[1:] - run_ends[:-1]
    return features.take(run_ends), counts


def _ngram_counts_column(text: Column) -> Column:
    char_lookup = CharacterLookupTable(_normalize_character)

    def count_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_count_hashed_ngrams(string, char_lookup) for string in texts.to_pylist()],
            _NGRAM_COUNTS_TYPE,
        )

    return map_texts(text, count_ngrams, "features array<int>, counts array<int>")


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = np.sqrt(counts, dtype=np.float32) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _fit_spherical_kmeans(
    sample: pa.Table,
    idf: np.ndarray,
    max_clusters: int,
    max_iter: int = 10,
    min_initial_size: int = 10,
) -> pa.Table:
    """Run spherical k-means on one language's sample, starting from round-robin cluster assignments."""
    features, counts = (
        [row.values.to_numpy() for row in sample[name]]
        for name in ("features", "counts")
    )
    vectors = [
        (indices, _normalized_tfidf(indices, values, idf))
        for indices, values in zip(features, counts)
    ]
    labels = np.arange(len(vectors)) % np.clip(
        len(vectors) // min_initial_size, 1, max_clusters
    )
    for _ in range(max_iter):
        labels = np.unique(labels, return_inverse=True)[1]
        centroids = np.zeros((_DIMENSIONS, labels.max() + 1), dtype=np.float32)
        for label, (indices, weights) in zip(labels, vectors):
            centroids[indices, label] += weights
        centroids /= np.linalg.norm(centroids, axis=0)
        cosines = np.array(
            [weights @ centroids[indices] for indices, weights in vectors],
            dtype=np.float64,
        )
        labels, previous_labels = cosines.argmax(axis=1), labels
        if np.array_equal(labels, previous_labels):
            break
    sizes = np.array([values.sum() for values in counts])
    cluster_ids = np.unique(labels)
    return pa.table(
        {
            "lang": sample["lang"][: len(cluster_ids)],
            "cluster": cluster_ids,
            "centroid": list(centroids.T[cluster_ids]),
            "cosine": [
                np.median(cosines[labels == cluster, cluster])
                for cluster in cluster_ids
            ],
            "size": [np.median(sizes[labels == cluster]) for cluster in cluster_ids],
        }
    )
