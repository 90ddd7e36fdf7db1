"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams. The training examples of each language are
clustered with spherical k-means, so a language with two scripts or registers gets a centroid for each. A text is
assigned the language of the centroid with the highest cosine similarity, and is *rejected* if that similarity is
much lower than for the language's training examples of similar length.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    log2,
    median,
    row_number,
    xxhash64,
)

from railgauge.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    pack_binary,
    run_offsets,
    make_struct_array,
    unpack_binary,
)
from railgauge.llm.shards import stored, summed
from railgauge.llm.texts import (
    Texts,
    iter_text_blocks,
    prepare_for_arrow_udf,
    text_bytes,
    map_text_blocks,
)
from railgauge.operators.columns import create_small_dataframe

UNDETERMINED = "und"
MAX_EXAMPLES = 2_000
CLUSTERS_PER_LANGUAGE = 4
KMEANS_ITERATIONS = 6
TOLERANCE = 0.7
MAX_MODEL_BYTES = 256 * 2**20

_BLOCK_BYTES = 2**19
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Vectors are summed as fixed-point integers so that the result does not depend on row order.
_FIXED_POINT_SCALE = 2**24


class Grams(NamedTuple):
    """Sparse n-gram counts: the distinct ``features`` of each text and their ``counts``, delimited by ``offsets``."""

    offsets: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    n_letters: np.ndarray

    def to_arrow(self) -> pa.StructArray:
        features, counts = (
            pack_binary(self.offsets, values.astype(np.uint32))
            for values in (self.features, self.counts)
        )
        return make_struct_array(
            features=features, counts=counts, n_letters=self.n_letters
        )

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> "Grams":
        counts = unpack_binary(batch["counts"], np.uint32)[1]
        return cls(
            *unpack_binary(batch["features"], np.uint32),
            counts,
            batch["n_letters"].to_numpy(),
        )


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes character n-grams of length 1 to ``order`` into ``2**bits`` features.

    Text is lowercased, and each run of characters between words is collapsed to a single space.
    """

    order: int = 4
    bits: int = 16

    def __len__(self) -> int:
        return 1 << self.bits

    def of(self, texts: Texts) -> Grams:
        padded = [f" {unicodedata.normalize('NFC', text)} " for text in texts]
        text_offsets = lengths_to_offsets([len(text) for text in padded])
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        fold_table = np.full(codes.max() + 1, _SPACE, np.uint32)
        is_letter = np.zeros(codes.max() + 1, np.int64)
        for code in np.flatnonzero(np.bincount(codes)).tolist():
            if (category := unicodedata.category(chr(code))[0]) in "LM":
                fold_table[code], is_letter[code] = (
                    ord(chr(code).lower()[0]),
                    category == "L",
                )
        n_letters = np.add.reduceat(is_letter[codes], text_offsets[:-1])
        codes = fold_table[codes]

        keep_mask = np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))
        keep_mask[text_offsets[:-1]] = True
        key_dtype = np.promote_types(
            np.min_scalar_type(len(texts) << self.bits), np.uint32
        )
        row_prefixes = np.arange(len(texts) + 1, dtype=key_dtype) << self.bits
        codes = codes[keep_mask]
        rows = np.repeat(row_prefixes[:-1], np.diff(text_offsets))[keep_mask]
        keys = []
        hashes = np.ones(len(codes) + 1, np.uint32)
        for shift in range(self.order):
            hashes = ((hashes ^ hashes >> 15)[:-1] + codes[shift:]) * _HASH_MULTIPLIER
            keys.append(
                (rows[shift:] | hashes >> 32 - self.bits)[
                    rows[shift:] == rows[: len(hashes)]
                ]
            )
        keys = np.sort(np.concatenate(keys))
        run_bounds = run_offsets(keys)
        keys = keys[run_bounds[:-1]]
        return Grams(
            np.searchsorted(keys, row_prefixes),
            keys & len(self) - 1,
            np.diff(run_bounds),
            n_letters,
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """The model fitted by :func:`fit_language_profiles`.

    Column ``i`` of ``centroids`` belongs to ``languages[language_of[i]]``. ``typical`` maps each language index to
    a list of text lengths (in letters) and the median cosine similarity at each length.
    """

    features: CharNgramHasher
    idf: np.ndarray
    languages: list[str]
    language_of: np.ndarray
    centroids: np.ndarray
    typical: dict[int, tuple[list[float], list[float]]] = field(default_factory=dict)

    def weights(self, ngrams: Grams) -> np.ndarray:
        """Return the TF-IDF weight ``(1 + ln count) * idf`` of each feature, L2-normalized per text."""
        weights = (1 + np.log(ngrams.counts.astype(np.float32))) * self.idf[
            ngrams.features
        ]
        norms = np.sqrt(np.add.reduceat(weights * weights, ngrams.offsets[:-1]))
        return weights / np.repeat(norms, np.diff(ngrams.offsets))

    def cosines(self, ngrams: Grams) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per text and one column per centroid."""
        weights = self.weights(ngrams)
        cosines = np.empty((len(ngrams.n_letters), len(self.language_of)))
        for row, (start, end) in enumerate(pairwise(ngrams.offsets.tolist())):
            cosines[row] = weights[start:end] @ self.centroids.take(
                ngrams.features[start:end], axis=0
            )
        return cosines.clip(0, 1)

    def own_cosines(self, ngrams: Grams, language_ids: np.ndarray) -> np.ndarray:
        """Like :meth:`cosines`, but with centroids outside each text's language masked to -1."""
        return np.where(
            self.language_of == language_ids[:, None], self.cosines(ngrams), -1
        )

    def typical_cosines(
        self, language_ids: np.ndarray, n_letters: np.ndarray
    ) -> np.ndarray:
        expected = np.zeros(len(language_ids))
        for language_id in np.unique(language_ids).tolist():
            lengths, medians = self.typical[language_id]
            mask = language_ids == language_id
            expected[mask] = np.interp(
                np.log1p(n_letters[mask]), np.log1p([0, *lengths]), [0, *medians]
            )
        return expected


def _compute_idf(labelled_df: DataFrame, hasher: CharNgramHasher) -> np.ndarray:
    """Compute the smoothed IDF, ``1 + ln((1 + N) / (1 + df))``, over all labelled documents.

    The last element of the accumulator holds the document count ``N``.
    """

    def accumulate_doc_freqs(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        totals[-1] += len(batch)
        for _, texts in iter_text_blocks(batch["text"], _BLOCK_BYTES):
            totals[:-1] += np.bincount(
                hasher.of(texts).features.astype(np.int64), minlength=len(hasher)
            )

    totals = summed(
        prepare_for_arrow_udf(labelled_df.select(text_bytes())),
        accumulate_doc_freqs,
        len(hasher) + 1,
    )
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _sample_hash_thresholds(
    labelled_df: DataFrame, max_examples: int, max_languages: int
) -> list[tuple[str, int]]:
    """Return each language, sorted, with the highest text hash in its sample. Tasks keep only their lowest hashes."""
    rank = row_number().over(Window.partitionBy("lang").orderBy("text_hash"))
    bottom_k_df = (
        labelled_df.select("lang", "text_hash")
        .distinct()
        .withColumn("rank", rank)
        .filter(f"rank <= {max_examples}")
    )
    thresholds = (
        bottom_k_df.groupBy("lang")
        .max("text_hash")
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(thresholds) > max_languages:
        raise ValueError(
            f"The profiles of over {max_languages} languages are too large; use fewer clusters or bits"
        )
    return thresholds


def _update_centroids(
    profiles: LanguageProfiles, examples_df: DataFrame, is_first: bool
) -> LanguageProfiles:
    """Run one k-means iteration for all languages at once. The first iteration assigns clusters by text hash."""
    profiles_bc = examples_df.sparkSession.sparkContext.broadcast(profiles)
    n_features = len(profiles.features)

    def accumulate_vectors(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        model = profiles_bc.value
        ngrams = Grams.from_arrow(batch)
        language_ids = batch["language"].to_numpy()
        if is_first:
            n_clusters = len(model.language_of) // len(model.languages)
            assignments = (
                language_ids * n_clusters + batch["text_hash"].to_numpy() % n_clusters
            )
        else:
            assignments = model.own_cosines(ngrams, language_ids).argmax(axis=1)
        flat_indices = (
            assignments[offsets_to_run_ids(ngrams.offsets)] * n_features
            + ngrams.features
        )
        np.add.at(
            totals,
            flat_indices,
            (model.weights(ngrams) * _FIXED_POINT_SCALE).astype(np.int64),
        )

    sums = (
        summed(examples_df, accumulate_vectors, len(profiles.language_of) * n_features)
        .reshape(-1, n_features)
        .astype(np.float32)
    )
    profiles_bc.unpersist()
    norms = np.linalg.norm(sums, axis=1)
    centroids = np.ascontiguousarray(sums[norms > 0].T / norms[norms > 0])
    return replace(
        profiles, language_of=profiles.language_of[norms > 0], centroids=centroids
    )


def _with_median_cosines(
    profiles: LanguageProfiles, examples_df: DataFrame
) -> LanguageProfiles:
    """Return ``profiles`` with each language's median cosine similarity by text length.

    Short texts are far from every centroid, so the median is computed separately for each log2 length bucket.
    """
    profiles_bc = examples_df.sparkSession.sparkContext.broadcast(profiles)

    def compute_cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = profiles_bc.value.own_cosines(
                Grams.from_arrow(batch), batch["language"].to_numpy()
            )
            yield batch.select(["language", "n_letters"]).append_column(
                "cosine", pa.array(cosines.max(axis=1))
            )

    cosines_df = examples_df.mapInArrow(
        compute_cosines, "language int, n_letters long, cosine double"
    )
    medians_df = cosines_df.groupBy("language", floor(log2("n_letters"))).agg(
        median("n_letters"), median("cosine")
    )
    medians = {language_id: ([], []) for language_id in range(len(profiles.languages))}
    for language_id, _, n_letters, cosine in sorted(medians_df.collect()):
        medians[language_id][0].append(n_letters)
        medians[language_id][1].append(cosine)
    profiles_bc.unpersist()
    return replace(profiles, typical=medians)


def fit_language_profiles(
    docs: DataFrame,
    hasher: CharNgramHasher = CharNgramHasher(),
    clusters: int = CLUSTERS_PER_LANGUAGE,
    max_examples: int = MAX_EXAMPLES,
    iterations: int = KMEANS_ITERATIONS,
) -> LanguageProfiles:
    """Fit up to ``clusters`` centroids for each ``lang`` in ``docs``, using the full ``text`` without truncation.

    Document frequencies are computed over all labelled rows, including duplicates. The centroids are fitted on at
    most ``max_examples`` distinct texts per language, sampled by hash, so neither a common language nor a heavily
    duplicated text dominates. Rows with a null ``lang`` or no letters are skipped, and other columns are ignored.
    If there are no examples, the profiles contain no languages. Raises ``ValueError`` if they would exceed 256 MB.
    """
    labelled_df = docs.select(
        col("lang").cast("string").alias("lang"),
        "text",
        xxhash64("text").alias("text_hash"),
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    thresholds = _sample_hash_thresholds(
        labelled_df, max_examples, MAX_MODEL_BYTES // (4 * clusters * len(hasher))
    )
    centroid_languages = np.repeat(np.arange(len(thresholds)), clusters)
    idf = _compute_idf(labelled_df, hasher)
    profiles = LanguageProfiles(
        hasher,
        idf,
        [lang for lang, _ in thresholds],
        centroid_languages,
        np.empty((len(hasher), 0)),
    )
    if not thresholds:
        return profiles

    language_lookup = (
        (language_id, *threshold) for language_id, threshold in enumerate(thresholds)
    )
    language_lookup = broadcast(
        create_small_dataframe(
            docs.sparkSession,
            language_lookup,
            "language int, lang string, highest long",
        )
    )
    sample_df = (
        labelled_df.join(language_lookup, "lang")
        .filter("text_hash <= highest")
        .select("language", "text_hash", "text")
    )
    vector_schema = "features binary, counts binary, n_letters long"
    examples_df = map_text_blocks(
        prepare_for_arrow_udf(stored(sample_df.distinct())),
        lambda texts: hasher.of(texts).to_arrow(),
        vector_schema,
        _BLOCK_BYTES,
    )
    examples_df = stored(examples_df.drop("text"))
    for iteration in range(1 + iterations):
        previous = profiles
        profiles = _update_centroids(profiles, examples_df, is_first=not iteration)
        if np.array_equal(previous.centroids, profiles.centroids):
            break
    return _with_median_cosines(profiles, examples_df)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add the predicted ``language`` of each ``text``, without truncating it. Does not shuffle.

    ``language_score`` is the cosine similarity to the nearest centroid, from 0 to 1, and ``language_margin`` is the
    margin over the second-best language; ties go to the first language in sort order. ``is_rejected`` flags a text
    whose score is below ``tolerance`` times the median for that language and text length, meaning it is probably in
    none of the trained languages.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected, as is every text if the
    profiles contain no languages. All rows and other columns are preserved; existing columns with any of the four
    output names are overwritten.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def classify(texts: Texts) -> pa.StructArray:
        model = profiles_bc.value
        language_ids, (score, margin, expected) = np.full(
            len(texts), len(model.languages)
        ), np.zeros((3, len(texts)))
        if model.languages:
            ngrams = model.features.of(texts)
            cosines = model.cosines(ngrams) * (ngrams.n_letters > 0)[:, None]
            nearest = model.language_of[cosines.argmax(axis=1)]
            score = cosines.max(axis=1)
            margin = score - (cosines * (model.language_of != nearest[:, None])).max(
                axis=1
            )
            language_ids = np.where(ngrams.n_letters > 0, nearest, language_ids)
            expected = model.typical_cosines(nearest, ngrams.n_letters)
        return make_struct_array(
            language=pa.array([*model.languages, UNDETERMINED]).take(language_ids),
            language_score=score,
            language_margin=margin,
            is_rejected=pa.array(score <= tolerance * expected),
        )

    schema = "language string, language_score double, language_margin double, is_rejected boolean"
    return map_text_blocks(prepare_for_arrow_udf(docs), classify, schema, _BLOCK_BYTES)
