"""Grade document quality with an ordinal regression model trained on rated examples.

A single weight vector over hashed text features scores each document, and ascending thresholds
convert the score into the probability of reaching each grade (McCullagh, "Regression Models
for Ordinal Data", 1980). The features are word and stem counts, character-class bigram
frequencies, the punctuation ratio and the word repetition rate.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.llm.corpus import make_arrow_udf
from gatelens.llm.kernels.arrays import iter_text_chunks, list_array, is_run_start
from gatelens.llm.kernels.linear import (
    SPARSE_FIELDS,
    SparseRows,
    fit_ordinal,
    tail_probabilities,
)
from gatelens.llm.kernels.words import ALPHANUMERIC, Words
from gatelens.sources.files import Folder
from gatelens.sources.scratch import materialize, scratch_scope

# Each punctuation mark and whitespace type has its own class; non-ASCII bytes count as lowercase letters.
_CHAR_CLASSES = "\0aA0 \t\n" + string.punctuation
_N_PATTERNS = len(_CHAR_CLASSES) ** 2
_FIRST_PUNCTUATION_CLASS = len(_CHAR_CLASSES) - len(string.punctuation)
_REPETITION = _N_PATTERNS
_WORDLESS = _N_PATTERNS + 1
_FIRST_WORD = _N_PATTERNS + 2
_WORD_BITS = 30
# Index of the overall punctuation ratio. It follows the word features, whose indices saved models depend on.
_PUNCTUATION_OFFSET = _FIRST_WORD + (1 << _WORD_BITS)
_STEM_BYTES = (4, 5, 6, 7)
# Cap word and stem counts so that long texts neither dilute nor inflate them.
_MAX_COUNT = 3
# Frequencies are small, so scale them to be comparable to word presence under the L1 penalty.
_FREQUENCY_SCALE = 4
_MAX_GRADES = 32


def _char_class(character: str) -> str:
    if character >= "\x80" or character.islower():
        return "a"
    return "A" if character.isupper() else "0" if character.isdigit() else character


_BYTE_TO_CHAR_CLASS = bytes(
    max(_CHAR_CLASSES.find(_char_class(chr(byte))), 0) for byte in range(256)
)


def text_features(texts: list[bytes], selected: pd.Index | None = None) -> SparseRows:
    """Extract a sparse row from each full text: all features, or only the ``selected`` ones indexed by position."""
    freqs = np.zeros((len(texts), _FIRST_WORD + 1), np.float32)
    for row, text in zip(freqs, texts):
        classes = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
        row[:_N_PATTERNS] = np.bincount(
            classes[:-1] * np.uint16(len(_CHAR_CLASSES)) + classes[1:],
            minlength=_N_PATTERNS,
        )
        row[-1] = np.count_nonzero(classes >= _FIRST_PUNCTUATION_CLASS)
        row /= max(len(text), 1)

    words = Words(texts, ALPHANUMERIC)
    doc_idx = words.owners()
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    is_repeat = ~(is_run_start(hashes) | is_run_start(doc_idx))
    freqs[:, _REPETITION] = (
        np.bincount(doc_idx[is_repeat], minlength=len(texts)) / np.maximum(n_words, 1)
    ) ** 2
    freqs[:, _WORDLESS] = n_words == 0

    rows, columns = np.nonzero(freqs)
    coords = [(rows, np.where(columns < _FIRST_WORD, columns, _PUNCTUATION_OFFSET))]
    for word_idx, term_hashes in [
        (slice(None), hashes),
        *words.stem_hashes(_STEM_BYTES),
    ]:
        coords.append(
            (
                doc_idx[word_idx],
                (term_hashes >> np.uint64(64 - _WORD_BITS)).view(np.int64)
                + _FIRST_WORD,
            )
        )
    if selected is not None:
        coords = [(rows, selected.get_indexer(features)) for rows, features in coords]
    entries = np.sort(
        np.concatenate(
            [(rows << 32 | indices)[indices >= 0] for rows, indices in coords]
        )
    )
    run_starts = np.flatnonzero(is_run_start(entries))
    rows, indices = entries[run_starts] >> 32, entries[run_starts] & 0xFFFFFFFF
    values = (
        np.minimum(np.diff(run_starts, append=len(entries)), _MAX_COUNT) / _MAX_COUNT
    )
    features = indices if selected is None else selected.to_numpy()[indices]
    is_freq = (features < _FIRST_WORD) | (features == _PUNCTUATION_OFFSET)
    values[is_freq] = _FREQUENCY_SCALE * np.sqrt(
        freqs[rows[is_freq], np.minimum(features[is_freq], _FIRST_WORD)]
    )
    return SparseRows.from_entries(rows, indices, values, len(texts))


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: ascending ``grades``, thresholds between adjacent grades, and non-zero feature weights."""

    grades: tuple[float, ...] = ()
    thresholds: tuple[float, ...] = ()
    features: tuple[int, ...] = ()
    weights: tuple[float, ...] = ()

    def save(self, folder: Folder) -> None:
        """Save the model as a single JSON file."""
        folder.write_json("quality.json", vars(self))

    @classmethod
    def load(cls, folder: Folder) -> QualityModel:
        """Load a model written by :meth:`save`."""
        return cls(
            **{
                name: tuple(values)
                for name, values in folder.read_json("quality.json").items()
            }
        )

    def grade(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probabilities``, ``probability`` and ``keep`` columns to ``docs``.

        ``tail_probabilities`` holds the probability of reaching each of the model's grades, and ``probability``
        that of reaching ``min_grade``. Null text is treated as empty, and blank text is never kept. A model
        trained without ratings has no grades; it predicts nulls and keeps all non-blank texts.
        """
        return docs.withColumns(self._verdict(min_grade, min_probability))

    def select(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter ``docs`` to the rows that :meth:`grade` marks as ``keep``, without adding columns."""
        return docs.filter(self._verdict(min_grade, min_probability)["keep"])

    def _verdict(self, min_grade: float, min_probability: float) -> dict[str, Column]:
        has_text = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
        if self.grades:
            tail_probs = make_arrow_udf(self._tails, "array<double>")("text")
            grade_deltas = np.diff(self.grades, prepend=0).tolist()
            expected = sum(
                (tail_probs[i] * delta for i, delta in enumerate(grade_deltas)),
                F.lit(0.0),
            )
            probability = F.coalesce(
                F.get(tail_probs, sum(grade < min_grade for grade in self.grades)),
                F.lit(0.0),
            )
        else:
            tail_probs = F.array().cast("array<double>")
            expected = probability = F.lit(None).cast("double")
        keep = has_text & F.coalesce(probability >= min_probability, F.lit(True))
        return {
            "expected_grade": expected,
            "tail_probabilities": tail_probs,
            "probability": probability,
            "keep": keep,
        }

    def _tails(self, texts: pa.Array) -> pa.Array:
        selected = pd.Index(self.features, dtype=np.int64)
        weights = np.array(self.weights)
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        scores = np.concatenate(
            [
                text_features(chunk_texts, selected).dot(weights)
                for _, chunk_texts in chunks
            ]
        )
        tail_probs = tail_probabilities(scores, np.array([-np.inf, *self.thresholds]))
        return list_array(
            tail_probs.ravel(), np.arange(len(texts) + 1) * len(self.grades)
        )


@dataclass(frozen=True)
class QualityTrainer:
    """Fits a :class:`QualityModel` on a sample of at most ``max_documents`` rated documents.

    Documents are sampled by id hash. The L1 penalty alone determines which features, and how many, get a
    non-zero weight. The penalty is ``lasso`` divided by the square root of the sample size.
    """

    max_documents: int = 15_000
    lasso: float = 0.015
    steps: int = 1500

    def fit(self, docs: DataFrame, ratings: DataFrame) -> QualityModel:
        """Fit a model to ``ratings``, which has ``doc_id`` and a numeric ``grade`` with at most 32 distinct values.

        Ratings with no matching document or no grade are ignored. Examples are deduplicated by text and grade. If
        rows share an id, the rating applies to the text that sorts first. Empty input gives a model with no grades.
        """
        with scratch_scope():
            sample_df = materialize(self._sample(docs, ratings))
            grade_counts = dict(sorted(sample_df.groupBy("grade").count().collect()))
            if len(grade_counts) > _MAX_GRADES:
                raise ValueError(
                    f"the ratings have more than {_MAX_GRADES} distinct grades; round them"
                )
            if len(grade_counts) < 2:
                return QualityModel(tuple(grade_counts))
            n_rows = sum(grade_counts.values())
            penalty = self.lasso / math.sqrt(n_rows)
            features = _screen_features(_featurize(sample_df), penalty * n_rows)
            table = (
                _featurize(sample_df, features)
                .toArrow()
                .sort_by([("draw", "ascending"), ("grade", "ascending")])
            )
        rows = SparseRows.from_arrow(table)
        labels = np.searchsorted(list(grade_counts), table["grade"].to_numpy())
        weights, thresholds = fit_ordinal(
            rows, labels, len(features), penalty, self.steps
        )
        model_params = thresholds, features[weights != 0], weights[weights != 0]
        return QualityModel(
            tuple(grade_counts), *(tuple(values.tolist()) for values in model_params)
        )

    def _sample(self, docs: DataFrame, ratings: DataFrame) -> DataFrame:
        labels_df = (
            ratings.select("doc_id", F.col("grade").cast("double")).dropna().distinct()
        )
        labels_df = labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
        sample_df = labels_df.orderBy(F.xxhash64("doc_id"), "grade").limit(
            self.max_documents
        )
        texts_df = docs.select(
            "doc_id", F.coalesce("text", F.lit("")).alias("text")
        ).join(F.broadcast(sample_df), "doc_id")
        texts_df = texts_df.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
        return texts_df.select(
            "text", "grade", F.xxhash64("text").alias("draw")
        ).distinct()


def _screen_features(features_df: DataFrame, penalty: float) -> np.ndarray:
    """Return all features except those whose optimal weight must be zero under this L1 ``penalty`` on the summed loss.

    The gradient of a text's loss with respect to its score is below one in magnitude. The sum of a feature's values
    therefore bounds the loss reduction per unit of weight, regardless of the grades and the other weights.
    """
    entries_df = features_df.select(F.inline(F.arrays_zip("features", "values")))
    totals_df = entries_df.groupBy("features").agg(F.sum("values").alias("total"))
    candidates = totals_df.filter(F.col("total") > penalty).select("features").toArrow()
    return np.sort(candidates["features"].to_numpy().astype(np.int64))


def _featurize(sample_df: DataFrame, features: np.ndarray | None = None) -> DataFrame:
    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selected = None if features is None else pd.Index(features)
        for chunk, texts in iter_text_chunks(batches):
            rows = text_features(texts, selected)
            yield pa.record_batch(
                {"draw": chunk["draw"], "grade": chunk["grade"]} | rows.to_arrow()
            )

    return sample_df.mapInArrow(
        extract_features, f"draw long, grade double, {SPARSE_FIELDS}"
    )
