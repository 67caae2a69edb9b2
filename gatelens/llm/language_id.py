"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs). An SVM for two
related languages is trained only on their documents, so its weights focus on the features that
distinguish them. The features are the hashed byte trigrams of the whole text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.llm.corpus import make_arrow_udf
from gatelens.llm.kernels.arrays import (
    iter_text_chunks,
    iter_key_groups,
    list_array,
    split,
)
from gatelens.llm.kernels.linear import SPARSE_FIELDS, SparseRows, fit_svm, logistic
from gatelens.llm.kernels.words import ALPHABETIC
from gatelens.models.arrays import load_arrays, save_arrays, to_numpy
from gatelens.operators.slices import Slices
from gatelens.sources.files import Folder
from gatelens.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 300

# ISO 639-1 codes grouped by branch. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}

_HASH_BITS = 13
# The last feature is a constant whose weight acts as the SVM's intercept.
_N_FEATURES = (1 << _HASH_BITS) + 1
_CONSTANT = 0.1
_KNUTH_MULTIPLIER = np.uint32(2654435761)
# A text on an SVM's margin gets a confidence of about 0.98.
_CONFIDENCE_SLOPE = 4


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _trigram_profiles(texts: Sequence[bytes]) -> np.ndarray:
    """Return the square roots of each text's relative hashed trigram frequencies (a unit vector), plus a bias term."""
    profiles = np.zeros((len(texts), _N_FEATURES), np.float32)
    for profile, text in zip(profiles, texts):
        padded = b" " + text.translate(ALPHABETIC) + b"  "
        trigrams = np.ndarray(len(text), "<u4", padded, strides=(1,)) & np.uint32(
            0xFFFFFF
        )
        profile[:] = np.bincount(
            trigrams * _KNUTH_MULTIPLIER >> np.uint32(32 - _HASH_BITS),
            minlength=_N_FEATURES,
        )
        np.sqrt(profile / max(len(text), 1), out=profile)
    profiles[:, -1] = _CONSTANT
    return profiles


def _vote_one_vs_one(
    margins: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class with the most votes per row of pairwise margins, and the confidence of its minimum margin.

    Ties are broken by the larger minimum margin, then by the lowest class index.
    """
    votes = np.zeros((len(margins), n_classes))
    min_margins = np.full((len(margins), n_classes), np.inf)
    for margin, pair in zip(margins.T, combinations(range(n_classes), 2)):
        for class_idx, class_margin in zip(pair, (margin, -margin)):
            votes[:, class_idx] += class_margin > 0
            min_margins[:, class_idx] = np.minimum(
                min_margins[:, class_idx], class_margin
            )
    confidence = logistic(_CONFIDENCE_SLOPE * min_margins)
    predictions = (votes + confidence / 2).argmax(axis=1)
    return predictions, confidence[np.arange(len(margins)), predictions]


def _build_class_pairs(
    families: Sequence[Sequence[str]],
) -> list[tuple[Sequence[str], Sequence[str]]]:
    """Return each SVM's positive and negative languages: all family pairs, then the pairs within each family."""
    language_pairs = [
        pair
        for family in families
        for pair in combinations([[language] for language in family], 2)
    ]
    return [*combinations(families, 2), *language_pairs]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model holding the languages grouped by family and one row of ``weights`` per SVM."""

    families: Sequence[Sequence[str]]
    weights: np.ndarray

    def save(self, folder: Folder) -> None:
        """Save the model to ``folder``."""
        folder.write_json("families.json", self.families)
        save_arrays(folder, "machines.npz", {"weights": self.weights})

    @classmethod
    def load(cls, folder: Folder) -> LanguageIdentifier:
        """Load a model written by :meth:`save`."""
        return cls(
            folder.read_json("families.json"),
            load_arrays(folder, "machines.npz")["weights"],
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` (a confidence from 0 to 1) to ``docs``, using only the ``text`` column.

        Texts that are null or contain no letters get ``und`` and 0, as do all rows if the model has no languages.
        """
        pred = make_arrow_udf(self._predict, "language string, score double")("text")
        language = F.when(_has_letter(), pred["language"]).otherwise(UNDETERMINED)
        return docs.withColumns(
            {
                "lang_pred": language,
                "score": F.when(_has_letter(), pred["score"]).otherwise(0.0),
            }
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            offset = 0
            for _, chunk in iter_text_chunks(
                [pa.record_batch({"text": texts})], row_cost=4096
            ):
                rows = slice(offset, offset := offset + len(chunk))
                languages[rows], scores[rows] = self._descend(_trigram_profiles(chunk))
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["language", "score"]
        )

    def _descend(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_classes = np.array([0, len(self.families), *map(len, self.families)])
        family_weights, *language_weights = split(
            self.weights, np.cumsum(n_classes * (n_classes - 1) // 2)
        )
        predicted_families, scores = _vote_one_vs_one(
            profiles @ family_weights.T, len(self.families)
        )
        languages = np.empty(len(profiles), object)
        for family_idx in np.unique(predicted_families):
            family = self.families[family_idx]
            rows = predicted_families == family_idx
            predictions, confidence = _vote_one_vs_one(
                profiles[rows] @ language_weights[family_idx].T, len(family)
            )
            languages[rows] = np.array(family, object)[predictions]
            scores[rows] *= confidence
        return languages, scores


@dataclass(frozen=True)
class LanguageTrainer:
    """Fits a :class:`LanguageIdentifier` on at most ``per_language`` documents of each language.

    Texts are deduplicated within each language and sampled by hash. Each SVM is trained in its own
    task. ``cost`` trades off training error against the norm of the weights.
    """

    per_language: int = 1000
    cost: float = 4.0
    families: Mapping[str, Sequence[str]] = field(
        default_factory=LANGUAGE_FAMILIES.copy
    )

    def fit(self, docs: DataFrame) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters in the text."""
        labelled = docs.filter(F.col("lang").isNotNull() & _has_letter())
        labelled = labelled.select("lang", F.xxhash64("text").alias("draw"), "text")
        with scratch_scope():
            hashes = materialize(labelled.select("lang", "draw").distinct())
            families = self._families(hashes)
            class_pairs = _build_class_pairs(families)
            if not class_pairs:
                return LanguageIdentifier(
                    families, np.zeros((0, _N_FEATURES), np.float32)
                )
            sample_keys = (
                Slices.of(hashes, ["lang"], ["draw"])
                .head(hashes, self.per_language, "place")
                .drop("place")
            )
            sample = labelled.join(
                F.broadcast(materialize(sample_keys)), ["lang", "draw"]
            ).distinct()
            features = sample.mapInArrow(
                _extract_features, f"lang string, draw long, {SPARSE_FIELDS}"
            )

            svm_labels = [
                {"lang": language, "machine": svm_id, "sign": sign}
                for svm_id, class_pair in enumerate(class_pairs)
                for sign, class_languages in zip((1, -1), class_pair)
                for language in class_languages
            ]
            svm_labels = F.broadcast(
                docs.sparkSession.createDataFrame(pa.Table.from_pylist(svm_labels))
            )
            examples = features.join(svm_labels, "lang").repartitionById(
                len(class_pairs), F.col("machine").cast("int")
            )
            fitted = examples.mapInArrow(
                partial(_fit_svms, cost=self.cost), "machine long, weights array<float>"
            )
            return LanguageIdentifier(
                families, to_numpy(fitted.toArrow().sort_by("machine")["weights"])
            )

    def _families(self, labelled: DataFrame) -> list[list[str]]:
        languages = sorted(
            row[0]
            for row in labelled.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        family_key_by_language = {
            language: family[0]
            for family in self.families.values()
            for language in family
        }
        families = defaultdict(list)
        for language in languages:
            families[family_key_by_language.get(language, language)].append(language)
        return list(families.values())


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_text_chunks(batches, row_cost=4096):
        profiles = _trigram_profiles(texts)
        rows, features = np.nonzero(profiles)
        sparse = SparseRows.from_entries(
            rows, features, profiles[rows, features], len(texts)
        )
        yield pa.record_batch(
            {"lang": chunk["lang"], "draw": chunk["draw"]} | sparse.to_arrow()
        )


def _fit_svms(
    batches: Iterable[pa.RecordBatch], cost: float
) -> Iterator[pa.RecordBatch]:
    for rows in iter_key_groups(batches, "machine"):
        rows = rows.sort_by([("draw", "ascending"), ("lang", "ascending")])
        weights = fit_svm(
            SparseRows.from_arrow(rows), rows["sign"].to_numpy(), _N_FEATURES, cost
        )
        packed_weights = list_array(
            weights.astype(np.float32), np.array([0, _N_FEATURES])
        )
        yield pa.record_batch(
            {"machine": [rows["machine"][0].as_py()], "weights": packed_weights}
        )
