"""Tests for language identification and quality grading: optimisers, held-out accuracy and edge cases."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gatelens.llm.corpus import read_table
from gatelens.llm.kernels.linear import (
    SparseRows,
    fit_ordinal,
    fit_svm,
    ordinal_gradients,
    tail_probabilities,
)
from gatelens.llm.language_id import LanguageIdentifier, LanguageTrainer
from gatelens.llm.quality import QualityModel, QualityTrainer, text_features
from gatelens.llm.queries import CLEAN, identified_languages, quality_model
from tests.llm.support import documents, generate_text
from tests.support import make_df, collect_by_key, rows_of

# Synthetic vocabularies. The first two languages differ by a single syllable.
SYLLABLES = {
    "da": "sk en er og ikke".split(),
    "sv": "sk en er och ikke".split(),
    "xx": "言 語 文 字".split(),
}


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, features = np.nonzero(matrix)
    return SparseRows.from_entries(rows, features, matrix[rows, features], len(matrix))


def make_ratings_df(spark, rows):
    return make_df(
        spark,
        [{"doc_id": doc_id, "grade": grade} for doc_id, grade in rows],
        "doc_id long, grade int",
    )


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(11)
    labels = np.tile([1, -1], 30)
    matrix = rng.normal(size=(60, 4)) + 0.4 * labels[:, None]
    weights = fit_svm(to_sparse_rows(matrix), labels, 4, cost=0.2, tolerance=1e-7)
    slack = np.maximum(1 - labels * (matrix @ weights), 0)
    assert weights == pytest.approx(2 * 0.2 * (slack * labels) @ matrix, abs=1e-4)


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(12)
    matrix = rng.normal(size=(6000, 3))
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    grades = (
        rng.random((6000, 1))
        < tail_probabilities(matrix @ weights, np.array(thresholds))
    ).sum(axis=1)
    fitted = fit_ordinal(to_sparse_rows(matrix), grades, 3, lasso=0.0, n_steps=600)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.12)


def test_ordinal_gradients_match_finite_differences():
    rng = np.random.default_rng(19)
    matrix = rng.normal(size=(40, 3))
    grades = rng.integers(0, 4, 40)
    params = rng.normal(size=6)

    def loss(params: np.ndarray) -> float:
        thresholds = np.cumsum([params[3], *np.exp(params[4:])])
        total = 0.0
        for row, grade in zip(matrix, grades):
            cdf = [
                0,
                *(
                    1 / (1 + math.exp(row @ params[:3] - threshold))
                    for threshold in thresholds
                ),
                1,
            ]
            total -= math.log(cdf[grade + 1] - cdf[grade])
        return total / len(grades)

    actual = ordinal_gradients(to_sparse_rows(matrix), grades, params[:3], params[3:])
    expected = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in np.eye(6) * 1e-6
    ]
    assert [*actual["weights"], *actual["steps"]] == pytest.approx(expected, abs=1e-5)


def test_grades_match_reference_cumulative_link_model(spark):
    rng = random.Random(20)
    texts = [
        None,
        "",
        "### 12 !!",
        *(generate_text(rng, size) for size in (1, 5, 80, 50_000)),
    ]
    feature_rows = [text_features([(text or "").encode()], None) for text in texts]
    weights = {
        feature: rng.gauss(0, 0.1)
        for row in feature_rows
        for feature in row.features.tolist()[:300:2]
    }
    model = QualityModel(
        (1.0, 2.0, 5.0), (-0.5, 0.7), tuple(weights), tuple(weights.values())
    )
    actual = collect_by_key(
        model.grade(documents(spark, enumerate(texts)), min_grade=2), "doc_id"
    )
    for doc_id, row in enumerate(feature_rows):
        score = sum(
            weights.get(feature, 0) * float(value)
            for feature, value in zip(row.features, row.values)
        )
        mid_tail_prob, top_tail_prob = (
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        )
        expected = (
            (1 - mid_tail_prob)
            + 2 * (mid_tail_prob - top_tail_prob)
            + 5 * top_tail_prob
        )
        assert actual[doc_id]["tail_probabilities"] == pytest.approx(
            [1, mid_tail_prob, top_tail_prob], abs=1e-6
        )
        assert actual[doc_id]["expected_grade"] == pytest.approx(expected, abs=1e-5)
        assert actual[doc_id]["keep"] == (bool(texts[doc_id]) and mid_tail_prob >= 0.5)


@pytest.mark.parametrize("scale", [1, 0], ids=["random machines", "all contests tied"])
def test_language_predictions_match_hierarchical_one_vs_one_reference(spark, scale):
    families = [["a", "b", "c"], ["d"], ["e", "f"]]
    rng = random.Random(21)
    svm_weights = scale * np.random.default_rng(21).normal(size=(7, 8193))

    def predict_one_vs_one(classes: list, margins: list[float]) -> tuple:
        margins_by_class = [[] for _ in classes]
        for (i, j), margin in zip(combinations(range(len(classes)), 2), margins):
            margins_by_class[i].append(margin)
            margins_by_class[j].append(-margin)
        scores = [
            (sum(margin > 0 for margin in row), min(row, default=math.inf))
            for row in margins_by_class
        ]
        return classes[scores.index(max(scores))], 1 / (
            1 + math.exp(-4 * max(scores)[1])
        )

    texts = [f"{generate_text(rng, size)}, OK 1" for size in [*range(40), 20_000]]
    actual = collect_by_key(
        LanguageIdentifier(families, svm_weights).identify(
            documents(spark, enumerate(texts))
        ),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        letters = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text} ".encode().lower())
        trigrams = [
            int.from_bytes(letters[start : start + 3], "little")
            for start in range(len(letters) - 2)
        ]
        counts = Counter(trigram * 2654435761 % 2**32 >> 19 for trigram in trigrams)
        features = {
            feature: math.sqrt(count / len(trigrams))
            for feature, count in counts.items()
        } | {8192: 0.1}
        margins = [
            sum(weights[feature] * value for feature, value in features.items())
            for weights in svm_weights
        ]
        family, family_score = predict_one_vs_one(families, margins[:3])
        language, language_score = predict_one_vs_one(
            family, margins[3:6] if family == families[0] else margins[6:]
        )
        assert actual[doc_id]["lang_pred"] == language
        assert actual[doc_id]["score"] == pytest.approx(
            family_score * language_score, abs=1e-5
        )


def test_distinguishes_similar_languages_within_family(spark, folder):
    rng = random.Random(13)
    rows = [
        (doc_id, generate_text(rng, 40, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 40)
    ]
    training = [*rows[:90], rows[0], (None, rows[1][1], "sv")]
    training += [(200, "text", None), (201, None, "zz"), (202, "42", "zz")]
    LanguageTrainer(per_language=25).fit(
        documents(spark, training, "lang string")
    ).save(folder)
    identifier = LanguageIdentifier.load(folder)
    assert (
        identifier.families == [["da", "sv"], ["xx"]] and len(identifier.weights) == 2
    )

    mostly_swedish = generate_text(rng, 2000, SYLLABLES["xx"]) + generate_text(
        rng, 30_000, SYLLABLES["sv"]
    )
    edge_cases = [
        (300, None, "und"),
        (301, "", "und"),
        (302, "12 € ½ …", "und"),
        (None, mostly_swedish, "sv"),
        rows[-1],
    ]
    actual = rows_of(
        identifier.identify(documents(spark, rows[90:] + edge_cases, "expected string"))
    )
    assert len(actual) == 35 and [row["lang_pred"] for row in actual] == [
        row["expected"] for row in actual
    ]
    assert all(
        row["score"] == 0 if row["expected"] == "und" else 0.5 < row["score"] <= 1
        for row in actual
    )


@pytest.mark.parametrize(
    "training, expected", [([], ("und", 0.0)), ([(1, "a", "en")], ("en", 1.0))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(
    spark, training, expected
):
    identifier = LanguageTrainer().fit(documents(spark, training, "lang string"))
    assert (
        tuple(
            identifier.identify(documents(spark, [(2, "b")]))
            .select("lang_pred", "score")
            .first()
        )
        == expected
    )
    assert rows_of(identifier.identify(documents(spark, []))) == []


def test_language_accuracy_on_held_out_documents(spark, data_root):
    docs = collect_by_key(
        read_table(spark, data_root / "sf0.01", "documents"), "doc_id"
    )
    predictions = collect_by_key(
        identified_languages(spark, data_root / "sf0.01"), "doc_id"
    )
    assert predictions.keys() == docs.keys()
    is_correct = [
        row["lang_pred"] == docs[doc_id]["lang"]
        for doc_id, row in predictions.items()
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.97


def test_quality_model_predicts_grades_of_unseen_documents(spark, folder):
    rng = random.Random(14)

    # Synthetic low-grade texts are full of exclamation marks; middle-grade texts end in words with a shared stem.
    def generate_graded_text(grade: int) -> str:
        text = generate_text(rng, rng.randint(20, 80))
        return {
            1: text.replace(" ", "!!! "),
            3: f"{text} grumbl{generate_text(rng, 1)}",
            5: text,
        }[grade]

    rows = [
        (doc_id, generate_graded_text(grade), grade)
        for doc_id, grade in enumerate([1, 3, 5] * 80)
    ]
    ratings = [(doc_id, grade) for doc_id, _, grade in rows[:180]] + [
        (0, 1),
        (None, 5),
        (200, None),
        (9999, 2),
    ]
    QualityTrainer(max_documents=150).fit(
        documents(spark, rows, "truth int"), make_ratings_df(spark, ratings)
    ).save(folder)
    model = QualityModel.load(folder)
    assert model.grades == (1, 3, 5) and model.thresholds[0] < model.thresholds[1]

    unseen_df = documents(
        spark,
        [*rows[180:], rows[-1], (None, f"{generate_text(rng, 30_000)} grumble", 3)],
        "truth int",
    )
    for row in rows_of(model.grade(unseen_df, min_grade=4)):
        low_tail_prob, mid_tail_prob, top_tail_prob = row["tail_probabilities"]
        assert (
            1 == low_tail_prob >= mid_tail_prob >= top_tail_prob == row["probability"]
        )
        assert row["expected_grade"] == pytest.approx(
            1 + 2 * mid_tail_prob + 2 * top_tail_prob
        )
        assert abs(row["expected_grade"] - row["truth"]) < 1 and row["keep"] == (
            row["truth"] == 5
        )
    assert rows_of(model.select(unseen_df, min_grade=4)) == rows_of(
        unseen_df.filter("truth = 5")
    )
    assert (
        rows_of(
            model.select(
                documents(spark, [(1, None), (2, ""), (3, " \n")]), min_grade=0
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "rated, grade, keep",
    [([], None, True), ([(1, 0)], 0.0, False), ([(1, 2)], 2.0, True)],
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, rated, grade, keep):
    docs_df = documents(spark, [(1, "some text")])
    model = QualityTrainer().fit(docs_df, make_ratings_df(spark, rated))
    assert tuple(
        model.grade(docs_df, min_grade=1).select("expected_grade", "keep").first()
    ) == (grade, keep)
    assert rows_of(model.grade(documents(spark, []), min_grade=1)) == []


def test_drops_low_quality_and_toxic_held_out_documents_and_keeps_clean_ones(
    spark, data_root
):
    data_dir = data_root / "sf0.1"
    docs_df = read_table(spark, data_dir, "documents")
    model = quality_model(spark, docs_df.filter("doc_id % 4 > 0"), data_dir)
    held_out_df = model.grade(
        docs_df.filter("doc_id % 4 = 0").join(
            read_table(spark, data_dir, "labels"), "doc_id"
        ),
        CLEAN,
    )
    rows = rows_of(held_out_df.select("quality", "toxic", "keep"))
    assert (
        np.mean([row["keep"] for row in rows if row["quality"] and not row["toxic"]])
        > 0.98
    )
    assert np.mean([row["keep"] for row in rows if not row["quality"]]) < 0.02
    assert np.mean([row["keep"] for row in rows if row["toxic"]]) < 0.1


@pytest.mark.parametrize("rare, percent", [("es", 40), ("fr", 25), ("de", 25)])
def test_drops_toxic_documents_in_underrepresented_language(
    spark, data_root, rare, percent
):
    data_dir = data_root / "sf0.1"
    docs_df = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    is_training = f"doc_id % 4 > 0 AND (lang != '{rare}' OR pmod(xxhash64(doc_id), 100) < {percent})"
    lang_counts = dict(docs_df.filter(is_training).groupBy("lang").count().collect())
    assert 0.03 < lang_counts[rare] / sum(lang_counts.values()) < 0.05

    model = quality_model(spark, docs_df.filter(is_training), data_dir)
    rows = rows_of(
        model.grade(docs_df.filter(f"NOT ({is_training})"), CLEAN).select(
            "lang", "quality", "toxic", "keep"
        )
    )
    toxic_rows = [row for row in rows if row["toxic"]]
    recall = {
        lang: np.mean([not row["keep"] for row in toxic_rows if row["lang"] == lang])
        for lang in lang_counts
    }
    assert min(recall.values()) > 0.9, recall
    assert (
        np.mean([row["keep"] for row in rows if row["quality"] and not row["toxic"]])
        > 0.98
    )
