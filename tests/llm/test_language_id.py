"""Test language ID held-out accuracy, calibration and sparsity on synthetic languages."""

import random

import numpy as np
import pytest

from innledger.llm.language_id import FtrlParams, predict_language, train_language_model
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import create_df, collect_tuples

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "su"),
    "bb": ("ka", "lo", "sch", "ü", "ein"),
    "cc": ("да", "нет", "мир", "ло"),
}


def make_labelled_docs(spark, count, seed, wrong=0.0):
    rng = random.Random(seed)
    rows = []
    for language in rng.choices(list(SYLLABLES), k=count):
        label = rng.choice(list(SYLLABLES)) if rng.random() < wrong else language
        rows.append(
            (generate_text(rng, rng.randint(4, 40), SYLLABLES[language]), label)
        )
    edge_cases = [(None, "aa"), ("", "bb"), ("123", "digits"), ("kalo", None)]
    return create_df(
        spark, rows + edge_cases + rows[:1] * 5, "text string, lang string"
    )


def compute_accuracy_and_confidence(docs, model):
    predictions = predict_language(docs, model).filter(
        "lang_pred <> 'und' AND lang IS NOT NULL"
    )
    return predictions.selectExpr("avg(int(lang = lang_pred))", "avg(score)").first()


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(make_labelled_docs(spark, 900, 0))
    return train_language_model(docs, rows_per_language=200)


def test_held_out_accuracy(spark, model):
    accuracy, confidence = compute_accuracy_and_confidence(
        make_labelled_docs(spark, 600, 1), model
    )
    assert (
        model.languages == list(SYLLABLES) and accuracy >= 0.99 and confidence >= 0.95
    )


def test_scores_are_calibrated_under_label_noise(spark):
    noisy_model = train_language_model(make_labelled_docs(spark, 3000, 2, wrong=0.3))
    accuracy, confidence = compute_accuracy_and_confidence(
        make_labelled_docs(spark, 3000, 3, wrong=0.3), noisy_model
    )
    assert accuracy > 0.77 and abs(accuracy - confidence) < 0.04


def test_weights_minimise_elastic_net_objective():
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=0.3, l2=0.7)
    grid = np.linspace(-2, 2, 40_001)
    for z, n in [(-3, 4), (-0.3, 1), (0.1, 0), (0.5, 0.25), (2, 9)]:
        curvature = (ftrl.beta + n**0.5) / ftrl.alpha + ftrl.l2
        optimal_weight = grid[
            np.argmin(z * grid + ftrl.l1 * abs(grid) + curvature * grid**2 / 2)
        ]
        assert ftrl.weights(np.array(z), np.array(n)) == pytest.approx(
            optimal_weight, abs=1e-4
        )


def test_stronger_l1_penalty_increases_sparsity(spark, model):
    docs = make_labelled_docs(spark, 900, 0)
    low_l1_model, high_l1_model = (
        train_language_model(docs, rows_per_language=200, ftrl=FtrlParams(l1=l1))
        for l1 in (0.3, 1.5)
    )
    assert len(high_l1_model.weights) < len(low_l1_model.weights) < len(model.weights)
    assert len(high_l1_model.weights) < len(model.weights) / 2
    assert (
        compute_accuracy_and_confidence(
            make_labelled_docs(spark, 600, 1), low_l1_model
        )[0]
        >= 0.97
    )


def test_model_is_independent_of_partitioning(spark, model, many_partitions):
    retrained = train_language_model(
        make_labelled_docs(spark, 900, 0).repartition(5), rows_per_language=200
    )
    assert np.allclose(retrained.weights, model.weights, atol=1e-4)


def test_learns_languages_with_all_duplicate_or_mostly_numeric_rows(spark):
    rng = random.Random(4)
    rows = [(generate_text(rng, 30, SYLLABLES["aa"]), "aa") for _ in range(3)]
    rows += [(generate_text(rng, 30, SYLLABLES["cc"]), "cc")] * 5000
    rows += [
        (generate_text(rng, 30, SYLLABLES["bb"]), "bb"),
        *((str(i), "bb") for i in range(5000)),
    ]
    docs = create_df(spark, rows, "text string, lang string")
    model = train_language_model(docs, rows_per_language=10)
    assert model.languages == list(SYLLABLES)
    assert compute_accuracy_and_confidence(docs, model)[0] == 1


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        " 12 ²!",
        "😀",
        "да мир " * 400_000,
        "KAMI 0123-456-789 NESU!?",
        "漢",
    ]
    predictions = predict_language(
        with_conflicting_columns(documents(spark, texts)), model
    )
    rows = [
        row[1:]
        for row in sorted(
            collect_tuples(predictions.select("doc_id", "lang_pred", "score"))
        )
    ]
    assert rows[:4] == [("und", 0.0)] * 4
    assert [language for language, _ in rows[4:6]] == ["cc", "aa"]
    assert rows[5][1] > 0.8
    assert rows[6][0] in SYLLABLES and rows[6][1] < 0.5


def test_handles_empty_and_single_language_training_data(spark):
    schema = "text string, lang string"
    docs = documents(spark, ["kalo"])
    for rows, expected in (([], ("und", 0.0)), ([("mine", "aa")], ("aa", 1.0))):
        model = train_language_model(create_df(spark, rows, schema))
        assert collect_tuples(predict_language(docs, model)) == [(0, "kalo", *expected)]
        assert predict_language(documents(spark, []), model).isEmpty()
