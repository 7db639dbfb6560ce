import numpy as np
import pytest

from reelmart.llm import queries
from reelmart.llm.ftrl import Ftrl, fit_temperature, log_softmax
from reelmart.llm.language_id import (
    count_ngrams,
    fit_language_model,
    load_language_model,
    predict_languages,
    save_language_model,
)
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_rows

LABELLED_SCHEMA = "text string, lang string"


def test_held_out_predictions_are_accurate_and_calibrated(spark, small_dir):
    labels_df = queries.read_table(spark, small_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.languages(spark, small_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    accuracy = np.mean([row.lang == row.lang_pred for row in rows])
    assert 0.2 < len(rows) / labels_df.count() < 0.3 and accuracy >= 0.98
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.03)


def test_predicts_every_edge_case_row_from_full_text(spark):
    training = [(f"the other thing {'so ' * n}", "en") for n in range(12)]
    training += [(f"это другая вещь {'да ' * n}", "ru") for n in range(12)]
    training += [(None, "xx"), ("123", "yy"), ("unlabelled", None), training[0]]
    model = fit_language_model(
        with_conflicting_columns(spark.createDataFrame(training, LABELLED_SCHEMA))
    )
    assert model.languages == ("en", "ru")
    long_text = "the " * 3000 + "это другая вещь " * 60_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?"),
        (4, "THE THING"),
        (4, "THE THING"),
        (5, long_text),
    ]
    results = collect_rows(
        predict_languages(documents(spark, [*rows, (None, "вещь")], True), model)
    )
    assert [lang for _, lang, _ in results] == [
        "und",
        "und",
        "und",
        "en",
        "en",
        "ru",
        "ru",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in results
    )


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_language_model(
        spark.createDataFrame([("words", None)], LABELLED_SCHEMA)
    )
    assert collect_rows(predict_languages(documents(spark, ["words"]), model)) == [
        (0, "und", 0.0)
    ]


@pytest.mark.parametrize("texts_per_language", [0, 12])
def test_save_and_load_preserves_predictions(spark, tmp_path, texts_per_language):
    phrases = {"en": "the other thing ", "de": "die andere sache "}
    repeat_counts = range(1, texts_per_language + 1)
    training = [
        (phrase * n, lang) for lang, phrase in phrases.items() for n in repeat_counts
    ]
    fitted = fit_language_model(
        spark.createDataFrame(training, LABELLED_SCHEMA).coalesce(1)
    )
    save_language_model(spark, fitted, path := str(tmp_path / "model"))
    df = documents(spark, ["the sache", "andere", None])
    loaded = load_language_model(spark, path)
    assert collect_rows(predict_languages(df, loaded)) == collect_rows(
        predict_languages(df, fitted)
    )


def test_ngram_counts_are_independent_of_batch():
    single = count_ngrams(["ab ab c"])
    batch = count_ngrams(["xy", "", "AB, ab c", "z"])
    doc_slice = slice(*batch.bounds[2:4])
    assert dict(zip(*single[:2])) == dict(
        zip(batch.features[doc_slice], batch.values[doc_slice])
    )
    assert sorted(single.values) == [1] * 3 + [2] * 6


def test_l1_penalty_zeroes_uninformative_feature_weights():
    examples = [(np.array([n % 2, 2]), np.array([1, 0.05]), n % 2) for n in range(200)]
    for l1, expect_zero in [(0.0, False), (0.5, True)]:
        trainer, state = Ftrl(l1=l1), np.zeros((2, 3, 2))
        trainer.learn(state, examples)
        weights = trainer.weights(*state)
        assert (
            weights[0, 0] > 1 > -1 > weights[0, 1]
            and (not weights[2].any()) == expect_zero
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3)) * 2
    labels = np.array([rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits))])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
