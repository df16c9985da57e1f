import numpy as np
import pytest

from fleetrisk.errors import InputError
from fleetrisk.llm import language
from fleetrisk.llm.language import fit_language_model, identify_languages
from fleetrisk.sources.literals import create_local_dataframe
from tests.llm.made_up import collect_ordered_column, create_texts_df


def create_labelled_df(spark, rows):
    return create_local_dataframe(
        spark, [(row["text"], row["lang"]) for row in rows], "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(spark, sample_documents):
    return fit_language_model(create_labelled_df(spark, sample_documents[:600]))


def test_identifies_language_of_held_out_documents(spark, model, sample_documents):
    predictions = identify_languages(
        create_labelled_df(spark, sample_documents[600:]), model
    ).toPandas()
    assert (predictions.lang_pred == predictions.lang).mean() >= 0.98
    assert predictions.score.between(0, 1).all() and predictions.rejected.mean() < 0.05


def test_snippet_scores_are_calibrated_and_low_confidence_predictions_rejected(
    model, sample_documents
):
    slices = [slice(20, 21), slice(25, 26), slice(30, 32), slice(40, 45)]
    snippets = [
        (" ".join(row["text"].split()[span]), row["lang"])
        for row in sample_documents[600:]
        for span in slices
    ]
    predictions = [
        (*model.predict(text), label) for text, label in snippets if text.strip("| ")
    ]
    correct = np.array([predicted == label for predicted, _, label in predictions])
    scores = np.array([prediction[1] for prediction in predictions])
    accepted = scores >= model.threshold
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.05)
    assert (
        accepted.mean() > 0.5
        and correct[accepted].mean() >= 0.97 > correct[~accepted].mean()
    )


def test_texts_without_letters_are_undetermined_and_unseen_scripts_rejected(
    spark, model
):
    predictions = identify_languages(
        create_texts_df(
            spark, [None, "", "12 + 3 😀 ²", "疲劳驾驶很危险", "водитель устал"]
        ),
        model,
    )
    labels = collect_ordered_column(predictions, "lang_pred")
    assert labels[:3] == ["und"] * 3 and set(labels[3:]) <= set(model.labels)
    assert collect_ordered_column(predictions, "score")[:3] == [0, 0, 0] and all(
        collect_ordered_column(predictions, "rejected")
    )


def test_prediction_uses_full_text_of_long_documents(model, sample_documents):
    english, german = (
        " ".join(row["text"] for row in sample_documents if row["lang"] == lang)
        for lang in ("en", "de")
    )
    assert (
        model.predict(english[:50_000])[0] == "en"
        and model.predict(english[:50_000] + german * 3)[0] == "de"
    )


def test_model_is_invariant_to_row_order_duplicates_and_invalid_rows(
    spark, model, sample_documents
):
    invalid_rows = [
        {"text": None, "lang": "xx"},
        {"text": "123", "lang": "xx"},
        {"text": "words", "lang": None},
    ]
    rows = [*invalid_rows, *sample_documents[:600][::-1], *[sample_documents[0]] * 300]
    retrained = fit_language_model(create_labelled_df(spark, rows).repartition(5))
    assert (
        retrained.labels == model.labels == ("de", "en", "es", "fr")
        and retrained.threshold == model.threshold
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_sample_size_respects_max_documents(spark, sample_documents, monkeypatch):
    sizes = []
    monkeypatch.setattr(
        language, "train", lambda examples, *_: sizes.append(len(examples))
    )
    monkeypatch.setattr(
        language, "calibrate", lambda _, examples, *__: sizes.append(len(examples))
    )
    fit_language_model(create_labelled_df(spark, sample_documents), max_documents=43)
    assert sizes == [32, 8]
    with pytest.raises(InputError, match="too many"):
        fit_language_model(create_labelled_df(spark, sample_documents), max_documents=3)


def test_max_characters_drops_longest_texts_without_truncating(spark, monkeypatch):
    training_texts = []
    monkeypatch.setattr(
        language, "train", lambda texts, *_: training_texts.extend(texts)
    )
    monkeypatch.setattr(language, "calibrate", lambda *_: None)
    lengths = {"a": (30, 70, 71), "b": (500, 900)}
    rows = [
        {"text": letter * length, "lang": letter}
        for letter in lengths
        for length in lengths[letter]
    ]
    fit_language_model(create_labelled_df(spark, rows), max_characters=200)
    assert sorted(training_texts) == ["a" * 30, "a" * 70, "b" * 500]


def test_training_uses_full_text_of_labelled_documents(spark):
    filler = "same words " * 500
    distinctive_words = {"xx": "quiz jinx " * 100, "yy": "flap buck " * 100}
    rows = [
        {"text": filler + words + filler * 11, "lang": label}
        for label, words in distinctive_words.items()
    ]
    model = fit_language_model(create_labelled_df(spark, rows))
    assert [model.predict(words)[0] for words in distinctive_words.values()] == list(
        distinctive_words
    )


@pytest.mark.parametrize(
    ("rows", "label"), [([], "und"), ([{"text": "a", "lang": "xx"}], "xx")]
)
def test_handles_empty_and_single_language_training_data(spark, rows, label):
    predictions = identify_languages(
        create_texts_df(spark, ["words"]),
        fit_language_model(create_labelled_df(spark, rows)),
    )
    assert collect_ordered_column(predictions, "lang_pred") == [label]
