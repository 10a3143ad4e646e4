"""Tests for quality scoring and language identification: held-out accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr, lit

from rainshed.llm.calibration import (
    fit_temperature,
    find_threshold_at_precision,
    sigmoid,
)
from rainshed.llm.corpus import CORPUS_TABLES, read_corpus
from rainshed.llm.language import fit_language_model, identify_language
from rainshed.llm.quality import drop_low_quality, fit_quality_model, quality_score
from rainshed.llm.queries import document_languages, quality_scores
from tests.llm.support import documents, prose
from tests.support import collect_rows, sample_dir, table

# Synthetic test sentences.
SENTENCES = {
    "en": "the weather is warm and the children are playing with their friends",
    "nl": "het weer is warm en de kinderen spelen met hun vrienden in de tuin",
    "de": "das Wetter ist schön und die Kinder spielen mit ihren Freunden",
    "es": "hace buen tiempo y los niños juegan con sus amigos en el jardín",
    "xx": "καλός καιρός και τα παιδιά παίζουν με τους φίλους τους",
}


def fraction_matching(df, condition: str) -> float:
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


def test_quality_model_is_accurate_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.01")
    scores = quality_scores(spark, data_dir).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    assert fraction_matching(scores.filter("held_out"), "predicted = quality") >= 0.96
    assert (
        fraction_matching(
            scores, "predicted = int(score >= 0.7) AND score BETWEEN 0 AND 1"
        )
        == 1
    )


def test_quality_score_depends_only_on_full_text(spark):
    def make_junk_text(seed, num_words):
        return prose(seed, num_words).upper().replace(" ", "!! ")

    rows = [(n, (prose if n % 2 else make_junk_text)(n, 20 + 9 * n)) for n in range(40)]
    rows += [(40, None), (41, ""), (42, " \n"), (None, rows[1][1]), rows[1]]
    rows += [(43, prose(43, 500) + " " + make_junk_text(43, 150_000))]
    label_rows = [
        *((n, n % 2) for n in range(30)),
        (1, 1),
        (None, 0),
        (31, None),
        (999, 0),
    ]
    docs = documents(spark, rows)
    labels = table(spark, CORPUS_TABLES["labels"], label_rows)
    model = fit_quality_model(docs, labels, max_examples=24)

    scored_rows = collect_rows(
        docs.select("doc_id", quality_score(spark, model, "text"))
    )
    scores = dict(scored_rows)
    assert [scores[n] >= 0.7 for n in range(40)] == [n % 2 == 1 for n in range(40)]
    assert [scores[n] for n in (41, 42, None)] == pytest.approx(
        [scores[n] for n in (40, 40, 1)]
    )
    assert scores[43] < 0.5
    filtered_df = drop_low_quality(docs, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs.columns,
        sum(score >= 0.7 for _, score in scored_rows),
    )


def test_keeps_all_documents_without_labels(spark):
    docs = documents(spark, [(1, "word"), (2, None)])
    model = fit_quality_model(docs, table(spark, CORPUS_TABLES["labels"], []))
    assert drop_low_quality(docs, model).count() == 2


def test_calibration_corrects_overconfidence_and_thresholds_meet_target_precision():
    random = np.random.default_rng(0)
    logits = random.normal(0, 2, 20_000)
    labels = random.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)

    scores = np.array([0.9, 0.8, 0.6, 0.6, 0.2])
    true_labels = np.array([1, 1, 1, 0, 0])
    assert [
        find_threshold_at_precision(scores, true_labels, p) for p in (1, 0.5)
    ] == pytest.approx([0.7, 0.4])
    assert find_threshold_at_precision(scores, 1 - true_labels, 0.9) == 1


def test_language_model_is_accurate_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.01")
    predictions = document_languages(spark, data_dir).join(
        read_corpus(spark, data_dir), "doc_id"
    )
    assert (
        fraction_matching(
            predictions.filter("held_out"), "lang_pred = lang AND score BETWEEN 0 AND 1"
        )
        >= 0.98
    )


def test_distinguishes_related_languages_and_marks_text_without_letters_undetermined(
    spark,
):
    examples = [(None, text, lang) for lang, text in SENTENCES.items()] * 2
    invalid_examples = [(1, "12", "zz"), (2, None, "zz"), (3, "a")]
    model = fit_language_model(documents(spark, examples + invalid_examples))
    assert {
        family: classifier.names for family, classifier in model.languages.items()
    } == {"germanic": ["de", "en", "nl"], "romance": ["es"], "xx": ["xx"]}

    expected = {text[:35].upper(): lang for lang, text in SENTENCES.items()}
    expected |= {None: "und", "": "und", "12 €!": "und"}
    expected[SENTENCES["en"] * 50 + SENTENCES["es"] * 20_000] = "es"
    docs = documents(spark, enumerate(expected))
    predictions = docs.select("text", identify_language(spark, model, "text")["lang"])
    assert dict(collect_rows(predictions)) == expected


@pytest.mark.parametrize(("rows", "wanted"), [([], "und"), ([(1, "word", "en")], "en")])
def test_prediction_is_constant_with_fewer_than_two_languages(spark, rows, wanted):
    prediction = identify_language(
        spark, fit_language_model(documents(spark, rows)), lit("texte")
    )
    assert spark.range(1).select(prediction["lang"]).first()[0] == wanted
