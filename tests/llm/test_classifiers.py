"""Test the accuracy of the quality and language classifiers on held-out synthetic documents."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from offblock.errors import MissingOutputError
from offblock.llm.language import LanguageModel, train_language_model
from offblock.llm.quality import NgramFeatures, QualityModel, QualityTrainer
from tests.llm.corpora import (
    make_edge_case_texts,
    make_text_batch,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)

# Synthetic languages with real language codes. Languages in the same family share most of their syllables.
LANGUAGES = {
    "da": "en er de sk og hv æt øj".split(),
    "nb": "en er de sk og hv kj øy".split(),
    "sv": "en er de sk oc va ät öj".split(),
    "es": "la os ci ra do ta ón ll".split(),
    "pt-BR": "la os ci ra do ta ão nh".split(),
    "el": "το να κα μη σε".split(),
}


def is_good(doc_id: int) -> bool:
    return doc_id % 4 != 0


def make_quality_text(doc_id: int) -> str:
    """Generate a document whose only quality signal is the word order of a marker bigram."""
    marker = "right order" if is_good(doc_id) else "order right"
    return " ".join(
        f"{generate_text(100 * doc_id + line, 6)} {marker} {generate_text(-doc_id - line, 2)}."
        for line in range(10)
    )


@pytest.fixture(scope="module")
def graded(spark):
    docs = make_documents_df(
        spark, {doc_id: make_quality_text(doc_id) for doc_id in range(600)}
    )
    label_rows = [(doc_id, int(is_good(doc_id))) for doc_id in range(400)]
    label_rows += [(1, 1), (401, None), (402, 7), (None, 0), (-1, 0)]
    return docs, spark.createDataFrame(label_rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def quality_model(graded):
    return QualityTrainer().fit(*graded)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (code, generate_text(seed, 40, syllables))
        for code, syllables in LANGUAGES.items()
        for seed in range(60)
    ]
    rows += [(None, "no language"), ("xx", None), ("xx", "12 34"), *rows[:5]]
    return train_language_model(
        spark.createDataFrame(rows, "lang string, text string"), max_examples=50
    )


def test_quality_model_learns_word_order_from_bigrams(graded, quality_model):
    docs, _ = graded
    filtered_docs = quality_model.keep(docs.filter(col("doc_id") >= 400))
    assert filtered_docs.columns == docs.columns
    assert sorted(collect_by_doc_id(filtered_docs)) == list(
        filter(is_good, range(400, 600))
    )


def test_l1_penalty_produces_sparse_weights(quality_model):
    assert (
        0 < np.count_nonzero(quality_model.weights) < 0.05 * len(quality_model.weights)
    )


def test_quality_model_is_invariant_to_partitioning_and_duplicates(
    graded, quality_model
):
    docs, labels = graded
    retrained_model = QualityTrainer().fit(
        docs.union(docs.limit(50)).repartition(3), labels.repartition(2)
    )
    assert np.array_equal(retrained_model.weights, quality_model.weights)


def test_quality_score_depends_only_on_full_text(spark, quality_model):
    texts = make_edge_case_texts()
    scores = collect_by_doc_id(
        quality_model.score(make_documents_df(spark, texts | {None: "no id"}))
    )
    for doc_id, text in texts.items():
        assert (
            0
            <= scores[doc_id]["score"]
            == quality_model.probabilities(make_text_batch(text))[0]
            <= 1
        )
    good_text = make_quality_text(1) * 100
    poor_text = make_quality_text(4) * 4_000
    assert np.array_equal(
        quality_model.probabilities(make_text_batch(good_text, good_text + poor_text))
        >= 0.5,
        [True, False],
    )


def test_ngrams_do_not_cross_document_boundaries():
    _, values, row_offsets = NgramFeatures().of(make_text_batch("A b", None, "b"))
    assert row_offsets.tolist() == [0, 6, 6, 8]
    assert values**2 == pytest.approx([1 / 6] * 6 + [1 / 2] * 2)


def test_quality_model_detects_repetition_of_unseen_words(spark):
    texts = {
        n: generate_text(n, 60) if n % 3 else f"word{chr(0x400 + n)} " * 60
        for n in range(150)
    }
    labels = spark.createDataFrame(
        [(n, int(n % 3 > 0)) for n in range(100)], "doc_id long, quality int"
    )
    docs = make_documents_df(spark, texts)
    assert sorted(collect_by_doc_id(QualityTrainer().fit(docs, labels).keep(docs))) == [
        n for n in texts if n % 3
    ]


def test_fits_classifiers_between_and_within_language_families(language_model):
    assert language_model.families == [("da", "nb", "sv"), ("el",), ("es", "pt-BR")]
    assert len(language_model.machines) == 3 + 3 + 1


def test_distinguishes_closely_related_languages(spark, language_model):
    expected = dict(enumerate(list(LANGUAGES) * 30))
    docs = make_documents_df(
        spark,
        {
            doc_id: generate_text(1_000 + doc_id, 15, LANGUAGES[code])
            for doc_id, code in expected.items()
        },
    )
    predicted = collect_by_doc_id(language_model.predict(docs))
    assert (
        np.mean(
            [
                predicted[doc_id]["lang_pred"] == code
                for doc_id, code in expected.items()
            ]
        )
        > 0.98
    )


def test_language_is_undetermined_only_for_texts_without_letters(spark, language_model):
    mostly_greek_text = f"{generate_text(0, 2_000, LANGUAGES['es'])} {generate_text(0, 60_000, LANGUAGES['el'])}"
    texts = make_edge_case_texts() | {
        500: "12 + 3 € 🙂",
        501: mostly_greek_text,
        None: "no id",
    }
    predicted = collect_by_doc_id(
        language_model.predict(make_documents_df(spark, texts))
    )
    for doc_id, text in texts.items():
        assert predicted[doc_id]["lang_pred"] in (
            LANGUAGES if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= predicted[doc_id]["score"] <= 1
    assert predicted[501]["lang_pred"] == "el"


def test_handles_empty_or_single_class_training_data(spark):
    docs = make_documents_df(spark, {1: "some words"})
    empty_labels = spark.createDataFrame([], "doc_id long, quality int")
    assert QualityTrainer().fit(docs, empty_labels).score(docs).first().score == 0.5
    for lang, expected in (("fi", ("fi", 1.0)), (None, ("und", 0.0))):
        assert (
            train_language_model(docs.withColumn("lang", lit(lang)))
            .predict(docs)
            .first()[1:]
            == expected
        )


def test_saved_quality_model_round_trips_and_is_not_overwritten(
    spark, quality_model, tmp_path
):
    model_dir = str(tmp_path / "model")
    texts = make_text_batch(*make_edge_case_texts().values())
    quality_model.save(spark, model_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        LanguageModel([], {}).save(spark, model_dir)
    with pytest.raises(MissingOutputError, match="no language model"):
        LanguageModel.load(spark, model_dir)
    assert np.array_equal(
        QualityModel.load(spark, model_dir).probabilities(texts),
        quality_model.probabilities(texts),
    )


def test_saved_language_model_round_trips(spark, language_model, tmp_path):
    texts = make_text_batch(
        None, *(generate_text(7, 10, syllables) for syllables in LANGUAGES.values())
    )
    for name, model in (("learned", language_model), ("blank", LanguageModel([], {}))):
        model.save(spark, str(tmp_path / name))
        np.testing.assert_equal(
            LanguageModel.load(spark, str(tmp_path / name)).classify(texts),
            model.classify(texts),
        )
