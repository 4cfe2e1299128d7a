"""Tests for the language, toxicity and quality classifiers. All text, including the toxic examples, is synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from adtally.llm import boosting, convnet, language, quality, toxicity
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose, table
from tests.support import collect_sorted_tuples

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "zür öch pfä ung", "cc": "да не ру ско"}


def evaluate_on_texts(spark, predict_fn, texts):
    return [
        value
        for _, value in collect_sorted_tuples(
            make_documents(spark, texts).select("doc_id", predict_fn())
        )
    ]


def fit_model(spark, model_cls, texts, labels):
    return model_cls.fit(
        make_documents(spark, texts),
        table(spark, "doc_id long, label int", enumerate(labels)),
    )


def test_identifies_language_by_words_with_ngram_backoff(spark):
    rows = [
        (prose(seed, 40, syllables), lang)
        for seed in range(10)
        for lang, syllables in SYLLABLES.items()
    ]
    rows += [("ungung", "aa"), (None, "aa"), ("qqq", None)]
    docs = table(
        spark,
        "doc_id long, text string, lang string",
        [(i, *row) for i, row in enumerate(rows)],
    )
    model = language.LanguageModel.fit(
        docs.filter("text IS NULL OR lang != 'bb' OR NOT contains(text, 'ungung ')")
    )
    cases = {prose(99, 30, syllables): lang for lang, syllables in SYLLABLES.items()}
    cases |= {
        "KALOMINESUKALO": "aa",
        "zürzürzürzüröch": "bb",
        "ör": "bb",
        "qqqд": "cc",
        "ungung": "aa",
    }
    predictions = evaluate_on_texts(
        spark, model.identify, [*cases, "ψψψ", *EDGE_CASE_TEXTS]
    )
    assert [prediction["lang"] for prediction in predictions[: len(cases)]] == list(
        cases.values()
    )
    assert (
        predictions[len(cases) : len(cases) + 5]
        == [{"lang": "aa", "score": 0.0}] + [{"lang": "und", "score": 0.0}] * 4
    )
    assert all(0 <= prediction["score"] <= 1 for prediction in predictions)

    mixed_docs = make_documents(
        spark, ["ka lo mi", "ka lo mi", "ψψψ", "123", None], [None, None, 1, 2, 3]
    )
    filtered_docs = language.filter_identified_languages(mixed_docs, model)
    assert (filtered_docs.columns, collect_sorted_tuples(filtered_docs, "text")) == (
        mixed_docs.columns,
        [("ka lo mi",)] * 2,
    )


def test_toxicity_model_detects_learned_and_obfuscated_terms(spark):
    insults = ["", "idiot", "", "grxxnark", "", ""]
    texts = [
        f"{prose(seed, 30 + seed % 47)} {'you' * (seed % 5 == 0)} {insults[seed % 6]}"
        for seed in range(240)
    ]
    model = fit_model(
        spark,
        toxicity.ToxicityModel,
        [*texts, None],
        [int(bool(insults[i % 6])) for i in range(241)],
    )
    test_texts = [
        f"{prose(999, 60)} {word}" for word in ("GRXXNARK!", "you id1ot", "you")
    ]
    learned, obfuscated, clean, *edge_case_scores = evaluate_on_texts(
        spark, model.score, [*test_texts, *EDGE_CASE_TEXTS]
    )
    assert min(learned, obfuscated) > 0.7 and all(
        0 <= score < 0.3 for score in [clean, *edge_case_scores]
    )


def test_lexicon_upweights_repeated_terms_and_excludes_single_document_terms(spark):
    insults = ["grxxnark grxxn4rk " * 3 + "zyxx"] * 2 + ["wyvv " * 50] + ["idiot"] * 7
    toxic_texts = [f"{prose(seed)} {insult}" for seed, insult in enumerate(insults)]
    model = fit_model(
        spark,
        toxicity.ToxicityModel,
        [*toxic_texts, *map(prose, range(10, 100))],
        [1] * 10 + [0] * 90,
    )
    weights = dict(
        zip(model.lexicon.terms.to_pylist(), model.lexicon.weights[0], strict=True)
    )
    assert weights["grxxnark"] == weights["grxxn-"] > weights["zyxx"] + 0.5
    assert not {"wyvv", "wyvv-", "grxxn", "rk"} & weights.keys()


def test_toxicity_features_are_nonzero_only_for_matching_texts():
    empty_lexicon = toxicity.Lexicon(pa.array([], pa.string()), np.zeros((1, 0)))
    texts = [
        "plain",
        "ÀBCD",
        "what?!",
        "f*ck d.u.m.b",
        "you fool",
        "you a b c d e f fool",
        "you",
    ]
    features = toxicity.features(pa.array(texts), empty_lexicon)[:, 0]
    capitals, exclamations, obfuscation, density, proximity = (
        features[:, i].nonzero()[0].tolist() for i in (0, 1, 3, -2, -1)
    )
    assert (capitals, exclamations, obfuscation, density, proximity) == (
        [1],
        [2],
        [3],
        [4, 5],
        [4],
    )


def test_trees_learn_an_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    probabilities = np.where((features[:, 0] > 0.5) & (features[:, 1] > 0.3), 0.8, 0.1)
    labels = rng.random(6000) < probabilities
    model = boosting.CalibratedTrees.fit(
        features[:5000], labels[:5000], np.ones(5000), np.arange(5000) % 3
    )
    assert np.abs(model.predict(features[5000:]) - probabilities[5000:]).mean() < 0.05


def test_trees_do_not_split_on_a_single_outlier():
    features = np.zeros((100, 1))
    labels = np.arange(100) % 5 == 0
    features[0] = 1
    assert (
        len(
            np.unique(
                boosting.predict_margin(
                    boosting.fit_boosted_trees(features, labels), features
                )
            )
        )
        == 1
    )


def test_isotonic_regression_pools_violators():
    scores, labels = boosting.fit_isotonic(
        np.array([1.0, 2, 3, 4, 4]),
        np.array([0, 1, 0, 1, 1]),
        np.array([1.0, 1, 3, 1, 1]),
    )
    assert (scores.tolist(), labels.tolist()) == ([1, 2.75, 4], [0, 0.25, 1])


def test_quality_score_uses_the_full_text(spark):
    def make_low_quality_text(seed, words=60):
        return (
            prose(seed, words).replace(" ", "### ")
            if seed % 2
            else f"{prose(seed, 1)} " * words
        )

    model = fit_model(
        spark,
        quality.QualityModel,
        [*map(prose, range(100)), *map(make_low_quality_text, range(40))],
        [1] * 100 + [0] * 40,
    )
    test_texts = [
        prose(999),
        make_low_quality_text(998),
        make_low_quality_text(999),
        f"{prose(999, 300)} {make_low_quality_text(999, 9000)}",
    ]
    clean, repetitive, noisy, clean_prefix, *edge_case_scores = evaluate_on_texts(
        spark, model.score, [*test_texts, *EDGE_CASE_TEXTS]
    )
    assert clean > 0.9 and max(repetitive, noisy, clean_prefix) < 0.3
    assert (
        all(0 <= score <= 1 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
    )


def test_chunks_overlap_and_cover_every_byte():
    texts = ["", "short", prose(1, 100)[:128], prose(2, 100)[:129], prose(3, 300)]
    chunks, counts = quality.chunk_texts(pa.array(texts))
    assert counts.tolist()[:4] == [1, 1, 1, 2]
    for text, text_chunks in zip(
        texts, np.split(chunks, np.cumsum(counts)[:-1]), strict=True
    ):
        parts = [chunk.tobytes().rstrip(b"\0").decode() for chunk in text_chunks]
        assert all(part in text for part in parts)
        assert all(
            any(text[i : i + 8] in part for part in parts) for i in range(len(text))
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = convnet.Network(
        *(
            rng.normal(0, 0.3, weights.shape)
            for weights in convnet.Network.untrained(rng).weights()
        )
    )
    chunks = rng.integers(0, 256, (6, convnet.CHUNK_BYTES), np.uint8)
    labels = np.array([0, 1, 1])

    def loss(model):
        return -np.log(
            np.abs(1 - labels - model.probabilities(chunks, np.full(3, 2)))
        ).mean()

    names = ["filters", "hidden", "hidden_bias", "output", "output_bias"]
    for name, weights, gradient in zip(
        names, network.weights(), network.gradients(chunks, labels), strict=True
    ):
        step = rng.normal(0, 1e-8, weights.shape)
        loss_delta = loss(replace(network, **{name: weights + step})) - loss(network)
        assert loss_delta == pytest.approx((gradient * step).sum(), 1e-3)


def test_models_handle_empty_or_single_class_training_data(spark):
    empty_docs = make_documents(spark, [])
    assert evaluate_on_texts(
        spark, fit_model(spark, toxicity.ToxicityModel, [], []).score, ["a"]
    ) == [0.0]
    assert evaluate_on_texts(
        spark, fit_model(spark, toxicity.ToxicityModel, ["b"], [1]).score, ["a"]
    ) == [1.0]
    assert evaluate_on_texts(
        spark, fit_model(spark, quality.QualityModel, [], []).score, ["a"]
    ) == [0.5]
    model = language.LanguageModel.fit(empty_docs.withColumn("lang", lit("aa")))
    assert evaluate_on_texts(spark, model.identify, ["a"]) == [
        {"lang": "und", "score": 0.0}
    ]
    assert language.filter_identified_languages(empty_docs, model).count() == 0
