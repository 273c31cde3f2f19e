"""Tests for language identification: agreement with a reference naive Bayes and accuracy on held-out documents."""

import base64
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from lendprint.llm import language, queries
from lendprint.llm.kernels.ngrams import NgramHasher
from lendprint.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from lendprint.sources.tables import read_table
from tests.llm.support import DOC_SCHEMA, documents, physical_plan, random_text
from tests.support import collect_by_key, make_df, collect_rows

LABELLED_SCHEMA = {"text": "string", "lang": "string"}
# Two synthetic languages with overlapping alphabets.
TRAINING = [(random_text(seed, 25, "abcé"), "aa") for seed in range(3)] + [
    (random_text(9, 40, "bcdж"), "bb")
]


def ngrams(text):
    padded = f"   {text.lower()}   "
    candidates = (
        padded[start : start + n] for n in (1, 2, 3) for start in range(len(padded) - 3)
    )
    return Counter(ngram for ngram in candidates if ngram.strip())


def hashed_ngrams(text):
    features = Counter()
    for ngram, n in ngrams(re.sub(r"[^a-z\x80-\U0010ffff]", " ", text.lower())).items():
        state = 0
        for char in ngram:
            state = (state + ord(char) - ord(" ") + 1) * 0x9E3779B1 % 2**32
            state ^= state >> 15
        features[state >> 15] += n
    del features[0]
    return features


def reference_posteriors(text, n_features):
    joint = {"aa": 3 / 4, "bb": 1 / 4}
    counts = {
        lang: sum(
            (ngrams(text) for text, label in TRAINING if label == lang), Counter()
        )
        for lang in joint
    }
    for ngram, n in ngrams(text).items():
        if any(ngram in lang_counts for lang_counts in counts.values()):
            for lang, lang_counts in counts.items():
                joint[lang] *= (
                    (lang_counts[ngram] + 0.05)
                    / (lang_counts.total() + 0.05 * n_features)
                ) ** n
    return {lang: weight / sum(joint.values()) for lang, weight in joint.items()}


@pytest.fixture(scope="module")
def model(spark):
    ignored = [("zzz zzz", None), (None, "cc"), ("", "cc"), ("123 !", "cc")]
    return train_language_model(
        make_df(spark, TRAINING + ignored, LABELLED_SCHEMA),
        hasher=NgramHasher(bucket_bits=20),
    )


def test_scores_match_naive_bayes_posteriors(spark, model):
    texts = ["bc", "Cb b", "É", "dc", "cab", "q"]
    vocab_size = len(sum((ngrams(text) for text, _ in TRAINING), Counter()))
    result = identify_language(documents(spark, texts), model)
    assert model.languages == ("aa", "bb") and "Exchange" not in physical_plan(result)
    for row in collect_rows(result):
        posteriors = reference_posteriors(row["text"], vocab_size)
        assert row["lang_pred"] == max(posteriors, key=posteriors.get)
        assert math.isclose(row["score"], max(posteriors.values()), rel_tol=1e-3)


def test_misfit_uses_leave_one_out_ngram_likelihood_as_baseline(spark, model):
    vocab_size = len(sum((ngrams(text) for text, _ in TRAINING), Counter()))
    counts = sum((ngrams(text) for text, label in TRAINING if label == "aa"), Counter())
    total = counts.total() + 0.05 * vocab_size
    text = "abé qq xyz cab éa zzz"
    baseline_log_probs = [
        math.log((counts[ngram] - 1 + 0.05) / (total - 1))
        for ngram in counts.elements()
    ]
    text_log_probs = [
        math.log((counts[ngram] + 0.05) / total) for ngram in ngrams(text).elements()
    ]
    expected = (np.mean(baseline_log_probs) - np.mean(text_log_probs)) / np.std(
        baseline_log_probs
    ) - 4 / math.sqrt(len(text_log_probs))
    rows = collect_rows(
        identify_language(
            documents(spark, [text, random_text(7, 99, "abcé"), None]),
            model,
            with_misfit=True,
        )
    )
    assert [row["misfit"] for row in rows] == [
        pytest.approx(expected, abs=1e-3),
        0,
        None,
    ]


def test_filter_drops_unseen_scripts_and_gibberish_and_keeps_all_sample_documents(
    spark, small_dir
):
    # Synthetic sentences in other scripts, Base64-encoded random bytes, and keyboard gibberish.
    out_of_distribution = [
        "Этот текст написан на языке, которого модель не знает.",
        "هذا نص بلغة لا يعرفها النموذج",
        "यह पाठ ऐसी भाषा में है जिसे मॉडल नहीं जानता",
        base64.b64encode(random.Random(1).randbytes(300)).decode(),
        "asdf jkl; qwer uiop zxcv asdfghjkl qwertyuiop sdfg hjkl",
    ]
    docs = read_table(spark, small_dir, "documents")
    for label in (None, "en"):
        extra_df = make_df(
            spark,
            [(-1, text, label) for text in out_of_distribution],
            {**DOC_SCHEMA, "lang": "string"},
        )
        filtered_df = corpus_pipeline.keep_known_languages(
            spark, docs.unionByName(extra_df, True), small_dir
        )
        assert collect_by_key(filtered_df.select("doc_id"), "doc_id") == collect_by_key(
            docs.select("doc_id"), "doc_id"
        )


def test_batch_scores_match_individual_scores(model):
    texts = [random_text(1, 30_000, "abcd"), "b", random_text(2, 9_000, "bcdж"), "é a"]
    individual_scores = [
        model.hasher.scores(model.log_probabilities, [text]) for text in texts
    ]
    assert (
        model.hasher.scores(model.log_probabilities, texts)
        == np.vstack(individual_scores)
    ).all()


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, model):
    mixed_language_text = random_text(3, 30_000, "abcé") + random_text(
        4, 200_000, "bcdж"
    )
    texts = [None, "", "12 + 3 €", mixed_language_text, "жd", "жd"]
    docs = make_df(
        spark,
        [(None, text, "old", 1) for text in texts],
        {**DOC_SCHEMA, "score": "string", "_prediction": "int"},
    )
    rows = collect_rows(identify_language(docs, model).drop("text"))
    assert [(row["lang_pred"], round(row["score"], 3)) for row in rows] == [
        ("und", 0)
    ] * 3 + [("bb", 1)] * 3
    assert collect_rows(filter_by_language(docs, model)) == collect_rows(docs)[3:]
    assert collect_rows(filter_by_language(docs, model, languages=["aa"])) == []


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    model = train_language_model(
        make_df(spark, [("same", lang) for lang in "zyx"], LABELLED_SCHEMA)
    )
    (row,) = collect_rows(identify_language(documents(spark, ["same"]), model))
    assert (row["lang_pred"], row["score"]) == ("x", pytest.approx(1 / 3))
    assert collect_rows(filter_by_language(documents(spark, ["same"]), model)) == []


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    model = train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, ["word", "42"])
    assert [
        row["lang_pred"] for row in collect_rows(identify_language(docs, model))
    ] == ["und", "und"]
    assert [row["text"] for row in collect_rows(filter_by_language(docs, model))] == [
        "word"
    ]
    assert collect_rows(identify_language(documents(spark, []), model)) == []


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 2 << 10)
    one_label_per_partition = spark.range(3, numPartitions=3).selectExpr(
        "'word' AS text", "id AS lang"
    )
    with pytest.raises(ValueError, match="Too many labels"):
        train_language_model(
            one_label_per_partition, hasher=NgramHasher(bucket_bits=10)
        )


def test_query_is_accurate_on_held_out_documents(spark, small_dir):
    rows = collect_by_key(queries.document_languages(spark, small_dir), "doc_id")
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in collect_rows(read_table(spark, small_dir, "documents").drop("text"))
    }
    held_out = [doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2]
    assert (
        rows.keys() == labels.keys()
        and [doc_id for doc_id in labels if rows[doc_id]["held_out"]] == held_out
    )
    assert sum(
        rows[doc_id]["lang_pred"] == labels[doc_id] for doc_id in held_out
    ) >= 0.98 * len(held_out)


def test_query_matches_reference_naive_bayes_fit_on_training_split(spark, tiny_dir):
    docs = collect_by_key(read_table(spark, tiny_dir, "documents"), "doc_id")
    features = {doc_id: hashed_ngrams(doc["text"]) for doc_id, doc in docs.items()}
    train_labels = {
        doc_id: doc["lang"]
        for doc_id, doc in docs.items()
        if zlib.crc32(b"%d" % doc_id) % 4 != 2
    }
    n_texts = Counter(train_labels.values())
    counts = {lang: Counter() for lang in n_texts}
    for doc_id, lang in train_labels.items():
        counts[lang].update(features[doc_id])
    vocab = set().union(*counts.values())
    totals = {
        lang: lang_counts.total() + 0.05 * len(vocab)
        for lang, lang_counts in counts.items()
    }
    rows = collect_by_key(queries.document_languages(spark, tiny_dir), "doc_id")
    for doc_id, doc_features in features.items():
        log_joint = {
            lang: math.log(n_texts[lang])
            + sum(
                doc_features[feature]
                * math.log((lang_counts[feature] + 0.05) / totals[lang])
                for feature in doc_features.keys() & vocab
            )
            for lang, lang_counts in counts.items()
        }
        best_lang = max(log_joint, key=log_joint.get)
        posterior = 1 / sum(
            math.exp(weight - log_joint[best_lang]) for weight in log_joint.values()
        )
        assert (rows[doc_id]["lang_pred"], rows[doc_id]["score"]) == (
            best_lang,
            pytest.approx(posterior, abs=1e-3),
        )
