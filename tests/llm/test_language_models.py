import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan
from widescore.llm import queries, toxicity
from widescore.llm.kneser_ney import DISCOUNT, NGramEncoder, KneserNey
from widescore.llm.language_id import LanguageIdentifier
from widescore.llm.tables import most_frequent
from widescore.llm.toxicity import ToxicityScorer
from widescore.session import create_local_dataframe

# Nonsense placeholders for toxic words.
TOXIC_WORDS = ["blorg", "snarf", "grum"]


def reference_kneser_ney_probability(
    counts: Counter, ngram: tuple, n_symbols: int
) -> float:
    if not ngram:
        return 1 / n_symbols
    backoff_prob = reference_kneser_ney_probability(
        Counter(other[1:] for other in counts), ngram[1:], n_symbols
    )
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    return (
        (
            max(counts[ngram] - DISCOUNT, 0)
            + DISCOUNT * len(context_counts) * backoff_prob
        )
        / sum(context_counts)
        if context_counts
        else backoff_prob
    )


def test_kneser_ney_matches_reference_and_sums_to_one_when_pruned(spark):
    encoder = NGramEncoder(order=3, bits=4)
    symbols = np.random.default_rng(0).choice([1, 1, 1, 2, 2, 3, 4], 80)
    rows = ((0, *entry) for entry in Counter(encoder.keys(symbols).tolist()).items())
    counts = encoder.with_continuations(
        create_local_dataframe(spark, rows, "model int, gram long, count long")
    )
    ngrams = np.array(list(np.ndindex(5, 5, 5))) + 1
    keys = encoder.keys(ngrams.ravel())[::3]
    trigram_counts = Counter(zip(symbols, symbols[1:], symbols[2:]))
    full_model = KneserNey.from_counts(encoder, encoder.collect(counts, counts))
    assert full_model.probabilities(keys, 1 / 5) == pytest.approx(
        [reference_kneser_ney_probability(trigram_counts, tuple(g), 5) for g in ngrams]
    )
    pruned_model = KneserNey.from_counts(
        encoder, encoder.collect(most_frequent(counts, "count", 25, ["model"]), counts)
    )
    assert 0 < len(pruned_model.grams) <= 25 < len(full_model.grams)
    assert pruned_model.probabilities(keys, 1 / 5).reshape(-1, 5).sum(
        axis=1
    ) == pytest.approx(1)


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rows = [
        (generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(150)
    ]
    rows += [(None, "en"), ("", "en"), ("qqq zzz", None), rows[0]]
    return LanguageIdentifier.fit(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, "text string, lang string"), "language"
        )
    )


def test_language_id_detects_known_languages_and_rejects_unknown(spark, identifier):
    known = [
        (generate_text(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(200, 220)
    ]
    known += [
        (generate_text(0, 40, "de").upper(), "de"),
        (f"{generate_text(0, 300)} {generate_text(1, 30_000, 'ru')}", "ru"),
    ]
    unknown = [
        "Καλημέρα σε όλους τους φίλους",
        "xyzzy qwfp jjuk vvob",
        "日本語のテキスト",
    ]
    rows = identifier.identify(
        documents(spark, [text for text, _ in known] + unknown)
    ).collect()
    assert [row.detected_lang for row in rows] == [lang for _, lang in known] + [
        "und"
    ] * len(unknown)
    assert all(row.confidence > 0.9 for row in rows[: len(known)])
    assert all(
        row.rejected and row.best_lang in SYLLABLES for row in rows[len(known) :]
    )


def test_cross_entropies_are_independent_of_batching_and_chunk_size(
    identifier, monkeypatch
):
    texts = [generate_text(0), "", "?! a", generate_text(1, lang="de")]
    unbatched = np.vstack(
        [identifier.cross_entropies(pa.array([text]))[0] for text in texts]
    )
    monkeypatch.setattr("widescore.llm.language_id.CHUNK_SYMBOLS", 50)
    assert identifier.cross_entropies(pa.array(texts))[0] == pytest.approx(unbatched)


def test_language_id_handles_edge_cases(spark, identifier):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None] * 99), "confidence", "lang"
    )
    assert "Exchange" not in physical_plan(identifier.identify(docs))
    for row in identifier.identify(docs).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.best_lang != "und") == has_letter == (0 < row.confidence <= 1)
        assert row.lang == "mine"
    assert identifier.identify(docs.limit(0)).collect() == []
    untrained_result = LanguageIdentifier.fit(docs.limit(0)).identify(docs)
    assert set(
        untrained_result.select("best_lang", "detected_lang", "confidence").collect()
    ) == {("und", "und", 0.0)}


def test_language_id_breaks_ties_alphabetically(spark):
    docs = create_local_dataframe(
        spark, [("same words", "b"), ("same words", "a")], "text string, lang string"
    )
    row = LanguageIdentifier.fit(docs).identify(docs).first()
    assert (row.best_lang, row.confidence) == ("a", pytest.approx(0.5))


def test_language_id_accuracy_on_sample_data(spark, data_dir):
    rows = {
        row.doc_id: row for row in queries.document_languages(spark, data_dir).collect()
    }
    held_out = [
        doc
        for doc in read_sample_rows(data_dir, "documents")
        if rows[doc["doc_id"]].held_out
    ]
    assert (
        np.mean([rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        >= 0.98
    )
    assert np.mean([rows[doc["doc_id"]].rejected for doc in held_out]) <= 0.03


def inject_toxic_words(text: str) -> str:
    rng, words = random.Random(text), text.split()
    for i in rng.sample(range(len(words)), 1 + len(words) // 40):
        words[i] = rng.choice([str.lower, str.upper])(
            rng.choice(TOXIC_WORDS)
        ) + rng.choice(["", "!"])
    return " ".join(words)


@pytest.fixture(scope="module")
def scorer(spark) -> ToxicityScorer:
    texts = [
        generate_text(seed, lang="de" if seed % 3 else "en") for seed in range(400)
    ]
    texts = [
        text if seed % 5 else inject_toxic_words(text)
        for seed, text in enumerate(texts)
    ]
    texts += [texts[0]] * 200 + [None]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or 400 <= doc_id < 600))
        for doc_id in range(len(texts))
    ]
    labels += [(1, None), (None, 1), (2, 1)]
    docs = with_conflicting_columns(documents(spark, texts), "label", "half", "toxic")
    return ToxicityScorer.fit(
        docs, create_local_dataframe(spark, labels, "doc_id long, toxic int")
    )


def test_detects_sparse_toxic_words_across_lengths_and_languages(spark, scorer):
    clean_texts = [
        generate_text(1000 + length, length, lang)
        for length in (10, 60, 200, 20_000)
        for lang in SYLLABLES
    ]
    rows = scorer.score(
        documents(spark, clean_texts + list(map(inject_toxic_words, clean_texts)))
    ).collect()
    assert [row.score >= 0.3 for row in rows] == [False] * len(clean_texts) + [
        True
    ] * len(clean_texts)
    assert all(
        (row.toxic_log_likelihood > row.ordinary_log_likelihood) == (row.score >= 0.3)
        for row in rows
    )


def test_class_model_probabilities_sum_to_one(scorer):
    for context in (toxicity.EDGE, toxicity.FIRST_WORD):
        ngrams = context << toxicity.NGRAM_ENCODER.bits | np.arange(
            1, 1 << toxicity.NGRAM_ENCODER.bits
        )
        assert np.exp(scorer.halves[0].log_probabilities(ngrams)).sum(
            axis=1
        ) == pytest.approx([1, 1])


def test_learns_toxic_phrase_of_non_toxic_words(spark):
    templates = ["{} buzz off {}", "off {} buzz {}"]
    texts = [
        templates[seed % 2].format(generate_text(seed, 15), generate_text(-seed, 15))
        for seed in range(240)
    ]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 200").select(
        "doc_id", (1 - col("doc_id") % 2).alias("toxic")
    )
    scores = collect_by_id(ToxicityScorer.fit(docs, labels).score(docs), "score")
    assert all(
        (scores[doc_id] > 0.5) == (doc_id % 2 == 0) for doc_id in range(200, 240)
    )


def test_toxicity_handles_edge_cases(spark, scorer):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [1, None] * 9), "score"
    )
    scores = [row.score for row in scorer.score(docs).collect()]
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) and scores[0] == scores[1]
    assert all(0 <= score < 0.3 for score in scores)
    assert scorer.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize("n_labels, expected", [(0, 0.5), (2, 0.25)])
def test_toxicity_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, n_labels, expected
):
    docs = documents(spark, [generate_text(0), generate_text(1), None])
    labels = docs.where(col("doc_id") < n_labels).select(
        "doc_id", lit(0).alias("toxic")
    )
    scored = ToxicityScorer.fit(docs, labels).score(docs)
    assert [row.score for row in scored.collect()] == pytest.approx([expected] * 3)


def test_toxicity_accuracy_on_sample_data(spark, data_dir):
    rows = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    held_out = [
        label
        for label in read_sample_rows(data_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [rows[label["doc_id"]].predicted == label["toxic"] for label in held_out]
        )
        >= 0.93
    )
