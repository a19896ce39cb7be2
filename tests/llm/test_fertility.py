import base64
import math
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.sql.functions import asc_nulls_last
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    reference_split_words,
)
from tests.llm.test_words import reference_structure_counts
from widescore.llm import queries
from widescore.llm.fertility import (
    WORD_PARTS,
    Tokenizer,
    apply_fertility_rules,
    measure_fertility,
)
from widescore.session import create_local_dataframe


@pytest.fixture(scope="module")
def tokenizers() -> dict[str, Tokenizer]:
    return {
        "pieces": Tokenizer.from_sentencepiece(
            queries.tokenizer_path(queries.PIECE_MODEL)
        ),
        "bytes": Tokenizer.from_ranks(queries.tokenizer_path(queries.BYTE_RANKS)),
    }


def test_metrics_match_sentencepiece_and_tiktoken(spark, tokenizers):
    processor = SentencePieceProcessor(
        model_file=str(queries.tokenizer_path(queries.PIECE_MODEL))
    )
    lines = map(
        bytes.split,
        queries.tokenizer_path(queries.BYTE_RANKS).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={}
    )
    reference_tokenizers = {
        "pieces": (processor.encode, processor.is_byte),
        "bytes": (
            lambda word: encoding.encode_ordinary(" " + word),
            lambda token: "�" in encoding.decode([token]),
        ),
    }
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 5000),
        generate_text(1, lang="ru"),
        "it's 𓀀𓀁 <|endoftext|>",
    ]
    rows = measure_fertility(
        with_conflicting_columns(documents(spark, texts), "script", "n_words"),
        tokenizers,
    ).collect()
    for text, row in zip(texts, rows, strict=True):
        assert reference_structure_counts(text).items() <= row.asDict().items()
        for name, (encode, is_byte) in reference_tokenizers.items():
            ids = [
                token for word in reference_split_words(text) for token in encode(word)
            ]
            n = max(len(ids), 1)
            entropy = -sum(
                count / n * math.log2(count / n) for count in Counter(ids).values()
            )
            assert row[f"{name}_chars_per_token"] == pytest.approx(row.word_chars / n)
            assert row[f"{name}_fallback_share"] == pytest.approx(
                sum(map(is_byte, ids)) / n
            )
            assert row[f"{name}_token_entropy"] == pytest.approx(
                entropy / math.log2(min(max(n, 2), 256))
            )
    assert [rows[i].script for i in (0, -3, -2)] == ["Other", "Latin", "Cyrillic"]


def test_outlier_bounds_are_per_language_with_script_fallback(spark, tokenizers):
    # Synthetic low-quality text: random Base64, prose mixed with hieroglyphs, and excessive punctuation.
    rng = random.Random(0)
    noise = " ".join(base64.b64encode(rng.randbytes(6)).decode() for _ in range(100))
    clean_docs = [
        (generate_text(seed, lang=lang), lang)
        for lang in ("en", "ru")
        for seed in range(30)
    ]
    outlier_cases = {
        (noise, "en"): "pieces_chars_per_token",
        (noise, None): "pieces_chars_per_token",
        (noise, "rare"): "pieces_chars_per_token",
        (generate_text(50).replace("th", "𓀀"), "en"): "pieces_fallback_share",
        (
            " ".join(
                f"{word}{'!?' * 9}" for word in reference_split_words(generate_text(51))
            ),
            "en",
        ): "pieces_token_entropy",
        (generate_text(52, lang="ru"), "en"): "chars_per_token",
    }
    valid_docs = [
        *clean_docs,
        (generate_text(53, lang="ru"), None),
        (" ".join(f"λ{i}" for i in range(60)), None),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate([*outlier_cases, *valid_docs])]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string, lang string")
    results = apply_fertility_rules(docs, tokenizers).orderBy("doc_id").collect()
    for row, metric in zip(results, outlier_cases.values()):
        assert metric in row.out_of_band and not row.kept and not row.base_failed
    assert all(row.kept for row in results[len(outlier_cases) :])


def test_base_rules_handle_boundaries_and_edge_cases(spark, tokenizers):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        ["a"] * 50 + unique_words,
        ["a"] * 51 + unique_words,
    ]
    texts = [*map(" ".join, boundary_cases), None, None, ""]
    docs = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, 4, None]),
        "kept",
        "base_failed",
        "lang_quartiles",
    )
    results = (
        apply_fertility_rules(docs, tokenizers)
        .orderBy(asc_nulls_last("doc_id"))
        .collect()
    )
    assert [row.base_failed for row in results] == [
        True,
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert all(row.kept != row.base_failed for row in results)
    assert apply_fertility_rules(docs.limit(0), tokenizers).collect() == []


def test_fertility_rules_on_sample_data(spark, data_dir):
    results = {
        row.doc_id: row.asDict()
        for row in queries.fertility_verdicts(spark, data_dir).collect()
    }
    for doc in read_sample_rows(data_dir, "documents"):
        assert (
            reference_structure_counts(doc["text"]).items()
            <= results[doc["doc_id"]].items()
        )
    high_quality = [
        results[row["doc_id"]]
        for row in read_sample_rows(data_dir, "labels")
        if row["quality"]
    ]
    assert sum(row["kept"] for row in high_quality) >= 0.99 * sum(
        not row["base_failed"] for row in high_quality
    )
