"""Tests for the corpus pipeline. All documents, low-quality text and email addresses are synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from widescore.llm.queries import PIECE_MODEL, tokenizer_path
from widescore.llm.tables import materialize
from widescore.session import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(500, 25)
CLEAN, JUNK = range(40), range(40, 60)
TEXTS = [
    *map(generate_text, CLEAN),
    *(generate_text(seed).upper().replace(" ", "!! ") for seed in JUNK),
    generate_text(0),
    f"{generate_text(1)} and more",
    f"{generate_text(100)} {ITEM}",
    f"{generate_text(101)} ann@example.org",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    sf_dir = tmp_path_factory.mktemp("corpus")
    docs = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(TEXTS)]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in range(10, 55)]
    create_local_dataframe(spark, docs, SCHEMA).write.parquet(
        f"{sf_dir}/documents.parquet"
    )
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{sf_dir}/labels.parquet"
    )
    create_local_dataframe(
        spark, [(0, ITEM)], "item_id long, text string"
    ).write.parquet(f"{sf_dir}/benchmark.parquet")
    return str(sf_dir)


def test_pipeline_applies_all_stages(spark, tables):
    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, tables).collect()}
    assert sorted(rows) == [*CLEAN, 63]
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in rows.values())
    processor = SentencePieceProcessor(model_file=str(tokenizer_path(PIECE_MODEL)))
    assert all(processor.decode(rows[doc_id].ids) == TEXTS[doc_id] for doc_id in CLEAN)
    text, _, email = processor.decode(rows[63].ids).rpartition(" ")
    assert text == generate_text(101) and "@" in email and email != "ann@example.org"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, tables, name, stage):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 30_000)]
    rows = [(1000 + i, text, None, None, None) for i, text in enumerate(texts)]
    docs = create_local_dataframe(
        spark, [*rows, rows[3], (None, "no id", "en", "web", 5)], SCHEMA
    )
    docs = with_conflicting_columns(docs, "score", "kept", "n_entities", "ids")
    result = materialize(stage(spark, docs, tables))
    if name == "quality":
        retained_texts = {row.text for row in result.collect()}
        assert texts[-1] in retained_texts and (None in retained_texts) == (
            "" in retained_texts
        )
    else:
        assert result.count() == docs.count() - (name == "near_duplicates")
    if name != "tokens":
        assert result.dtypes == docs.dtypes
        assert set(result.collect()) <= set(docs.collect())
    assert stage(spark, docs.limit(0), tables).collect() == []
