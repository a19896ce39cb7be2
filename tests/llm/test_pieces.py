import hashlib
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan
from widescore import InputError
from widescore.llm import pieces, queries
from widescore.llm.piece_vocabulary import PieceVocabulary
from widescore.session import create_local_dataframe

PARTS = st.sampled_from(
    [
        " ",
        "   ",
        "▁",
        "\r\n",
        "\t",
        "the",
        "aaa",
        "====",
        "<s>",
        "<0x41>",
        "çã",
        "日",
        "🙂",
        "\0",
    ]
)
TEXTS = st.lists(
    st.one_of(st.text(), st.lists(PARTS, max_size=60).map("".join)),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary.load(queries.tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library(vocabulary) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=vocabulary.model_file)


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS)
def test_encode_matches_sentencepiece(vocabulary, library, texts):
    assert pieces.encode_texts(
        pa.array(texts), vocabulary
    ).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("unit", [" ", "a", "=", "thing", "ь"])
def test_tied_pairs_merge_leftmost_first_in_short_and_long_segments(
    vocabulary, library, unit
):
    texts = [unit * count for count in (*range(1, 70), 1001)]
    assert pieces.encode_texts(
        pa.array(texts), vocabulary
    ).to_pylist() == library.encode(texts)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.one_of(st.integers(0, 300), st.integers(0, 31_999)), min_size=1),
        min_size=1,
        max_size=3,
    )
)
def test_decode_matches_sentencepiece(vocabulary, library, ids):
    assert pieces.decode_ids(
        pa.array(ids, pa.list_(pa.int32())), vocabulary
    ).to_pylist() == library.decode(ids)


def test_round_trip_handles_edge_cases(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50_000), "again", "again"]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "ids", "decoded"
    )
    result = pieces.decode(
        pieces.encode(docs, vocabulary, check_every=1), vocabulary, check_every=1
    )
    assert result.columns == docs.columns
    assert "Exchange" not in physical_plan(result)
    rows = result.collect()
    assert [row.ids for row in rows] == library.encode([text or "" for text in texts])
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert (
        pieces.decode(pieces.encode(docs.limit(0), vocabulary), vocabulary).collect()
        == []
    )


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(spark, vocabulary, library):
    df = create_local_dataframe(
        spark, [(None,), ([],), ([None, 272, None],)], "ids array<int>"
    )
    assert [row.decoded for row in pieces.decode(df, vocabulary).collect()] == [
        "",
        "",
        library.decode([272]),
    ]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        pieces.decode_ids(pa.array([[32_000]]), vocabulary)


def test_mismatch_with_sentencepiece_fails_job(spark, vocabulary):
    negated_scores = vocabulary.scores.copy()
    negated_scores[:-1] *= -1
    with pytest.raises(Exception, match="differs from what the sentencepiece library"):
        pieces.encode(
            documents(spark, [generate_text(1)]),
            replace(vocabulary, scores=negated_scores),
        ).collect()


def test_load_rejects_non_bpe_model(vocabulary, tmp_path):
    # Append a synthetic trainer spec that declares a unigram model.
    (tmp_path / "unigram.model").write_bytes(
        vocabulary.model_file + b"\x12\x02\x18\x01"
    )
    with pytest.raises(InputError, match="merge-type"):
        PieceVocabulary.load(tmp_path / "unigram.model")


def test_round_trip_matches_sentencepiece_on_sample_data(spark, data_dir, library):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        doc["doc_id"]: library.encode(doc["text"])
        for doc in read_sample_rows(data_dir, "documents")
    }
    expected = {
        (
            doc_id,
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(library.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    }
    assert set(queries.piece_round_trip(spark, data_dir).collect()) == expected
