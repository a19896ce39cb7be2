"""Queries that apply the corpus operators to a data directory's standard tables. Each takes (spark, data_dir)."""

import datetime
import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
)

from widescore.errors import InputError
from widescore.llm import pieces, warc
from widescore.llm.decontamination import find_contamination
from widescore.llm.fertility import Tokenizer, apply_fertility_rules
from widescore.llm.language_id import LanguageIdentifier
from widescore.llm.near_duplicates import find_near_duplicates
from widescore.llm.piece_vocabulary import PieceVocabulary
from widescore.llm.quality_classifier import QualityClassifier
from widescore.llm.sharding import assign_shards
from widescore.llm.surrogates import replace_personal_data
from widescore.llm.tables import materialize
from widescore.llm.toxicity import ToxicityScorer
from widescore.sources.folders import temporary_folder
from widescore.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
SURROGATE_SETTING = "spark.widescore.surrogate.secret"
PUBLIC_DEMO_KEY = "for trials only"


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(tokenizer_dir) / filename


def surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate secret. If unset, use a public demo key, which lets anyone confirm a guess."""
    if not (key := spark.conf.get(SURROGATE_SETTING, None)):
        logging.getLogger(__name__).warning(
            "%s is not set, so surrogates use a public key", SURROGATE_SETTING
        )
    return (key or PUBLIC_DEMO_KEY).encode()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = QualityClassifier.fit(
        docs,
        read_table(spark, data_dir, "labels").where(~held_out),
        metadata=["n_chars"],
    )
    return _select_predictions(model.score(docs), held_out, threshold=0.5)


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's structure counts, its fertility under two tokenizers, and whether it passes the rules."""
    tokenizers = {
        "pieces": Tokenizer.from_sentencepiece(tokenizer_path(PIECE_MODEL)),
        "bytes": Tokenizer.from_ranks(tokenizer_path(BYTE_RANKS)),
    }
    return apply_fertility_rules(read_table(spark, data_dir, "documents"), tokenizers)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, read them back, and report the size and SHA-1 of each payload."""
    with temporary_folder(spark, "archives") as archive_dir:
        warc.write_warc(
            read_table(spark, data_dir, "pages"),
            archive_dir,
            datetime.datetime.now(datetime.UTC),
        )
        payload_cols = {
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": sha1("payload"),
        }
        records = warc.read_warc(spark, archive_dir).withColumns(payload_cols)
        records = materialize(
            records.select(
                "page_id", *payload_cols, "record_type", "record_id", "refers_to_record"
            )
        )
    return warc.resolve_revisits(records, list(payload_cols)).drop(
        "record_id", "refers_to_record"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = ToxicityScorer.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(model.score(docs), held_out, threshold=0.3)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    shards = assign_shards(docs, 40, carry=["text_crc32"])
    return shards.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, and report the token count and digests of both results."""
    vocabulary = PieceVocabulary.load(tokenizer_path(PIECE_MODEL))
    return pieces.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 85% on three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, min_percent=85
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).identify(docs)
    prediction_cols = col("best_lang").alias("lang_pred"), col("confidence").alias(
        "score"
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        *prediction_cols,
        "cross_entropy",
        "rejected",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and credentials in each document's text with surrogates, and count the replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key(spark))


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
