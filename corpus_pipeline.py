"""From raw documents to token ids: filter by quality, deduplicate, decontaminate, pseudonymize and encode.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the ``documents``, ``labels`` and
``benchmark`` tables. Every stage except the last preserves the ``documents`` schema.

Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from widescore.llm import pieces
from widescore.llm.batches import temp_column_name
from widescore.llm.decontamination import drop_contaminated
from widescore.llm.near_duplicates import drop_near_duplicates
from widescore.llm.piece_vocabulary import PieceVocabulary
from widescore.llm.quality_classifier import QualityClassifier
from widescore.llm.queries import PIECE_MODEL, surrogate_key, tokenizer_path
from widescore.llm.surrogates import replace_personal_data
from widescore.llm.tables import materialize, temp_tables
from widescore.session import build_session
from widescore.sources.tables import read_table

MIN_QUALITY = 0.5


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-scoring rows. Null text is scored as empty."""
    train_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = QualityClassifier.fit(train_docs, labels, metadata=["n_chars"])
    score_col = temp_column_name()
    return (
        model.score(docs, score_col)
        .where(col(score_col) >= MIN_QUALITY)
        .drop(score_col)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the first document of each group.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, width=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's shingles. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), width=5, min_percent=80
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the modified texts."""
    count_col = temp_column_name()
    n_chars = when(col(count_col) > 0, length("text")).otherwise(col("n_chars"))
    return (
        replace_personal_data(docs, surrogate_key(spark), count_col)
        .withColumn("n_chars", n_chars)
        .drop(count_col)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and lossless round-trip flag. Null text is treated as empty."""
    vocabulary = PieceVocabulary.load(tokenizer_path(PIECE_MODEL))
    tokenized = pieces.round_trip(docs, vocabulary)
    lossless = col("decoded") == coalesce("text", lit(""))
    return tokenized.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        lossless.alias("lossless"),
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", pseudonymize),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet before the next stage reads it.

    The final result is written to the new directory ``output``, if given. All others go to the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    with temp_tables(spark, "pipeline") as materialize_temp:
        for _, stage in STAGES[:-1]:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir), output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "sf_dir", metavar="TABLES", help="the folder of the input tables"
    )
    parser.add_argument(
        "output", metavar="OUTPUT", help="a new folder for the token ids"
    )
    run(build_session(), **vars(parser.parse_args()))
