"""Synthetic documents for testing the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from widescore.session import create_local_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed ing tion ly wh".split(),
    "de": "sch ein ung keit ch ver pf ü ä ge zu".split(),
    "ru": "про ств ени ого ко на ть ый за ли".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "\x00",
    "▁ 🙂 é 日本語   ",
    "x" * 100_000,
    "1 2 3 ...",
]


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate deterministic sentences of synthetic words from the language's syllables."""
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 9 + ["."]) for word in words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    return create_local_dataframe(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id long, text string",
    )


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns."""
    return docs.withColumns(dict.fromkeys([*names, "count", "a.b"], lit("mine")))


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
