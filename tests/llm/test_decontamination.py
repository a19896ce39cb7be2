import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql
from widescore.llm import queries, queries_sql
from widescore.llm.decontamination import drop_contaminated, find_contamination


def make_benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(
    texts: list[str], items: list[str], min_percent: int
) -> set[tuple]:
    def extract_shingles(text: str, width: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(width))))

    matches = set()
    for item_id, item in enumerate(items):
        width = min(5, len(item.split()))
        item_shingles = extract_shingles(item, width)
        for doc_id, text in enumerate(texts):
            if 100 * (
                overlap := len(item_shingles & extract_shingles(text, width))
            ) >= min_percent * len(item_shingles):
                matches.add(
                    (
                        doc_id,
                        item_id,
                        overlap,
                        len(item_shingles),
                        overlap / len(item_shingles),
                    )
                )
    return matches


@pytest.mark.parametrize(
    "min_percent, filter_bits",
    [(80, 1 << 20), (50, 64)],
    ids=["usual", "saturated filter"],
)
def test_contamination_matches_brute_force_across_text_lengths(
    spark, monkeypatch, min_percent, filter_bits
):
    monkeypatch.setattr("widescore.llm.decontamination.MAX_FILTER_BITS", filter_bits)
    rng = random.Random(0)
    items = [
        generate_text(seed, length)
        for seed, length in enumerate([3, 5, 6, 9, 14, 20, 36, 37, 69, 300])
    ]
    texts = [
        f"{generate_text(100, 5000)} {items[4].upper().replace(' ', '!! ')} {generate_text(101, 5000)}"
    ]
    for seed in range(60):
        words = rng.choice(items).split()
        prefix = words[: round(len(words) * rng.uniform(0.45, 1.1))]
        texts.append(
            f"{generate_text(200 + seed, 30)}\n{' '.join(prefix)} {generate_text(300 + seed, 10)}"
        )
    expected = brute_force_contamination(texts, items, min_percent)
    assert 15 < len(expected) < len(texts)
    actual = find_contamination(
        documents(spark, texts), make_benchmark(spark, items), min_percent=min_percent
    )
    assert sorted(actual.collect()) == sorted(expected)


def test_decontamination_handles_edge_cases(spark):
    item = "a b c d e f g h i"
    texts = [
        item,
        item,
        item,
        item[:-2],
        item[:-4],
        "a b c d",
        "e f g h i",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, 1, None, *range(2, 20)]),
        "item_id",
        "hash",
        "found",
        "unwanted_id",
    )
    items = with_conflicting_columns(
        make_benchmark(
            spark, [item, item, item, None, "", "?!"], [7, 7, None, 8, 9, 10]
        ),
        "doc_id",
    )
    matches = [row[:3] for row in find_contamination(docs, items).collect()]
    assert len(matches) == 6
    assert set(matches) == {
        (doc_id, item_id, n)
        for doc_id, n in [(1, 5), (None, 5), (2, 4)]
        for item_id in (7, None)
    }
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert {row.doc_id for row in clean_docs.collect()} == {
        None,
        *range(3, len(texts) - 1),
    }


def test_empty_input_returns_no_matches(spark):
    docs = documents(spark, [generate_text(0)])
    items = make_benchmark(spark, [generate_text(0)])
    assert find_contamination(docs.limit(0), items).collect() == []
    assert find_contamination(docs, items.limit(0)).collect() == []


def test_contamination_matches_sql_on_sample_data(spark, data_dir):
    expected = run_sql(queries_sql.BENCHMARK_CONTAMINATION, data_dir)
    assert len(expected)
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)
