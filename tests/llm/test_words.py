from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_split_words
from widescore.llm.structure import structure_counts
from widescore.llm.words import shingle_sets, split_terms, split_words

PARTS = [
    "a",
    "b",
    "é#",
    "longer-than-eight",
    "longer-than-eighT",
    "\x00",
    " ",
    " ",
    " ",
    "\n",
    "\r\n",
    "\x1c",
    "|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=40).map("".join), min_size=1, max_size=5
)


def reference_structure_counts(text: str | None) -> dict[str, int]:
    words = reference_split_words(text)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = [word for text in texts for word in reference_split_words(text)]
    hashes = split_words(pa.array(["skipped", *texts])[1:]).hashes.tolist()
    assert len(hashes) == len(words)
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_do_not_cross_text_boundaries(texts, shingle_size):
    for text, shingles in zip(
        texts, shingle_sets(split_words(pa.array(texts)), shingle_size)
    ):
        words = reference_split_words(text)
        expected = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
        assert len(shingles) == len(expected)
        assert (
            shingles.tolist()
            == shingle_sets(split_words(pa.array([text])), shingle_size)[0].tolist()
        )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_structure_counts_match_reference(texts):
    texts = [*texts, "a b a b a b\n\na b a b a b", *texts]
    counts = structure_counts(split_words(pa.array(texts)))
    assert [dict(zip(counts, row)) for row in zip(*counts.values())] == list(
        map(reference_structure_counts, texts)
    )


def test_terms_ignore_case_and_punctuation():
    words = split_terms(
        pa.array(["“Élan”—VITAL*** it's 42!! 日本", "élan vital it s 42 日 本"])
    )
    assert words.offsets.tolist() == [0, 7, 14]
    assert words.hashes[:7].tolist() == words.hashes[7:].tolist()
