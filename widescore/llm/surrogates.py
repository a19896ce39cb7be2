"""Pseudonymize personal data (PII) with realistic surrogates, using only DataFrame operations.

A surrogate is derived from an HMAC of the entity, so it is consistent across mentions and cannot be traced
back without the key. It preserves the kind, format, script and gender of the original. Surrogates are checked
for collisions across the whole corpus and regenerated until no two entities share one.
"""

import hashlib
import hmac
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    floor,
    greatest,
    initcap,
    lit,
    lower,
    pmod,
    repeat,
    reverse,
    sequence,
    sha2,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from widescore.errors import InputError
from widescore.llm import entities
from widescore.llm.batches import temp_column_name
from widescore.llm.person_names import GIVEN_NAMES, NAME_PHONETICS
from widescore.llm.tables import Materializer, materialize, temp_tables
from widescore.session import checkpointed

ATTEMPTS_PER_FORMAT = 4
MAX_ATTEMPTS = 200
DIGITS = "0123456789"
LATIN = "abcdefghijklmnopqrstuvwxyz"
# Replacement letters for each Unicode script.
ALPHABETS = {
    "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
    "Greek": "αβγδεζηθικλμνξοπρτυφχψω",
    "Arabic": "ابتجحدرزسشعفقكلمنهوي",
    "Hebrew": "אבגדהוזחטיכלמנסעפצקרשת",
    "Han": "王李张刘陈杨黄赵周吴明华文伟芳",
}


def replace_personal_data(
    docs: DataFrame, key: bytes, count_column: str = "n_entities"
) -> DataFrame:
    """Replace every mention that ``entities.find_mentions`` detects in ``text``, and count them in ``count_column``.

    Texts without mentions, including null and empty ones, pass through unchanged and are not shuffled. All rows
    are preserved, even those with duplicate or null ids, as are all other columns. An existing ``count_column``
    is overwritten.
    """
    temp_column = temp_column_name()
    text = col("text").cast("string")
    affected = checkpointed(docs.where(entities.has_mention(text)))
    unchanged = docs.where(~entities.has_mention(text)).withColumns(
        {"text": text, count_column: lit(0)}
    )
    with temp_tables(docs.sparkSession, "surrogates") as store:
        mentions = store(entities.find_mentions(affected))
        with_surrogates = mentions.join(
            assign_surrogates(mentions, key, store), ["kind", "entity"]
        )
        name = when(col("kind").isin(*entities.NAME_KINDS), col("body")).alias("name")
        edit = struct(
            "place",
            concat("lead", _format_like_original(), "tail").alias("replacement"),
            name,
        )
        edits = materialize(
            with_surrogates.groupBy("doc_id", "checksum").agg(
                sort_array(collect_set(edit)).alias("edits")
            )
        )

    doc_edits, doc_id, checksum = (
        col(temp_column)[field] for field in ("edits", "doc_id", "checksum")
    )
    join_condition = col("doc_id").eqNullSafe(doc_id) & (xxhash64(text) == checksum)
    rewritten = _interleave(
        split(text, entities.mention_pattern(doc_edits["name"])),
        doc_edits["replacement"],
    )
    columns = {
        "text": when(doc_edits.isNull(), text).otherwise(rewritten),
        count_column: coalesce(array_size(doc_edits), lit(0)),
    }
    with_edits = affected.join(
        edits.select(struct("*").alias(temp_column)), join_condition, "left"
    )
    return unchanged.union(with_edits.withColumns(columns).drop(temp_column))


def assign_surrogates(
    mentions: DataFrame, key: bytes, store: Materializer = materialize
) -> DataFrame:
    """Return ``kind``, ``entity`` and ``surrogate`` for every entity. Surrogates are unique within a kind.

    Given names are permuted within their gender and script. Other surrogates never match a real entity in the
    corpus. On a collision, the entity that sorts first keeps the surrogate and the others retry. If a format runs
    out of values, later attempts generate longer surrogates.
    """
    if not key:
        raise InputError("Surrogates need a secret key")
    originals = store(mentions.select("kind", "entity").distinct())
    is_given_name = col("kind") == entities.GIVEN_NAME
    assigned = originals.where(is_given_name).withColumn(
        "surrogate", _given_name_cycle(key)[col("entity")]
    )
    pending = originals.where(~is_given_name)
    for attempt in count():
        if pending.isEmpty():
            return assigned
        if attempt == MAX_ATTEMPTS:
            raise InputError(
                "The corpus holds so many entities of one kind that no distinct surrogates are left"
            )
        seed = _hmac(key, concat_ws("\0", "kind", "entity", lit(attempt)))
        candidates = store(
            pending.withColumn("seed", seed).select(
                "kind", "entity", _generate_surrogate(attempt).alias("surrogate")
            )
        )
        reserved = originals.toDF("kind", "surrogate").unionByName(
            assigned.drop("entity")
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        accepted = store(
            available.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        )
        assigned = assigned.unionByName(accepted)
        pending = candidates.drop("surrogate").join(
            accepted, ["kind", "entity"], "left_anti"
        )


def _given_name_cycle(key: bytes) -> Column:
    """Map each given name to the next one in its HMAC-sorted list, so that no name maps to itself."""
    pairs = []
    for names in GIVEN_NAMES.values():
        ordered = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        pairs += [
            f"{name}:{successor}"
            for name, successor in zip(ordered, ordered[1:] + ordered[:1])
        ]
    return str_to_map(lit(",".join(pairs)))


def _hmac(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of ``message``."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner, outer = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer, unhex(sha2(concat(inner, message.cast("binary")), 256))), 256
    )


def _generate_surrogate(attempt: int) -> Column:
    """Generate a surrogate for the ``entity`` column from the ``seed`` column."""
    kind = col("kind")
    entity = col("entity")
    extra_length = attempt // ATTEMPTS_PER_FORMAT
    pad_char = when(
        kind.isin(*entities.NUMERIC_KINDS), F.left(entity, lit(1))
    ).otherwise("a")
    template = concat(repeat(pad_char, extra_length), entity)
    return (
        when(kind == entities.FAMILY_NAME, _generate_name(entity, extra_length))
        .when(
            kind == entities.IPV4,
            _generate_ip_address(entity, keep_widths=not extra_length),
        )
        .when(
            kind == entities.CARD,
            _with_check_digit(
                _random_digits(F.left(entity, lit(1)), F.length(template) - 1)
            ),
        )
        .when(
            kind.isin(*entities.NUMERIC_KINDS),
            _random_digits(_random_char(lit("2345678"), lit(0)), F.length(template)),
        )
        .otherwise(_randomize_characters(template))
    )


def _random_int(limit: Column | int, position: Column) -> Column:
    return pmod(xxhash64("seed", position), limit).cast("int")


def _random_char(alphabet: Column, position: Column) -> Column:
    return substr(alphabet, _random_int(F.length(alphabet), position) + 1, lit(1))


def _build_string(length: Column, char_at: Callable[[Column], Column]) -> Column:
    return array_join(transform(sequence(lit(1), length), char_at), "")


def _random_digits(first_digit: Column, length: Column) -> Column:
    return concat(
        first_digit,
        _build_string(length - 1, lambda position: _random_char(lit(DIGITS), position)),
    )


def _with_check_digit(digits: Column) -> Column:
    """Append the Luhn check digit to a card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, translate(digit, DIGITS, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(digits, pmod(-total, 10).cast("string"))


def _generate_ip_address(address: Column, keep_widths: bool) -> Column:
    def generate_octet(old: Column, position: Column) -> Column:
        if not keep_widths:
            return _random_int(256, position)
        min_value, n_values = (
            element_at(lit(by_width), F.length(old))
            for by_width in ([1, 10, 100], [9, 90, 124])
        )
        return min_value + _random_int(n_values, position)

    return array_join(
        transform(split(address, r"\."), generate_octet).cast("array<string>"), "."
    )


def _generate_name(name: Column, extra_syllables: int) -> Column:
    """Generate a pronounceable name with the script, gender and approximate length of the original."""
    length = (
        2 * (greatest(floor(F.length(name) / 2) - 1, lit(1)) + extra_syllables) + 1
    ).cast("int")

    def build_name(
        consonants: str,
        vowels: str,
        feminine_pattern: str,
        female_suffix: str,
        male_suffix: str,
    ) -> Column:
        stem = _build_string(
            length,
            lambda position: _random_char(
                when(position % 2 == 1, consonants).otherwise(vowels), position
            ),
        )
        return concat(
            stem,
            when(name.rlike(feminine_pattern), female_suffix).otherwise(male_suffix),
        )

    by_script = (
        when(name.rlike(rf"\p{{Is{script}}}"), build_name(*phonetics))
        for script, phonetics in NAME_PHONETICS.items()
    )
    return coalesce(*by_script, build_name(*NAME_PHONETICS["Latin"]))


def _randomize_characters(template: Column) -> Column:
    """Randomize digits and letters, preserving character class, script and case. Hex strings remain valid hex."""

    def randomize_with(latin_alphabet: str) -> Column:
        def replace_char(old: Column, position: Column) -> Column:
            alphabet = when(old.rlike(r"\p{N}"), DIGITS).when(
                old.rlike(r"\p{IsLatin}"), latin_alphabet
            )
            for script, letters in ALPHABETS.items():
                alphabet = alphabet.when(old.rlike(rf"\p{{Is{script}}}"), letters)
            return _match_case(
                old,
                _random_char(
                    alphabet.when(old.rlike(r"\p{L}"), latin_alphabet).otherwise(old),
                    position,
                ),
            )

        return array_join(transform(split(template, ""), replace_char), "")

    is_hex = template.rlike(r"\A[\p{XDigit}:]+\z")
    return when(is_hex, randomize_with(LATIN[:6])).otherwise(randomize_with(LATIN))


def _format_like_original() -> Column:
    """Format ``surrogate`` with the separators and case of the ``body`` it replaces."""
    kind = col("kind")
    body = col("body")
    characters = split("surrogate", "")
    return (
        when(
            kind.isin(*entities.NUMERIC_KINDS),
            _interleave(split(body, r"\d"), characters),
        )
        .when(kind.isin(*entities.NAME_KINDS), initcap("surrogate"))
        .when(
            kind.isin(*entities.CASE_INSENSITIVE_KINDS),
            array_join(zip_with(split(body, ""), characters, _match_case), ""),
        )
        .otherwise(col("surrogate"))
    )


def _match_case(old: Column, new: Column) -> Column:
    return when(old != lower(old), upper(new)).otherwise(new)


def _interleave(outer: Column, inner: Column) -> Column:
    return array_join(
        zip_with(outer, inner, lambda left, right: concat_ws("", left, right)), ""
    )
