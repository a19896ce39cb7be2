"""PII and credential detection using Spark's built-in regex functions."""

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sort_array,
    struct,
    when,
    xxhash64,
)

from widescore.llm.person_names import GIVEN_NAMES, TITLES

EMAIL = "email"
PHONE = "phone"
CARD = "card"
SSN = "ssn"
IPV4 = "ipv4"
IPV6 = "ipv6"
SECRET = "secret"
GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"
NAME_KINDS = (GIVEN_NAME, FAMILY_NAME)
NUMERIC_KINDS = (PHONE, CARD, SSN)
CASE_INSENSITIVE_KINDS = (EMAIL, IPV6, *NAME_KINDS)

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
COUNTRY_CODE = r"\+(?:[17]|\d{3}(?=[ .-])|\d\d)[ .-]?"
NO_DECIMALS_OR_YEARS = r"(?<!\d\.)(?!(?:(?:19|20)\d\d[ -]){3})"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
SECRET_LABEL = (
    r"""(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)["']?"""
)
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,40}+(?:-?\p{Lu}\p{Ll}{1,40}+)?"
ALL_GIVEN_NAMES = list(chain(*GIVEN_NAMES.values()))
PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,12}}+\.? \p{{Lu}}){WORD_START}"
    rf"(?:(?:{'|'.join(TITLES)})\.? (?:{NAME} ){{0,2}}|(?:(?:{'|'.join(ALL_GIVEN_NAMES)}) ){{1,3}}(?:\p{{Lu}}\. )?)"
    rf"{NAME}{WORD_END}"
)


@dataclass(frozen=True)
class EntityRule:
    """A regex rule for one entity kind. Only ``body`` is sensitive; prefix ``lead`` and suffix ``tail`` are preserved."""

    kind: str
    body: str
    lead: str = ""
    tail: str = ""

    @property
    def pattern(self) -> str:
        return f"{self.lead}(?:{self.body}){self.tail}"

    def parts(self, mention: Column) -> Column:
        """Return a struct of ``kind``, ``lead``, ``body`` and ``tail`` if the whole mention matches, otherwise null."""
        pattern = rf"\A({self.lead})({self.body})({self.tail})\z"
        capture_groups = enumerate(["lead", "body", "tail"], 1)
        fields = (
            regexp_extract(mention, pattern, group).alias(name)
            for group, name in capture_groups
        )
        return when(
            mention.rlike(pattern), struct(lit(self.kind).alias("kind"), *fields)
        )


RULES = (
    EntityRule(
        EMAIL,
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}",
        tail=r"\p{L}{2,24}",
    ),
    EntityRule(
        PHONE, r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", lead=f"(?:{COUNTRY_CODE})?"
    ),
    EntityRule(PHONE, r"(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,11}", lead=COUNTRY_CODE),
    EntityRule(
        CARD,
        NO_DECIMALS_OR_YEARS
        + r"(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
    ),
    EntityRule(SSN, r"\d{3}-\d\d-\d{4}"),
    EntityRule(IPV4, rf"(?<!\d\.)(?:{OCTET}\.){{3}}{OCTET}(?!\.\d)"),
    EntityRule(IPV6, r"(?:\p{XDigit}{1,4}+:){7}\p{XDigit}{1,4}"),
    EntityRule(SECRET, r"[A-Z0-9]{16}", lead="A[KS]IA"),
    EntityRule(SECRET, r"[\w-]{20,}+", lead="(?:gh[opsu]_|sk-|sk_live_|xox[abp]-)"),
    EntityRule(
        SECRET,
        r"""(?=\W{0,8}\w)[^\s"']{6,}+""",
        lead=rf"""{SECRET_LABEL} ?[=:] ?["']""",
    ),
    EntityRule(
        SECRET,
        r"""(?=[^\s"']{0,64}\d)[^\s"']{5,4096}[\p{L}\p{N}]""",
        lead=f"{SECRET_LABEL} ?[=:] ?",
    ),
    EntityRule(SECRET, r"\w{6,}+", lead=f"{SECRET_LABEL}="),
)


def mention_pattern(names: Column) -> Column:
    """Build a per-row regex that matches any of ``RULES`` or any occurrence of the row's ``names``."""
    rules = lit("|".join(rule.pattern for rule in RULES))
    alternatives = concat_ws("|", rules, sort_array(array_distinct(names), asc=False))
    # Most words are lowercase and end at a space or comma; skip them up front to avoid trying every rule.
    return concat(
        lit(WORD_START + r"(?!\p{Ll}*+[ ,](?![=:]))(?:"),
        alternatives,
        lit(")" + WORD_END),
    )


def has_mention(text: Column) -> Column:
    """Return whether ``find_mentions`` would find a mention in the text. The result is never null."""
    no_names = array().cast("array<string>")
    return coalesce(
        rlike(text, mention_pattern(no_names)) | text.rlike(PERSON), lit(False)
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per entity mention in each row's full ``text``. Null and empty texts produce no rows.

    ``doc_id`` and ``checksum`` identify the text, and ``place`` is the mention's index within it. The mention is
    split into ``lead``, ``body`` and ``tail``. ``kind`` and ``entity`` identify the normalized entity: separators
    are stripped from numbers, and addresses and names are lowercased.

    A person name is detected after a title or a known given name. Each word of the name is then treated as an
    entity, including standalone occurrences elsewhere in the same text.
    """
    text = col("text").cast("string")
    full_names = array_join(regexp_extract_all(text, lit(PERSON), 0), " ")
    names = array_except(regexp_extract_all(full_names, lit(NAME), 0), lit(TITLES))
    mentions = posexplode(regexp_extract_all(text, mention_pattern(names), 0)).alias(
        "place", "mention"
    )
    rules = (
        *RULES,
        EntityRule(GIVEN_NAME, "|".join(ALL_GIVEN_NAMES)),
        EntityRule(FAMILY_NAME, "(?s).*"),
    )
    parts = inline(array(coalesce(*(rule.parts(col("mention")) for rule in rules))))
    kind, body = col("kind"), col("body")
    entity = when(kind.isin(*NUMERIC_KINDS), regexp_replace(body, r"\D", "")).when(
        kind.isin(*CASE_INSENSITIVE_KINDS), lower(body)
    )
    return (
        docs.select("doc_id", xxhash64(text).alias("checksum"), text)
        .select("doc_id", "checksum", mentions)
        .select("doc_id", "checksum", "place", parts)
        .withColumn("entity", entity.otherwise(body))
    )
