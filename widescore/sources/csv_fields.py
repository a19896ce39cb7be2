"""Column expressions for parsing CSV fields consistently across sources."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Strings treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# Full-match patterns. Spark's casts alone would also accept whitespace padding, "Infinity", "1f" and hexadecimal.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Matches one quoted or unquoted field. Possessive quantifiers avoid deep recursion on long lines.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def null_if_missing(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def parse_integer(field: Column, integer_type: str) -> Column:
    """Parse the field as ``integer_type``, returning null if it is not an integer or is out of range."""
    return when(field.rlike(INTEGER_PATTERN), field.try_cast(integer_type))


def parse_double(field: Column) -> Column:
    """Parse the field as a double, returning null if it is not a decimal number."""
    return when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))


def parse_double_array(fields: Column) -> Column:
    """Parse an array of fields as doubles. A direct cast is strict enough if it has only decimal-number characters."""
    has_only_numeric_chars = array_join(fields, "").rlike(r"\A[0-9.eE+-]*+\z")
    return when(has_only_numeric_chars, fields.try_cast("array<double>")).otherwise(
        transform(fields, parse_double)
    )


def split_fields(line: Column, n_required: int | None = None) -> Column:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed.

    If ``n_required`` is given, fields after the first ``n_required`` may be left unsplit.
    """

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    terminated_line = concat(line, lit(","))
    quoted_fields = transform(
        regexp_extract_all(terminated_line, lit(f"({FIELD_PATTERN}),")), unquote
    )
    bare_fields = split(line, ",", n_required + 1 if n_required else -1)
    return when(~line.contains('"'), bare_fields).when(
        terminated_line.rlike(rf"\A(?:(?:{FIELD_PATTERN}),)++\z"), quoted_fields
    )
