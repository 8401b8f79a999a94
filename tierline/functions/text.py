"""String cleaning and strict parsing of numbers and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_WHITESPACE_CODE_POINT = 0x3000
_WHITESPACE_CHARS = "".join(
    filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
)

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)\z"
# Matches a field and its trailing comma. Possessive quantifiers prevent a regex stack overflow
# on very long fields.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def strip(text: Column) -> Column:
    """Strip surrounding Unicode whitespace; Spark's ``trim`` keeps tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def title_case(text: Column) -> Column:
    """Capitalise every run of letters: ``d'arn-east 4b`` becomes ``D'Arn-East 4B``.

    ``initcap`` starts a word only after a space, so each run borrows one for the call.
    """
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")


def parse_int(text: Column) -> Column:
    """Parse a plain integer, returning null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a plain decimal number, returning null for ``NaN``, ``Infinity`` and any other text."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes. Fields keep their quotes."""
    quote_aware = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a CSV field and unescape doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def percent_decode(text: Column) -> Column:
    """Decode the ``%XX`` escapes in a file path, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
