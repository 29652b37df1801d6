"""Trimming, parsing, case folding and hashing of feed fields."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020 (space) count as padding. No-break spaces and DEL do not.
PADDING_CHARS = "".join(map(chr, range(0x21)))

# All Unicode decimal digits below U+10000, and their ASCII equivalents.
_UNICODE_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x10000))))
_ASCII_DIGITS = "".join(str(int(digit)) for digit in _UNICODE_DIGITS)


def pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap parsed columns in a generator to block predicate pushdown from filters and joins.

    Spark pushes a filter on a plain column below the projections that compute it. This repeats
    the parsing for every reference to a field, which is several times slower. A filter on a
    generator's output is not pushed down.
    """
    return F.inline(F.array(F.struct(*columns)))


def trim(text: Column) -> Column:
    """Strip padding from both ends.

    Trimming a set of characters is slow and few values need it, so the ends are checked first.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = (text >= "!") & (last_byte >= F.lit(b"!"))
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(PADDING_CHARS)))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing padding, a sign and Unicode digits. Return null if invalid.

    A bare cast would accept values such as "5.0" in some sessions, and incurs the cost of an
    exception for every invalid value. The regex checks avoid both problems.
    """
    is_plain = text.rlike(r"\A[0-9]{1,18}\z")
    is_numeric = text.rlike(r"\A[\x00-\x20]*+[+-]?\p{Nd}++[\x00-\x20]*+\z")
    normalized = F.translate(
        F.btrim(text, F.lit(PADDING_CHARS)), _UNICODE_DIGITS, _ASCII_DIGITS
    )
    return F.when(is_plain, text.cast("bigint")).when(
        is_numeric, normalized.try_cast("bigint")
    )


def parse_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date in year 1 or later. Return null if invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_title(text: Column) -> Column:
    """Uppercase ASCII letters at the start or after a space, and lowercase them elsewhere."""

    def capitalize(word: Column) -> Column:
        initial = F.translate(F.substring(word, 1, 1), ascii_lowercase, ascii_uppercase)
        return F.concat(initial, F.substr(word, F.lit(2)))

    return F.array_join(F.transform(F.split(ascii_lower(text), " "), capitalize), " ")


def byte_hash(text: Column) -> Column:
    """Compute the hash that the default MapReduce partitioner uses for text keys.

    This is a base-31 polynomial hash of the signed UTF-8 bytes, seeded with 1, modulo 2^31.
    """

    def update_hash(acc: Column, hex_byte: Column) -> Column:
        signed_byte = F.pmod(F.conv(hex_byte, 16, 10).cast("bigint") + 128, 256) - 128
        return F.pmod(acc * 31 + signed_byte, 2**31)

    hex_bytes = F.regexp_extract_all(F.hex(text), F.lit(".."), 0)
    return F.aggregate(hex_bytes, F.lit(1).cast("bigint"), update_hash)
