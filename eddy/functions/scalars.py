"""Column expressions shared by the operators. All run JVM-side in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"

# Separators that cut a text line into words: space, tab, carriage return, line feed.
WORD_SEPARATORS = "[ \\t\\r\\n]+"


def _hex2(c: Column) -> Column:
    return F.lpad(F.hex(c), 2, "0")


def _continuation(c: Column) -> Column:
    """A UTF-8 continuation byte carrying the low six bits of ``c``."""
    return _hex2(F.lit(0x80).bitwiseOR(c.bitwiseAND(F.lit(0x3F))))


def codepoint_char(cp: Column) -> Column:
    """The character for a Unicode code point, or U+FFFD when it is not one.

    Valid code points are 0 to 0x10FFFF minus the surrogates 0xD800-0xDFFF.
    The UTF-8 bytes are assembled arithmetically and decoded, so characters
    above U+FFFF (emoji) and control characters come out whole; Spark's
    ``chr`` would wrap at 256.
    """
    c = cp.cast("long")
    hx = (
        F.when(c < 0x80, _hex2(c))
        .when(c < 0x800, F.concat(_hex2(F.lit(0xC0).bitwiseOR(F.shiftright(c, 6))), _continuation(c)))
        .when(
            c < 0x10000,
            F.concat(
                _hex2(F.lit(0xE0).bitwiseOR(F.shiftright(c, 12))),
                _continuation(F.shiftright(c, 6)),
                _continuation(c),
            ),
        )
        .otherwise(
            F.concat(
                _hex2(F.lit(0xF0).bitwiseOR(F.shiftright(c, 18))),
                _continuation(F.shiftright(c, 12)),
                _continuation(F.shiftright(c, 6)),
                _continuation(c),
            )
        )
    )
    valid = c.between(0, 0x10FFFF) & ~c.between(0xD800, 0xDFFF)
    return F.when(valid, F.decode(F.unhex(hx), "UTF-8")).otherwise(F.lit(REPLACEMENT_CHAR))


def words(line: Column) -> Column:
    """Array of the non-empty pieces of ``line`` between separators."""
    return F.filter(F.split(line, WORD_SEPARATORS), lambda w: w != "")


def is_even(value: Column) -> Column:
    """Remainder 0 on division by 2; null stays null, so filters drop it."""
    return value % 2 == 0


def exact_product(values: Column) -> Column:
    """Product of the non-null array elements as BIGINT, failing on overflow.

    Null for an array without non-null elements. ``try_multiply`` turns an
    overflow into null, which is then raised as an error instead of wrapping.
    """
    vals = F.filter(values, lambda x: x.isNotNull())
    prod = F.aggregate(
        vals,
        F.struct(F.lit(1).cast("long").alias("p"), F.lit(False).alias("o")),
        lambda acc, x: F.struct(
            F.coalesce(F.try_multiply(acc["p"], x.cast("long")), F.lit(0).cast("long")).alias("p"),
            (acc["o"] | F.try_multiply(acc["p"], x.cast("long")).isNull()).alias("o"),
        ),
    )
    return (
        F.when(F.size(vals) == 0, F.lit(None).cast("long"))
        .when(prod["o"], F.raise_error(F.lit("product overflows BIGINT")).cast("long"))
        .otherwise(prod["p"])
    )


def decimal_text(value: Column) -> Column:
    """Plain decimal text of an integer: a minus sign for negatives, no separators."""
    return value.cast("long").cast("string")


def millis_of(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC of a timestamp (also one without a time zone)."""
    return F.unix_millis(ts.cast("timestamp"))
