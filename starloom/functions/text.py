"""Text expressions: identifier cleanup, postcode normalisation, addresses,
whole-number parsing and code decoders.  All are native Spark expressions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.util import as_col

# Blank characters removed from both ends of a postcode.
POSTCODE_BLANKS = " \t\r\n"

# Property type codes of the price-paid file and their names.
PROPERTY_TYPES = {"D": "detached", "S": "semi-detached", "T": "terraced", "F": "flat", "O": "other"}

# First letter of a country code and the country it stands for.
COUNTRIES = {"E": "England", "W": "Wales", "S": "Scotland", "N": "Northern Ireland"}


def strip_braces(c) -> Column:
    """Remove '}' and then '{' from both ends: '{ABC}' -> 'ABC'."""
    return F.btrim(F.btrim(as_col(c), F.lit("}")), F.lit("{"))


def normalise_postcode(c) -> Column:
    """Trim blanks, tabs and line breaks at the ends, drop inner spaces, upper-case."""
    return F.upper(F.replace(F.btrim(as_col(c), F.lit(POSTCODE_BLANKS)), F.lit(" "), F.lit("")))


def compose_address(street="street", paon="paon", saon="saon",
                    null_text: str | None = None) -> Column:
    """'street; paon' plus '; saon' when the flat is neither null nor empty.

    Null parts are skipped; with ``null_text`` they are printed as that text
    instead, which reproduces loads that wrote a placeholder for them.
    """
    street, paon, saon = as_col(street), as_col(paon), as_col(saon)
    if null_text is not None:
        street = F.coalesce(street, F.lit(null_text))
        paon = F.coalesce(paon, F.lit(null_text))
    return F.concat_ws("; ", street, paon, F.when(saon != "", saon))


def whole_number(c) -> Column:
    """Text to an integer, flooring a fractional number; null when not a number.

    Scientific notation such as '1.5E+3' is a number; 'NaN' and '1d' are not.
    """
    text = F.btrim(as_col(c))
    plain = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text)
    return F.floor(plain.try_cast("double")).try_cast("int")


def whole_long(c) -> Column:
    """Like ``whole_number`` but 64-bit, for epoch values written as text."""
    return F.floor(F.btrim(as_col(c)).try_cast("double")).try_cast("bigint")


def is_whole_number(c) -> Column:
    """True when the text is an optional sign followed by digits only."""
    return as_col(c).rlike(r"^[+-]?[0-9]+\z")


def round_half_up(c) -> Column:
    """Round a double to a whole number, halves away from zero."""
    return F.round(as_col(c), 0)


def _decode(c: Column, mapping: dict[str, str]) -> Column:
    out = None
    for code, name in mapping.items():
        out = F.when(c == code, F.lit(name)) if out is None else out.when(c == code, F.lit(name))
    return out


def decode_property_type(c) -> Column:
    """D, S, T, F, O to detached, semi-detached, terraced, flat, other; else null."""
    return _decode(as_col(c), PROPERTY_TYPES)


def decode_new_build(c) -> Column:
    """'Y' is a new build; anything else, null included, is not."""
    return F.coalesce(as_col(c) == F.lit("Y"), F.lit(False))


def decode_tenure(c) -> Column:
    """'F' is freehold; anything else, null included, is leasehold."""
    return F.when(as_col(c) == F.lit("F"), F.lit("freehold")).otherwise(F.lit("leasehold"))


def decode_country(c) -> Column:
    """Country name from the first letter of a country code; else null."""
    return _decode(F.substring(as_col(c), 1, 1), COUNTRIES)


def hash_key(session_id, start_time) -> Column:
    """MD5 hex of the session id text followed by the whole-second start time.

    Null when either part is null.  Two plays of one session within one
    second share the key.
    """
    return F.md5(F.concat(as_col(session_id).cast("string"),
                          F.date_format(as_col(start_time), "yyyy-MM-dd HH:mm:ss")))
