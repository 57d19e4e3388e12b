"""Column expressions shared by the registry jobs.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from registry_geo.schemas import ABROAD_STATE, ACTIVE_STATUS

# A decimal number written with a point: optional sign, digits, optional
# fraction and exponent. Decimal commas, 'NaN', 'Infinity' and type suffixes
# such as '1.5d' are not numbers in the registry's files.
DECIMAL_POINT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer code: optional sign, any leading zeros, and at most 18 digits more, so it fits a long.
INTEGER_PATTERN = r"^[+-]?0*[0-9]{1,18}$"

LARGEST_LONG = 2**63 - 1

# White space at either end, no-break space and control separators of Latin-1 text included.
_EDGE_SPACE = r"^[\s\x1c-\x1f\x85\xa0]+|[\s\x1c-\x1f\x85\xa0]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding white space (tabs and line breaks too, unlike ``trim``)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def digits_only(c: str | Column) -> Column:
    """Keep the ASCII digits; no digit gives '' and null stays null."""
    return F.regexp_replace(col_of(c), "[^0-9]", "")


def zero_pad(c: str | Column, width: int) -> Column:
    """Left-pad with '0' to ``width`` characters, never cutting a longer value."""
    c = col_of(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def compose_cnpj(basico: str | Column, ordem: str | Column, dv: str | Column) -> Column:
    """14-digit establishment id from its root, branch and check digits.

    Parts are padded, not trimmed; a null part makes the whole id null.
    """
    return F.concat(zero_pad(basico, 8), zero_pad(ordem, 4), zero_pad(dv, 2))


def has_check_digits(cnpj: str | Column) -> Column:
    """Whether digits 13 and 14 of a 14-digit identifier follow from the digits before them (modulo 11)."""
    digit = lambda place: F.substring(col_of(cnpj), place, 1).cast("int")

    def check(before: int) -> Column:
        # Weights run from 2 at the last digit up to 9, then from 2 again.
        weighted = [digit(place) * ((before - place) % 8 + 2) for place in range(1, before + 1)]
        rest = reduce(Column.__add__, weighted) % 11
        return F.when(rest < 2, 0).otherwise(11 - rest)

    return (digit(13) == check(12)) & (digit(14) == check(13))


def cnpj_root(key: str | Column) -> Column:
    """Company root of a 14-digit key: its first 8 digits."""
    return zero_pad(F.substring(col_of(key), 1, 8), 8)


def normalize_cep(c: str | Column) -> Column:
    """Postal code as 8 digits: digits only, padded, never cut; null stays null."""
    return zero_pad(digits_only(c), 8)


def is_active(status: str | Column = "SITUACAO_CADASTRAL") -> Column:
    """Active establishments carry the status text '02' exactly.

    A plain equality, so a filter on it reaches the Parquet scan; a null
    status gives null, which filters and ``count_if`` treat as false.
    """
    return col_of(status) == F.lit(ACTIVE_STATUS)


def state_key(uf: str | Column = "UF") -> Column:
    """Routing key of a state: stripped and upper-cased; the stored value is kept."""
    return F.upper(strip(uf))


def geocodable_state(key: str | Column) -> Column:
    """True for a state key that may be geocoded at all (not null, not abroad)."""
    key = col_of(key)
    return key.isNotNull() & (key != F.lit(ABROAD_STATE))


def parse_integer(c: str | Column) -> Column:
    """Integer read of a text code ('0643' is 643); anything else is null."""
    s = strip(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.cast("long"))


def house_number(c: str | Column) -> Column:
    """House number of a text of digits; one beyond a long counts as the largest long, so it still matches."""
    s = col_of(c)
    return F.when(s.rlike("^[0-9]+$"), F.coalesce(s.try_cast("long"), F.lit(LARGEST_LONG)))


def parse_decimal(c: str | Column) -> Column:
    """Text read as a decimal number with a point; anything unreadable is null."""
    s = col_of(c)
    return F.when(s.rlike(DECIMAL_POINT_PATTERN), s.cast("double"))


def decimal_of(c: str | Column, dtype: DataType) -> Column:
    """Coordinate value of a column of any physical type, NaN read as null."""
    c = col_of(c)
    if isinstance(dtype, StringType):
        return parse_decimal(c)
    value = c.cast("double")
    return F.when(~F.isnan(value), value)


def integer_text_of(c: str | Column, dtype: DataType) -> Column:
    """Text of a code column of any physical type.

    A number becomes the decimal text of its integer, so a floating 79002000.0
    reads as '79002000' rather than '7.9002E7'.
    """
    c = col_of(c)
    if isinstance(dtype, NumericType):
        return c.cast("long").cast("string")
    return c.cast("string")


def address_text(*parts: str | Column) -> Column:
    """Search text of an address: parts stripped, blanks dropped, joined by a space."""
    arr = F.array(*[strip(col_of(p)) for p in parts])
    return F.array_join(F.filter(arr, lambda x: x.isNotNull() & (x != F.lit(""))), " ")


def non_blank(c: str | Column) -> Column:
    """The stripped value, or null when it is empty."""
    s = strip(c)
    return F.when(s != F.lit(""), s)


def output_label(name: str | Column, ibge: str | Column) -> Column:
    """Partition label of a municipality: spaces to '_', '/' to '-', accents kept."""
    return F.concat(
        F.lit("ESTAB_"), F.translate(col_of(name), " /", "_-"), F.lit("_"),
        col_of(ibge).cast("string"),
    )


def first_hit(body: str | Column, status: str | Column) -> Column:
    """Coordinates of the first hit of a search reply, as a (lat, lon) struct.

    Only a 200 reply whose body is a JSON array counts; a malformed body, an
    empty array or an unreadable value gives nulls.
    """
    hits = F.from_json(col_of(body), "array<struct<lat:string,lon:string>>", {"allowSingleQuotes": "false"})
    first = F.try_element_at(hits, F.lit(1))
    # The lenient reader also takes a lone object, and an array with text after it.
    is_array = col_of(body).rlike(r"^\s*\[(?s:.*)\]\s*$") & F.try_parse_json(col_of(body)).isNotNull()
    ok = (col_of(status) == F.lit(200)) & is_array
    lat = parse_decimal(first.getField("lat"))
    lon = parse_decimal(first.getField("lon"))
    both = lat.isNotNull() & lon.isNotNull()
    return F.struct(
        F.when(ok & both, lat).alias("LATITUDE"),
        F.when(ok & both, lon).alias("LONGITUDE"),
    )


def southern_western(lat: str | Column, lon: str | Column) -> Column:
    """Default acceptance test of a geocoder hit: both coordinates below zero."""
    return F.coalesce((col_of(lat) < 0) & (col_of(lon) < 0), F.lit(False))
