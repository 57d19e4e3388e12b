"""Row filters and normalisation of establishments, coordinates and key lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_geo.functions import (
    compose_cnpj,
    decimal_of,
    digits_only,
    integer_text_of,
    is_active,
    normalize_cep,
)
from registry_geo.schemas import KEPT_ESTABLISHMENT_COLUMNS
from registry_geo.session import stored


def active(df: DataFrame) -> DataFrame:
    """Keep active establishments: status text exactly '02'."""
    return df.where(is_active("SITUACAO_CADASTRAL"))


def kept_columns(df: DataFrame, leading: tuple[str, ...] = ()) -> DataFrame:
    """Project to the 21 kept establishment columns, after ``leading`` ones."""
    return df.select(*leading, *KEPT_ESTABLISHMENT_COLUMNS)


def latest(df: DataFrame, column: str = "snapshot") -> DataFrame:
    """Rows of the greatest value of ``column``.

    The greatest value is a scalar subquery, so the plan stays lazy and the
    comparison reaches the scan as a runtime filter.
    """
    greatest = df.select(F.max(column)).scalar()
    return df.where(F.col(column) == greatest)


def normalize_establishments(df: DataFrame) -> DataFrame:
    """Normalise postal code and house number, add the CNPJ and empty coordinates."""
    return df.withColumns({
        "CEP": normalize_cep("CEP"),
        "NUMERO": digits_only("NUMERO"),
        "CNPJ": compose_cnpj("CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV"),
        "LATITUDE": F.lit(None).cast("double"),
        "LONGITUDE": F.lit(None).cast("double"),
    })


def normalize_points(points: DataFrame) -> DataFrame:
    """Bring coordinate rows to text codes and decimal coordinates.

    CEP becomes 8 digits; the house number its digits; coordinates a double,
    with unreadable text, decimal commas and NaN read as null. Works for any
    physical type of the source columns.
    """
    types = dict((f.name, f.dataType) for f in points.schema.fields)
    return points.withColumns({
        "CEP": normalize_cep(integer_text_of("CEP", types["CEP"])),
        "NUM_ENDERECO": digits_only(integer_text_of("NUM_ENDERECO", types["NUM_ENDERECO"])),
        "LATITUDE": decimal_of("LATITUDE", types["LATITUDE"]),
        "LONGITUDE": decimal_of("LONGITUDE", types["LONGITUDE"]),
    })


def prepared_points(address_points: DataFrame) -> DataFrame:
    """The columns that geocoding reads, normalised and stored once for several outputs.

    Points that can't be used stay, since they still tell which states have points.
    """
    columns = address_points.select("UF", "COD_MUNICIPIO", "CEP", "NUM_ENDERECO", "LATITUDE", "LONGITUDE")
    return stored(normalize_points(columns), "points")


def valid_point() -> F.Column:
    """A usable point has a non-empty number and both coordinates."""
    return (
        F.col("NUM_ENDERECO").isNotNull() & (F.length("NUM_ENDERECO") > 0)
        & F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
    )


def valid_points(points: DataFrame) -> DataFrame:
    """Normalised points with a number and both coordinates."""
    return normalize_points(points).where(valid_point())


def one_point_per_address(points: DataFrame, scope: list[str]) -> DataFrame:
    """One point per (scope, CEP, number text): the smallest latitude, then longitude.

    The aggregation combines on the map side, so repeated addresses collapse
    before the shuffle.
    """
    keys = [*scope, "CEP", "NUM_ENDERECO"]
    return (
        points.groupBy(*keys)
        .agg(F.min(F.struct("LATITUDE", "LONGITUDE")).alias("_point"))
        .select(*keys, F.col("_point.LATITUDE").alias("LATITUDE"),
                F.col("_point.LONGITUDE").alias("LONGITUDE"))
    )


def clean_coordinates(address_points: DataFrame) -> DataFrame:
    """Valid points reduced to one per state, postal code and number text."""
    pts = valid_points(address_points.select("UF", "CEP", "NUM_ENDERECO", "LATITUDE", "LONGITUDE"))
    return one_point_per_address(pts, ["UF"])


def active_sheet_first_column(key_cells: DataFrame) -> DataFrame:
    """Non-empty cells of column 1 of each workbook's active sheet."""
    return key_cells.where(
        F.col("active") & (F.col("col_no") == 1) & F.col("value").isNotNull()
    )


def key_of(value: str = "value") -> F.Column:
    """The 14-digit key of a cell, or null when its digits are not exactly 14."""
    d = digits_only(value)
    return F.when(F.length(d) == 14, d)


def clean_key_list(cells: DataFrame, value: str = "value") -> DataFrame:
    """Distinct 14-digit identifiers found in cell values."""
    return cells.select(key_of(value).alias("CNPJ")).where(F.col("CNPJ").isNotNull()).distinct()
