"""Spark scans of the registry's text files: positional CSV and the crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.functions.columns import INTEGER_PATTERN, strip
from registry_geo.schemas import CROSSWALK_COLUMNS, string_schema

# Spark's name for Latin-1; it does not accept the alias 'latin1'.
LATIN_1 = "ISO-8859-1"


def scan_positional_csv(spark: SparkSession, path: str, columns: list[str],
                        multiline: bool = True, encoding: str = LATIN_1) -> DataFrame:
    """Headerless ';'-separated records read by position into string columns.

    Empty fields are null, short records padded with nulls, surplus fields cut.
    Quotes are doubled inside quoted fields and a backslash is an ordinary
    character. ``multiline`` lets quoted fields hold line breaks; it makes
    each file one task, so turn it off for large files known to have none.
    """
    df = (
        spark.read.schema(string_schema(columns))
        .option("sep", ";").option("header", "false").option("encoding", encoding)
        .option("quote", '"').option("escape", '"').option("multiLine", str(multiline).lower())
        .option("mode", "PERMISSIVE").option("enforceSchema", "true")
        .csv(path)
    )
    return df.select([F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])


class CrosswalkError(ValueError):
    """A crosswalk code is not an integer."""


def strict_long(c: str) -> F.Column:
    """Strict integer parse: anything else, also nothing, fails the job."""
    s = strip(c)
    problem = F.concat(F.lit(f"crosswalk {c} is not an integer: "), F.coalesce(c, F.lit("empty")))
    return F.when(s.rlike(INTEGER_PATTERN), s.cast("long")).otherwise(F.raise_error(problem).cast("long"))


def scan_crosswalk(spark: SparkSession, path: str, encoding: str = LATIN_1) -> DataFrame:
    """Municipality crosswalk: Latin-1 ';' text with a header that is ignored.

    Columns are taken by position and named SIAFI, IBGE, MUNICIPIO_NOME, UF;
    the codes must be integers.
    """
    raw = (
        spark.read.schema(string_schema(CROSSWALK_COLUMNS))
        .option("sep", ";").option("header", "true").option("encoding", encoding)
        .option("quote", '"').option("escape", '"').option("enforceSchema", "true")
        .csv(path)
    )
    return raw.select(
        strict_long("SIAFI").alias("SIAFI"), strict_long("IBGE").alias("IBGE"),
        "MUNICIPIO_NOME", "UF",
    )
