"""The geocoding cascade: exact address, nearest house number, stored search replies.

Rows are normalised establishments (see ``cleaning.normalize_establishments``).
Each stage fills only rows still without coordinates, and every input row
comes out exactly once with the stage that placed it in ``MATCH_STAGE``.

Three coordinate scopes are supported, each a column named ``_SCOPE`` on both
the rows and the points:

* by state: rows use their state key, points their state;
* by state limited to the municipalities the rows name;
* by municipality: rows use the IBGE code they were selected for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_geo.functions import (
    address_text,
    first_hit,
    geocodable_state,
    non_blank,
    southern_western,
    state_key,
)
from registry_geo.operators.cleaning import one_point_per_address, valid_points
from registry_geo.operators.matching import attach_address_matches, spread_key
from registry_geo.schemas import (
    KEPT_ESTABLISHMENT_COLUMNS,
    STAGE_EXACT,
    STAGE_FALLBACK,
    STAGE_NEAREST,
    STAGE_NONE,
)
from registry_geo.session import bounded_broadcast, stored

SCOPE = "_SCOPE"
ROW_SALT = ["CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV"]

# Distinct states of the coordinate table: one per federative unit, so the
# list is tiny; it is broadcast after a size check.
MAX_POINT_STATES = 10_000

# (state, municipality) pairs named by the rows: at most one per crosswalk
# municipality and state spelling. Up to this many, they are broadcast.
MAX_MUNICIPALITY_PAIRS = 100_000

# Stored search replies accumulate at the search service's rate limit (about
# one request a second), so the table stays small next to the registry. Up to
# this many reply rows, the accepted hits are broadcast to the row joins and
# no row is shuffled for the fallback; beyond it both joins stay shuffle joins.
MAX_BROADCAST_REPLIES = 500_000

Accept = Callable[[Column, Column], Column]


def point_states(address_points: DataFrame) -> DataFrame:
    """States that have at least one coordinate row, cleaned or not."""
    return address_points.select(F.col("UF").alias("_PS")).where(F.col("_PS").isNotNull()).distinct()


def with_state_eligibility(rows: DataFrame, address_points: DataFrame) -> DataFrame:
    """Add ``_SCOPE`` (the state key) and ``_ELIGIBLE``.

    A row is eligible when its key is not null, not abroad, and some
    coordinate row carries that state.
    """
    states = bounded_broadcast(point_states(address_points), MAX_POINT_STATES)
    keyed = rows.withColumn(SCOPE, state_key("UF"))
    out = keyed.join(states, F.col(SCOPE) == F.col("_PS"), "left")
    return out.withColumn(
        "_ELIGIBLE", F.coalesce(geocodable_state(SCOPE) & F.col("_PS").isNotNull(), F.lit(False))
    ).drop("_PS")


def state_points(address_points: DataFrame) -> DataFrame:
    """Clean points scoped by their state, one per (state, CEP, number text)."""
    pts = valid_points(
        address_points.select(F.col("UF").alias(SCOPE), "CEP", "NUM_ENDERECO", "LATITUDE", "LONGITUDE")
    )
    return one_point_per_address(pts, [SCOPE])


def municipality_limited_points(address_points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Points of each state limited to the municipalities in ``pairs`` (UF, IBGE).

    A state absent from ``pairs`` keeps all its points. The limit applies
    before one point per address is kept, since a postal code can span two
    municipalities.
    """
    allowed = pairs.select(F.col("UF").alias("_AU"), F.col("IBGE").alias("_AI"), F.lit(True).alias("_IN"))
    limited_states = pairs.select(F.col("UF").alias("_LU")).distinct()
    # Pairs name crosswalk municipalities, a few thousand in practice; once
    # proven small, both lists are broadcast so the points are not shuffled.
    if pairs.limit(MAX_MUNICIPALITY_PAIRS + 1).count() <= MAX_MUNICIPALITY_PAIRS:
        allowed, limited_states = F.broadcast(allowed), F.broadcast(limited_states)
    pts = (
        address_points
        .join(limited_states, F.col("UF") == F.col("_LU"), "left")
        .join(allowed, (F.col("UF") == F.col("_AU")) & (F.col("COD_MUNICIPIO") == F.col("_AI")), "left")
        .where(F.col("_LU").isNull() | F.col("_IN").isNotNull())
    )
    return state_points(pts)


def municipality_points(address_points: DataFrame, selection: DataFrame) -> DataFrame:
    """Points of each selected municipality: its crosswalk state and its IBGE code."""
    sel = F.broadcast(selection.select(F.col("UF").alias("_SU"), F.col("IBGE").alias("_SI")))
    pts = (
        address_points.join(sel, (F.col("UF") == F.col("_SU")) & (F.col("COD_MUNICIPIO") == F.col("_SI")), "inner")
        .select(F.col("_SI").alias(SCOPE), "CEP", "NUM_ENDERECO", "LATITUDE", "LONGITUDE")
    )
    return one_point_per_address(valid_points(pts), [SCOPE])


def match_stage(rows: DataFrame) -> DataFrame:
    """Settle exact and nearest results into LATITUDE, LONGITUDE and MATCH_STAGE."""
    exact = F.col("EXACT_LATITUDE").isNotNull()
    near = F.col("NEAR_LATITUDE").isNotNull()
    return rows.withColumns({
        "LATITUDE": F.when(exact, F.col("EXACT_LATITUDE")).otherwise(F.col("NEAR_LATITUDE")),
        "LONGITUDE": F.when(exact, F.col("EXACT_LONGITUDE")).otherwise(F.col("NEAR_LONGITUDE")),
        "MATCH_STAGE": F.when(exact, F.lit(STAGE_EXACT)).when(near, F.lit(STAGE_NEAREST))
                        .otherwise(F.lit(STAGE_NONE)),
    })


def address_query() -> Column:
    """Search text of a row's address: street type, street, number, district, state, country."""
    return address_text("TIPO_LOGRADOURO", "LOGRADOURO", "NUMERO", "BAIRRO", "UF", F.lit("Brasil"))


def name_query() -> Column:
    """Search text of a row's trade name; null when blank."""
    return non_blank("NOME_FANTASIA")


def parse_replies(replies: DataFrame, accept: Accept = southern_western) -> DataFrame:
    """One row per query: first hit's coordinates and whether they are accepted."""
    one = replies.groupBy("query").agg(F.min(F.struct("status", "body")).alias("_r"))
    hit = first_hit(F.col("_r.body"), F.col("_r.status"))
    return one.select(
        "query",
        hit.getField("LATITUDE").alias("LATITUDE"),
        hit.getField("LONGITUDE").alias("LONGITUDE"),
    ).withColumn("accepted", accept(F.col("LATITUDE"), F.col("LONGITUDE")))


def fill_from_replies(rows: DataFrame, replies: DataFrame, need: Column,
                      accept: Accept = southern_western) -> DataFrame:
    """Add FB_LATITUDE, FB_LONGITUDE and FB_QUERY from stored search replies.

    Rows where ``need`` holds look up their address text, then their name
    text; the first with an accepted reply wins. Other rows get nulls. The
    two lookups are joins on text: broadcast when the replies are proven
    small, else shuffle joins where rows that need no lookup carry a spread
    key so they do not pile up in one partition.
    """
    hits = stored(parse_replies(replies, accept).where("accepted").select("query", "LATITUDE", "LONGITUDE"), "hits")
    by_address = hits.select(F.col("query").alias("_AK"),
                             F.struct(F.col("query").alias("Q"), "LATITUDE", "LONGITUDE").alias("_AH"))
    by_name = hits.select(F.col("query").alias("_NK"),
                          F.struct(F.col("query").alias("Q"), "LATITUDE", "LONGITUDE").alias("_NH"))
    # Hits are at most one per reply row, so bounding the replies bounds them.
    if replies.limit(MAX_BROADCAST_REPLIES + 1).count() <= MAX_BROADCAST_REPLIES:
        by_address, by_name = F.broadcast(by_address), F.broadcast(by_name)
    r = rows.withColumns({
        "_NEED": F.coalesce(need, F.lit(False)),
        "_AQ": address_query(),
        "_NQ": name_query(),
    })
    r = r.withColumn("_AJ", spread_key(F.col("_NEED"), F.col("_AQ"), ROW_SALT))
    r = r.join(by_address, F.col("_NEED") & (F.col("_AJ") == F.col("_AK")), "left")
    need_name = F.col("_NEED") & F.col("_AH").isNull() & F.col("_NQ").isNotNull()
    r = r.withColumn("_NEED2", need_name).withColumn("_NJ", spread_key(F.col("_NEED2"), F.col("_NQ"), ROW_SALT))
    r = r.join(by_name, F.col("_NEED2") & (F.col("_NJ") == F.col("_NK")), "left")
    hit = F.coalesce(F.col("_AH"), F.col("_NH"))
    return r.withColumns({
        "FB_LATITUDE": hit.getField("LATITUDE"),
        "FB_LONGITUDE": hit.getField("LONGITUDE"),
        "FB_QUERY": hit.getField("Q"),
    }).drop("_NEED", "_AQ", "_NQ", "_AJ", "_AK", "_AH", "_NEED2", "_NJ", "_NK", "_NH")


def apply_fallback(rows: DataFrame, replies: DataFrame, need: Column,
                   accept: Accept = southern_western) -> DataFrame:
    """Fill rows from stored replies where ``need`` holds and record stage 'fallback'."""
    filled = fill_from_replies(rows, replies, need, accept)
    got = F.col("FB_LATITUDE").isNotNull()
    return filled.withColumns({
        "LATITUDE": F.when(got, F.col("FB_LATITUDE")).otherwise(F.col("LATITUDE")),
        "LONGITUDE": F.when(got, F.col("FB_LONGITUDE")).otherwise(F.col("LONGITUDE")),
        "MATCH_STAGE": F.when(got, F.lit(STAGE_FALLBACK)).otherwise(F.col("MATCH_STAGE")),
    })


def geocode_with_points(rows: DataFrame, points: DataFrame, eligible: Column,
                        replies: DataFrame | None = None,
                        accept: Accept = southern_western) -> DataFrame:
    """Run the stages over rows that carry ``_SCOPE``, against scoped points.

    Rows where ``eligible`` is false skip every stage. The fallback stage runs
    only when ``replies`` is given. Adds LATITUDE, LONGITUDE, MATCH_STAGE,
    MATCHED_NUMBER and the per-stage columns EXACT_*, NEAR_*, FB_*.
    """
    r = rows.withColumn("_ELIG", F.coalesce(eligible, F.lit(False)))
    matched = match_stage(attach_address_matches(r, points, SCOPE, F.col("_ELIG"), ROW_SALT))
    if replies is None:
        return matched.drop("_ELIG")
    need = F.col("_ELIG") & (F.col("MATCH_STAGE") == F.lit(STAGE_NONE))
    return apply_fallback(matched, replies, need, accept).drop("_ELIG")


def exact_by_state_key(rows: DataFrame, address_points: DataFrame) -> DataFrame:
    """Every row with EXACT_LATITUDE and EXACT_LONGITUDE of the point at its very address, or nulls.

    One join on state, postal code and number text; the windows of the nearest
    match take no part.
    """
    points = state_points(address_points).select(
        F.col(SCOPE).alias("_PS"), F.col("CEP").alias("_PC"), F.col("NUM_ENDERECO").alias("_PN"),
        F.col("LATITUDE").alias("EXACT_LATITUDE"), F.col("LONGITUDE").alias("EXACT_LONGITUDE"))
    usable = geocodable_state(SCOPE) & F.col("CEP").isNotNull() & (F.length("NUMERO") > 0)
    keyed = rows.withColumn(SCOPE, state_key("UF"))
    keyed = keyed.withColumn("_JC", spread_key(F.coalesce(usable, F.lit(False)), F.col("CEP"), ROW_SALT))
    return keyed.join(points, (F.col("_JC") == F.col("_PC")) & (F.col("NUMERO") == F.col("_PN"))
                      & (F.col(SCOPE) == F.col("_PS")), "left").drop("_JC", "_PS", "_PC", "_PN")


def geocode_by_state_key(rows: DataFrame, address_points: DataFrame,
                         replies: DataFrame | None = None,
                         accept: Accept = southern_western) -> DataFrame:
    """Cascade with each row matched against all points of its state."""
    keyed = with_state_eligibility(rows, address_points)
    return geocode_with_points(keyed, state_points(address_points), F.col("_ELIGIBLE"), replies, accept)


def geocode_by_state_municipalities(rows: DataFrame, address_points: DataFrame, pairs: DataFrame,
                                    replies: DataFrame | None = None,
                                    accept: Accept = southern_western) -> DataFrame:
    """Cascade with each state's points limited to the municipalities in ``pairs``."""
    keyed = with_state_eligibility(rows, address_points)
    points = municipality_limited_points(address_points, pairs)
    return geocode_with_points(keyed, points, F.col("_ELIGIBLE"), replies, accept)


def geocode_by_municipality(rows: DataFrame, address_points: DataFrame, selection: DataFrame,
                            replies: DataFrame | None = None,
                            accept: Accept = southern_western) -> DataFrame:
    """Cascade with rows tagged IBGE matched only against their municipality's points."""
    keyed = rows.withColumn(SCOPE, F.col("IBGE"))
    points = municipality_points(address_points, selection)
    return geocode_with_points(keyed, points, F.lit(True), replies, accept)


OUTPUT_COLUMNS = [*KEPT_ESTABLISHMENT_COLUMNS, "CNPJ", "LATITUDE", "LONGITUDE", "MATCH_STAGE"]


def enriched(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project a geocoded frame to the output layout."""
    return df.select(*OUTPUT_COLUMNS, *extra)
