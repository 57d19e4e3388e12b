"""URL filtering by rules indexed under their rarest literal token.

Each rule is a regular expression with the literal tokens that any matching URL
must contain. A rule is filed under the one of its tokens that the fewest URLs
have. URLs are cut into tokens, tokens fetch the rules filed under them, and only
those rules' expressions run.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.session import bounded_broadcast, read_table

#: Site rules: a host with its subdomains, and the start of the path.
SITE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

#: Rules for URLs that no site rule covers: literal tokens and an expression over host and path.
PATTERN_RULES = [
    (["ads"], r"^([^/]*[.-])?ads[.-]", "block"),
    (["adserver"], r"^([^/]*[.-])?adserver[.-]", "block"),
    (["casino"], r"(^|[./_-])casino([./_-]|$)", "block"),
    (["poker"], r"(^|[./_-])poker([./_-]|$)", "block"),
    (["porn"], r"(^|[./_-])porn([./_-]|$)", "block"),
    (["xxx"], r"(^|[./_-])xxx([./_-]|$)", "block"),
    (["torrent"], r"(^|[./_-])torrent([./_-]|$)", "block"),
    (["wp", "login"], r"/wp-login\.php$", "block"),
    (["doubleclick", "net"], r"^([^/]*\.)?doubleclick\.net/", "block"),
]

#: Words that block a URL when they are a whole piece of its host. In a path they may be what a page is about.
HOST_WORDS = {
    "gambling": "bet bets betting bingo blackjack bookmaker bookmakers casino casinos gamble gambling jackpot jackpots lotto "
                "poker roulette slots sportsbook sportsbetting free-spins",
    "pharmacy": "pills viagra cialis levitra kamagra sildenafil tadalafil tramadol xanax valium ambien oxycodone hydrocodone "
                "phentermine cheap-meds cheap-drugs online-pharmacy canadian-pharmacy no-prescription weight-loss",
    "spam": "spam spammer link-farm linkfarm backlinks payday-loan payday-loans quick-loans free-money easy-money get-rich "
            "free-iphone free-gift free-gifts replica-watches fake-watches essay-writing buy-followers warez keygen",
    "adult": "porn porno pornos xxx hentai milf nsfw nudes escort escorts camgirl camgirls sexcam sexcams livesex sexchat "
             "sexshop erotic erotica hookup hookups adult-dating",
    "tracking": "adclick adclicks adnxs adserver adservice adsystem adtrack adtracker clickbank clicktrack clicktracker popads "
                "popunder popunders criteo taboola outbrain googlesyndication googleadservices googletagmanager "
                "google-analytics scorecardresearch tracking-pixel trackingpixel",
}
PATTERN_RULES += [(word.split("-"), rf"^([^/]*[.-])?{word}([./:-]|$)", "block") for words in HOST_WORDS.values() for word in words.split()]

MAX_BROADCAST_RULES = 100_000
RULE_SCHEMA = "rule string, tokens array<string>, pattern string, verdict string, rank int"


def site_rule(rule: str, verdict: str) -> tuple[str, list[str], str, str, int]:
    """A site rule such as ``example.net/en/`` as a row of the rule table; longer rules rank higher."""
    host, _, path = rule.partition("/")
    pattern = rf"^([^/?#]*\.)?{re.escape(host)}/{re.escape(path)}"
    # The path's last piece may be the start of a longer token, so it is no key.
    whole = re.findall(r"[a-z0-9]+", host) + re.findall(r"[a-z0-9]+(?=[^A-Za-z0-9])", path)
    return rule, whole, pattern, verdict, len(rule)


def rule_table(spark: SparkSession) -> DataFrame:
    """The default rules. Pattern rules rank below every site rule."""
    rows = [site_rule(*r) for r in SITE_RULES]
    rows += [(None, tokens, pattern, verdict, 0) for tokens, pattern, verdict in PATTERN_RULES]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower-case letters, and path; both empty without ``://``."""
    found = lambda group: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(found(1), upper, upper.lower()), found(2)


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per distinct (host, path) that a rule fits: the rule of highest rank, and its verdict.

    ``urls`` has ``host`` and ``path``; ``rules`` has the columns of
    ``RULE_SCHEMA``. Ties of rank go to the greater rule text, then to block.
    """
    places = urls.select("host", "path").distinct()
    tokens = places.select(
        "host", "path",
        F.explode(F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"))).alias("token"))

    literals = rules.select(F.explode(F.array_distinct("tokens")).alias("token")).distinct()
    frequency = tokens.join(bounded_broadcast(literals, MAX_BROADCAST_RULES), "token").groupBy("token").count()
    keyed = rules.select("*", F.explode(F.array_distinct("tokens")).alias("token")).join(frequency, "token", "left")
    rarest = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")
    index = keyed.groupBy("pattern", "verdict", "rank", "rule").agg(rarest)

    candidates = tokens.join(bounded_broadcast(index, MAX_BROADCAST_RULES), "token")
    fitting = candidates.where(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    return fitting.groupBy("host", "path").agg(
        F.max(F.struct("rank", "rule", "verdict")).alias("best")).select("host", "path", "best.rule", "best.verdict")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting site rule and verdict of every page; pages that no rule fits are allowed.

    Null URLs and URLs without ``://`` have an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    pages = read_table(spark, tables_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    judged = judge_urls(pages, rule_table(spark))
    return pages.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
