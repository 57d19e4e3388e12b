"""Personal data and secrets in text.

Four kinds have a fixed form and are found by expression and checks alone: e-mail
addresses, IP addresses, payment cards and international phone numbers. The other
kinds (access tokens, social security numbers, names) have no sure form. For these,
three labelers vote on every candidate: its shape, a word list, and the text before it.
Expectation-maximisation estimates how reliable each labeler is from how they agree,
without labelled data. The resulting probabilities train a classifier on the
candidates' own features, and that decides.

Candidates are counted by votes and features before anything reaches the driver, so
it sees at most ``2 ** (3 + FEATURES)`` rows for a corpus of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log, prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.llm.text import bind, running
from registry_geo.session import read_table

# A match always starts where a run of its first characters starts, or where the last match ended.
# Saying so, and never giving characters back, keeps the search linear in the text.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

TITLES = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.? "
FIRST_NAMES = ("Anna|Carlos|Carmen|David|Elizabeth|Hans|James|Jean|Jennifer|John|José|Juan|Karl|Klaus|Laura|Linda|Maria|"
               "Marie|Mary|Michael|Patricia|Paul|Peter|Pierre|Robert|Sabine|Sophie|Susan|Thomas|William")
KEY_PREFIXES = r"^(?:AKIA|ASIA|AIza|ghp_|gho_|glpat-|sk-|sk_live_|xox[bap]-)"
KEY_NAMES = r"(?i)(?:token|secret|password|passwd|pwd|api[_ -]?key|access[_ -]?key|auth|bearer)\W{0,5}$"

#: Where to look for the kinds without a sure form.
CANDIDATES = {
    "secret": r"(?<![\p{L}0-9_+/@.-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+",
    "ssn": r"(?<![\p{L}0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}0-9-])",
    "name": rf"(?:(?<=(?<!\p{{L}}){TITLES})\p{{Lu}}\p{{Ll}}++|(?<!\p{{L}})(?:{FIRST_NAMES}))(?: \p{{Lu}}\p{{Ll}}++)++",
}
FEATURES = 7
PIECE = 1024  # code points of a text cut out together
SPAN = "array<struct<kind:string,start:int,end:int>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches as structs of ``start``, ``end`` (code points, end exclusive), ``found`` and ``before``, the text before it."""

    def place(found: Column, gaps: Column) -> Column:
        sizes = F.transform(found, lambda m, i: F.char_length(F.get(gaps, i)) + F.char_length(m))
        return bind(running(sizes, lambda total, n: total + n), lambda ends: F.transform(found, lambda m, i: F.struct(
            (F.get(ends, i) - F.char_length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("found"),
            F.right(F.get(gaps, i), F.lit(24)).alias("before"))))

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda found: F.when(F.size(found) > 0, bind(F.split(text, pattern, -1), lambda gaps: place(found, gaps))))


def fixed_kinds(text: Column) -> dict[str, Column]:
    """Spans of the four kinds of fixed form; matches that fail their check are dropped."""
    digits = lambda m: F.regexp_replace(m["found"], "[^0-9]", "")
    length = lambda m: F.length(digits(m))
    checks = {
        "email": (EMAIL, "@", lambda m: F.lit(True)),
        "ip": (IP, ".", lambda m: m["found"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": (CARD, "", lambda m: length(m).between(16, 19) & F.call_function("luhn_check", digits(m))),
        "phone": (PHONE, "+", lambda m: length(m).between(8, 15)),
    }
    return {kind: spans(kind, F.when(F.contains(text, F.lit(sign)), F.filter(matches(text, pattern), check)))
            for kind, (pattern, sign, check) in checks.items()}


def spans(kind: str, found: Column) -> Column:
    """Matches as structs of kind, start and end; none for null."""
    named = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.coalesce(named, F.array().cast(SPAN))


def votes(kind: str, m: Column) -> Column:
    """One bit per labeler that takes the candidate for real: shape, word list, context."""
    found, before = m["found"], m["before"]
    shape, listed, context = {
        "secret": (found.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_+/-]{20,})$"),
                   found.rlike(KEY_PREFIXES) | before.rlike(KEY_NAMES), before.rlike(r"[=:]\s*[\"']?$")),
        "ssn": (~found.rlike("^(?:000|666|9)|-00-|0000$"), before.rlike(r"(?i)\bssn\W*$"),
                before.rlike(r"(?i)(?:social security|ssn|\bid)\b.{0,12}$")),
        "name": (found.rlike(r"^\S+ \S+( \S+)?$"), found.rlike(rf"^(?:{FIRST_NAMES})\b"), before.rlike(f"{TITLES}$")),
    }[kind]
    return shape.cast("int") + listed.cast("int") * 2 + context.cast("int") * 4


def features(kind: str, m: Column) -> Column:
    """What the classifier sees of a candidate, as bits."""
    found, before = m["found"], m["before"]
    seen = [F.lit(kind == "secret"), F.lit(kind == "ssn"), before.rlike(r"[\"'`]$"), before.rlike(r"[=:]\s*\S?$"),
            F.length(found) >= 32, found.rlike("^[0-9a-fA-F-]+$"), before.rlike(r"[\p{L}_]\W{1,5}$")]
    return sum((bit.cast("int") * (1 << i) for i, bit in enumerate(seen)), F.lit(0))


def labeler_reliability(counts: dict[int, float], rounds: int = 50) -> dict[int, float]:
    """Probability that a candidate is real, by vote pattern, from how often each pattern occurs."""
    real = {v: (v.bit_count() + 0.5) / 4 for v in counts}
    for _ in range(rounds):
        share, right, wrong = 0.0, [0.0] * 3, [0.0] * 3
        yes = sum(counts[v] * real[v] for v in counts)
        no = sum(counts.values()) - yes
        share = (yes + 1) / (yes + no + 2)
        for i in range(3):
            # Priors: a labeler finds most real candidates and rarely votes for others.
            right[i] = (sum(counts[v] * real[v] for v in counts if v >> i & 1) + 7) / (yes + 10)
            wrong[i] = (sum(counts[v] * (1 - real[v]) for v in counts if v >> i & 1) + 1) / (no + 10)
        for v in counts:
            a = share * prod(p if v >> i & 1 else 1 - p for i, p in enumerate(right))
            b = (1 - share) * prod(p if v >> i & 1 else 1 - p for i, p in enumerate(wrong))
            real[v] = a / (a + b)
    return real


def train_classifier(rows: Sequence[tuple[int, int, int]]) -> str:
    """Naive Bayes over feature bits from (features, votes, count) rows: a "1" at each pattern taken for real."""
    by_votes: dict[int, float] = {}
    for _, v, n in rows:
        by_votes[v] = by_votes.get(v, 0) + n
    real = labeler_reliability(by_votes)
    yes = sum(n * real[v] for _, v, n in rows)
    no = sum(n for *_, n in rows) - yes

    def likelihood(total: float, weight) -> list[tuple[float, float]]:
        on = [(sum(weight(v) * n for f, v, n in rows if f >> i & 1) + 1) / (total + 2) for i in range(FEATURES)]
        return [(log(1 - p), log(p)) for p in on]

    good, bad = likelihood(yes, lambda v: real[v]), likelihood(no, lambda v: 1 - real[v])
    start = log(yes + 1) - log(no + 1)
    score = lambda f: start + sum(good[i][f >> i & 1] - bad[i][f >> i & 1] for i in range(FEATURES))
    return "".join("1" if rows and score(f) > 0 else "0" for f in range(1 << FEATURES))


def learn(docs: DataFrame) -> str:
    """The classifier for ``docs``, learnt from all their candidates."""
    none = F.array().cast("array<struct<features:int,votes:int>>")
    describe = lambda kind: lambda m: F.struct(features(kind, m).alias("features"), votes(kind, m).alias("votes"))
    described = F.concat(*[F.coalesce(F.transform(matches(F.col("text"), pattern), describe(kind)), none)
                           for kind, pattern in CANDIDATES.items()])
    counted = docs.select(F.inline(described)).groupBy("features", "votes").count()
    return train_classifier([tuple(r) for r in counted.collect()])


def find_spans(docs: DataFrame, classifier: str, *keep: str) -> DataFrame:
    """``doc_id``, ``keep``, and arrays of spans: ``email``, ``ip``, ``card``, ``phone`` and ``learnt``, for the other kinds.

    A null or empty text has none. Repeated rows come out each time.
    """
    text = F.col("text")
    accepted = lambda kind: lambda m: F.substring(F.lit(classifier), features(kind, m) + 1, F.lit(1)) == "1"
    learnt = F.concat(*[spans(kind, F.filter(matches(text, pattern), accepted(kind))) for kind, pattern in CANDIDATES.items()])
    return docs.select("doc_id", *keep, *[c.alias(kind) for kind, c in fixed_kinds(text).items()], learnt.alias("learnt"))


def cut(pieces: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end`` of a text given in pieces of ``PIECE``, without reading the text before them."""
    first, last = F.floor(start / PIECE).cast("int"), F.floor(end / PIECE).cast("int")
    inside = lambda piece, a, size: F.coalesce(F.substring(F.get(pieces, piece), (a % PIECE + 1).cast("int"), size), F.lit(""))
    return F.when(first == last, inside(first, start, end - start)).otherwise(F.concat(
        inside(first, start, F.lit(PIECE)), F.array_join(F.slice(pieces, first + 2, last - first - 1), ""),
        inside(last, F.lit(0), end % PIECE)))


def redact(text: Column, found: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans are one, of the first's kind."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replaced(pieces: Column, spans: Column, ends: Column) -> Column:
        covered = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))  # by the spans before this one
        parts = F.transform(spans, lambda s, i: F.when(s["start"] < covered(i), "").otherwise(
            F.concat(cut(pieces, covered(i), s["start"]), F.lit("<"), s["kind"], F.lit(">"))))
        return F.concat(F.array_join(parts, ""), cut(pieces, covered(F.size(spans)), F.char_length(text)))

    return F.when(F.size(found) == 0, text).otherwise(
        bind(F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PIECE}}}"), F.lit(0)), lambda pieces: bind(ordered, lambda spans: bind(
            running(F.transform(spans, lambda s: s["end"]), F.greatest), lambda ends: replaced(pieces, spans, ends)))))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    kinds = ("email", "ip", "card", "phone")
    base = F.concat(*kinds)
    return find_spans(docs, learn(docs)).select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.concat(base, "learnt")).alias("spans"))
