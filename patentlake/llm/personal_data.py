"""Find and redact personal data by labelers that vote, without labelled examples.

Patterns propose spans: e-mail addresses, IP addresses, card numbers and international phone
numbers, and two looser kinds, local phone numbers and secrets such as access tokens.  Each
span gets votes: does its form pass a validity test, do words near it come from a gazetteer of
contact and credential words, does it stand alone, is it introduced by a sign such as ``=``?
Expectation-maximisation estimates how reliable each labeler is from how they agree, over all
documents.  The resulting probabilities train a logistic classifier of spans.

Valid spans of the four base kinds always count.  Spans of the looser kinds count if the
classifier accepts them.  Texts are only read by SQL functions; the driver sees one row for each
combination of kind and votes, of which there are at most ``6 * 2**4``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from math import exp, log
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlake.runtime import work_dir

#: Kinds in the order in which spans are listed.  Repetitions are possessive and matches start
#: where a run of their characters starts, so that no text takes more than linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9+.() -])(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9-])",
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
}
BASE_KINDS = ("email", "ip", "card", "phone")
GAZETTEER = (
    "access", "address", "api", "auth", "call", "card", "contact", "fax", "host", "key", "login",
    "mail", "mobile", "passwd", "password", "phone", "pin", "secret", "server", "tel", "token",
)
LABELERS = ("valid", "named", "alone", "introduced")
CONTEXT = 24
#: Characters read to take a part out of a text.
BLOCK = 1024


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Every place of an array joined with all places before it, as in running totals.

    Each step doubles how far back a place reaches, so long arrays take few steps.
    """

    def step(so_far: Column, power: Column) -> Column:
        back = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            so_far, lambda value, at: F.when(at >= back, join(F.get(so_far, at - back), value)).otherwise(value)
        )

    powers = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int"))
    return F.when(F.size(values) > 0, F.aggregate(powers, values, step)).otherwise(values)


def in_blocks(text: Column) -> Column:
    """The text in blocks of equal length, from which ``cut`` takes parts without reading the rest."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def cut(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` up to ``end`` of a text in blocks."""
    first = F.floor(start / BLOCK).cast("int")
    held = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
    return F.substr(F.array_join(held, ""), start - first * BLOCK + 1, F.greatest(end - start, F.lit(0)))


def steps(text: Column, found: Column, pattern: str) -> Column:
    """How far each of ``found``, all matches of a pattern in order, ends after the one before it."""
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    lengths = F.zip_with(between, found, lambda gap, value: F.length(gap) + F.length(value))
    return F.when(F.size(found) > 0, lengths).otherwise(F.array().cast("array<int>"))


def passes_luhn(digits: Column) -> Column:
    """Whether a text of digits passes the check-digit test of card numbers."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The validity test of each kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return value.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "secret":
        return value.rlike("[0-9].*[0-9].*[0-9]") & value.rlike("[A-Za-z].*[A-Za-z]")
    return F.lit(True)


def proposals(df: DataFrame, text: Column) -> DataFrame:
    """Add ``__spans``: every match of every pattern with its kind and its labelers' votes."""
    own = "__found_"
    df = df.withColumn(own + "text", F.coalesce(text, F.lit("")))
    body, blocks = F.col(own + "text"), F.col(own + "blocks")
    df = df.withColumns({
        own + kind: F.regexp_extract_all(body, F.lit(pattern), F.lit(0)) for kind, pattern in PATTERNS.items()
    })
    some = reduce(or_, (F.size(own + kind) > 0 for kind in PATTERNS))
    df = df.withColumns({
        own + "blocks": F.when(some, in_blocks(body)),
        **{own + "end_" + kind: steps(body, F.col(own + kind), pattern) for kind, pattern in PATTERNS.items()},
    }).withColumns({
        own + "end_" + kind: running(F.col(own + "end_" + kind), lambda a, b: a + b) for kind in PATTERNS
    })
    words = f"(?i)({'|'.join(GAZETTEER)})"

    def placed(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(
            value.alias("value"), start.alias("start"), end.alias("end"),
            cut(blocks, F.greatest(start - CONTEXT, F.lit(0)), start).alias("before"),
            cut(blocks, end, end + 1).alias("after"),
        )

    def judged(kind: str, span: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            is_valid(kind, span["value"]).alias("valid"),
            span["before"].rlike(words).alias("named"),
            (~span["before"].rlike("[A-Za-z0-9]$") & ~span["after"].rlike("^[A-Za-z0-9]")).alias("alone"),
            span["before"].rlike("[=:\"'<(]\\s*$").alias("introduced"),
        )

    spans = [
        F.transform(F.zip_with(own + kind, own + "end_" + kind, placed), partial(judged, kind)) for kind in PATTERNS
    ]
    return df.withColumn("__spans", F.concat(*spans)).drop(
        own + "text", own + "blocks", *(own + k for k in PATTERNS), *(own + "end_" + k for k in PATTERNS)
    )


Pattern = tuple[str, tuple[int, ...]]


def estimate_truth(counts: dict[Pattern, int], rounds: int = 100) -> dict[Pattern, float]:
    """Probability that spans with each combination of votes are personal data.

    Starts from the share of votes in favour, then alternates between how often each labeler
    says yes to true and to false spans, and what that makes of each combination.
    """
    truth = {p: min(0.95, max(0.05, sum(p[1]) / len(p[1]))) for p in counts}
    for _ in range(rounds if counts else 0):
        yes = sum(n * truth[p] for p, n in counts.items())
        no = sum(n * (1 - truth[p]) for p, n in counts.items())
        rates = [
            (
                (1 + sum(n * truth[p] for p, n in counts.items() if p[1][k])) / (2 + yes),
                (1 + sum(n * (1 - truth[p]) for p, n in counts.items() if p[1][k])) / (2 + no),
            )
            for k in range(len(LABELERS))
        ]
        for _, votes in truth:
            odds = log((yes + 1) / (no + 1))
            for vote, (if_true, if_false) in zip(votes, rates, strict=True):
                odds += log(if_true / if_false) if vote else log((1 - if_true) / (1 - if_false))
            for kind in PATTERNS:
                if (kind, votes) in truth:
                    truth[kind, votes] = 1 / (1 + exp(-max(-50.0, min(50.0, odds))))
    return truth


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights of each kind and labeler."""

    kinds: dict[str, float]
    votes: tuple[float, ...]

    def accepts(self, span: Column) -> Column:
        score = reduce(
            lambda total, kind: F.when(span["kind"] == kind, self.kinds[kind]).otherwise(total),
            self.kinds, F.lit(0.0),
        )
        for name, weight in zip(LABELERS, self.votes, strict=True):
            score += F.when(span[name], weight).otherwise(0.0)
        return score > 0


def fit_spans(counts: dict[Pattern, int], rounds: int = 2000, ridge: float = 0.01) -> SpanClassifier:
    """Train the classifier on the estimated truth of every combination, weighted by its count."""
    truth, total = estimate_truth(counts), sum(counts.values()) or 1
    kinds, votes = dict.fromkeys(PATTERNS, 0.0), [0.0] * len(LABELERS)
    for _ in range(rounds if counts else 0):
        slopes, slope_of = [-ridge * w for w in votes], {k: -ridge * w for k, w in kinds.items()}
        for (kind, said), n in counts.items():
            score = kinds[kind] + sum(w for w, vote in zip(votes, said, strict=True) if vote)
            miss = n / total * (truth[kind, said] - 1 / (1 + exp(-score)))
            slope_of[kind] += miss
            slopes = [s + miss * vote for s, vote in zip(slopes, said, strict=True)]
        kinds = {k: w + slope_of[k] for k, w in kinds.items()}
        votes = [w + s for w, s in zip(votes, slopes, strict=True)]
    return SpanClassifier(kinds, tuple(votes))


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """All rows of ``df`` with ``spans``: ``kind, start, end, base`` of their personal data.

    Spans are ordered by kind as in ``PATTERNS``, then by start.  Null and empty texts have
    none.  A column of ``df`` named ``spans`` is replaced.  Rows and proposals are stored once
    in the shared checkpoint folder, so patterns run once for both fitting and judging.
    """
    spark, folder = df.sparkSession, work_dir(df.sparkSession, "personal-data")
    proposals(df.drop("spans"), F.col(text)).write.parquet(folder)
    stored = spark.read.parquet(folder)
    votes = [F.col("s")[name].cast("int").alias(name) for name in LABELERS]
    rows = (
        stored.select(F.explode("__spans").alias("s"))
        .groupBy(F.col("s.kind").alias("kind"), *votes).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    model = fit_spans({(r["kind"], tuple(r[name] or 0 for name in LABELERS)): r["n"] for r in rows})

    def counts(span: Column) -> Column:
        return span["valid"] & (span["kind"].isin(*BASE_KINDS) | model.accepts(span))

    def shown(span: Column) -> Column:
        return F.struct(
            span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            span["kind"].isin(*BASE_KINDS).alias("base"),
        )

    return stored.withColumn("spans", F.transform(F.filter("__spans", counts), shown)).drop("__spans")


def redacted(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """All rows of ``df`` with every span of ``text`` replaced by its kind in angle brackets.

    Of overlapping spans the one that starts first is replaced, and of those the longest; the
    rest of the others is removed with it.  Rows without spans keep their text, null included.
    """
    some, blocks = F.size(spans) > 0, F.col("__blocks")
    ordered = F.array_sort(F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))
    ))
    df = df.withColumns({"__blocks": F.when(some, in_blocks(F.col(text))), "__ordered": F.when(some, ordered)})
    df = df.withColumn("__reached", running(F.transform("__ordered", lambda s: -s["end"]), F.greatest))

    def shown(span: Column, at: Column) -> Column:
        reached = F.when(at > 0, F.get("__reached", at - 1)).otherwise(0)
        fresh = F.concat(cut(blocks, reached, span["start"]), F.lit("<"), span["kind"], F.lit(">"))
        return F.when(span["start"] >= reached, fresh).otherwise("")

    rest = cut(blocks, F.element_at("__reached", -1), F.length(text))
    joined = F.concat(F.array_join(F.transform("__ordered", shown), ""), rest)
    return df.withColumn(text, F.when(some, joined).otherwise(F.col(text))).drop("__blocks", "__ordered", "__reached")
