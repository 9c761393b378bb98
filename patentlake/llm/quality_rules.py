"""Quality rules as a ledger: every rule runs once, policies are applied to its bits later.

``ledger`` measures each text and stores one bit for each rule that it fails.  A policy is a
versioned set of rules; applying one, or comparing two, reads only the ledger's bits and never
the texts again.  ``ablation`` shows what each rule of a policy decides, from counts of equal
bit patterns, of which there are few whatever the number of texts.

Words are runs of characters other than ASCII white space.  Null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
)

#: Rule name to its failing condition.  A rule's bit is its place here, so new rules go last.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_phrases": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "many_symbols": lambda: 10 * F.col("n_symbols") > 3 * F.col("n_words"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    "long_words": lambda: F.col("word_chars") > 15 * F.col("n_words"),
    "short_words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
}

#: The rules that each version of the corpus policy applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of a text column; columns of ``df`` with these names are replaced.

    ``n_repeat_words`` counts the words that lie in a window of three words found at least
    twice in the text.  Windows are sorted as integers that hold a hash above the position,
    so equal windows become neighbours; neighbours with equal hashes are then compared word
    by word.

    The measures come out of a row generator, which later filters are not pushed through.
    Otherwise the optimiser would copy the expressions into such a filter, one inside the other.
    """
    own = "__ledger_"
    words, order, again, at = (F.col(own + x) for x in ("words", "order", "again", "at"))
    bits = F.length(F.bin(F.size(words)))

    def same(a: Column, b: Column) -> Column:
        place = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

        def window(x: Column) -> Column:
            return F.slice(words, x.bitwiseAND(place).cast("int") + 1, 3)

        return F.coalesce(
            (F.call_function("shiftright", a, bits) == F.call_function("shiftright", b, bits)) & (window(a) == window(b)), F.lit(False)
        )

    def window_key(word: Column, i: Column) -> Column:
        hashed = F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
        return F.call_function("shiftleft", hashed, bits).bitwiseOR(i.cast("long"))

    lines = F.filter(F.split(F.col(own + "text"), "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    return (
        df.withColumn(own + "text", F.coalesce(F.col(text).cast("string"), F.lit("")))
        .withColumn(own + "words", F.filter(F.split(own + "text", r"[ \t-\r]+"), lambda w: w != ""))
        .withColumn(own + "lines", lines)
        .withColumn(own + "order", F.sort_array(
            F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), window_key)
        ))
        .withColumn(own + "again", F.filter(
            order, lambda x, i: same(x, F.get(order, i + 1)) | same(x, F.get(order, i - 1))
        ))
        .withColumn(own + "at", F.sort_array(F.transform(
            again, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
        )))
        .select(*(F.col(f"`{c}`") for c in df.columns if c not in MEASURES), F.inline(F.array(F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(own + "text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.size(own + "lines").cast("long").alias("n_lines"),
            (F.size(own + "lines") - F.size(F.array_distinct(own + "lines"))).cast("long").alias("n_dup_lines"),
            F.aggregate(
                F.transform(at, lambda p, i: F.least(
                    F.lit(3).cast("long"), F.coalesce(F.get(at, i + 1) - p, F.lit(3).cast("long"))
                )),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ).alias("n_repeat_words"),
        ))))
    )


def ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """Measures of every row and ``failures``, with the bit of each rule that it fails."""
    bits = [
        F.when(fails(), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
        for i, fails in enumerate(RULES.values())
    ]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(df, text).withColumn("failures", failures)


def passes(policy: str) -> Column:
    """True for ledger rows that fail no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: rows that fail it, and rows that fail no other rule of the policy."""
    chosen = F.lit(mask(policy)).cast("long")
    patterns = (
        rows.groupBy(F.col("failures").bitwiseAND(chosen).alias("failures"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    rules = F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
        for rule in POLICIES[policy]
    ))
    failed = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.withColumn("r", F.explode(rules))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(failed, F.col("rows")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("rows")).otherwise(0)).alias("failed_alone"),
        )
    )
