"""Text quality by weak supervision.

Each rule looks at one measure of a text and votes good, votes bad or abstains.
Expectation-maximisation over the counts of the vote patterns estimates how
common good texts are and how accurate each rule is: how often it votes good,
bad or not at all on either kind.  Only false alarms are not learnt, but assumed
rare, which tells the two kinds apart: a rule that hardly ever finds bad texts
cannot drop one alone, while one that finds most of them can.  A text is kept when its posterior
probability of being good is a half or more and it meets the two base
conditions on length and repetition.

All work on texts is Spark SQL expressions.  Only the counts of vote patterns,
at most three to the power of the number of rules, reach the driver.

Defined results: a null text has no words and fails the base conditions.
Repeated three-word windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.staging import staged

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
KEEP_FROM = 0.5
# Share of good texts on which a rule votes bad.
FALSE_ALARMS = 0.01

# Rule: measure (null without words), value up to which it votes good, value from which it votes bad.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.02, 0.2),
    "repetition": ("try_divide(n_repeat_words, n_words)", 0.15, 0.4),
    "duplicate_lines": ("try_divide(n_dup_lines, n_lines)", 0.2, 0.6),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.1, 0.4),
    "exclamations": ("try_divide(n_exclamations, n_words)", 0.05, 0.3),
    "word_length": ("abs(try_divide(word_chars, n_words) - 6)", 3.0, 6.0),
}

_SPACE = r"[\x20\x09-\x0D]+"


def _count_of(text: Column, characters: str) -> Column:
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _repeated_words(sorted_windows: Column) -> Column:
    """Words inside windows that occur twice or more, from windows ``(hash, place)`` sorted by hash."""
    repeated = F.filter(sorted_windows, lambda w, i: (w["hash"] == F.get(sorted_windows, i - 1)["hash"]).eqNullSafe(True)
                        | (w["hash"] == F.get(sorted_windows, i + 1)["hash"]).eqNullSafe(True))
    places = F.sort_array(F.transform(repeated, lambda w: w["place"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(places, start, lambda seen, place: F.struct(
        (seen["words"] + place + WINDOW_WORDS - F.greatest(seen["end"], place)).alias("words"), (place + WINDOW_WORDS).alias("end")),
        lambda seen: seen["words"].cast("long"))


def text_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: words, their characters, symbols, lines, repeated lines, repeated words, capitals and exclamation marks."""
    words, lines = F.col("words"), F.col("lines")
    window = F.transform(F.slice(words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))),
                         lambda w, i: F.struct(F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW_WORDS))).alias("hash"), i.alias("place")))
    return (docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .select("id", "text", F.array_remove(F.split("text", _SPACE), "").alias("words"),
                    F.filter(F.split("text", "\n"), lambda line: F.regexp_replace(line, _SPACE, "") != "").alias("lines"))
            .select("id", F.size(words).cast("long").alias("n_words"), F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
                    _count_of(F.col("text"), "#*$%&|<>").alias("n_symbols"), F.size(lines).cast("long").alias("n_lines"),
                    (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                    _count_of(F.col("text"), "A-Z").alias("n_capitals"), _count_of(F.col("text"), "!").alias("n_exclamations"),
                    F.sort_array(window).alias("windows"))
            .withColumn("n_repeat_words", _repeated_words(F.col("windows"))).drop("windows")
            .withColumnRenamed("id", id_column))


def _vote(expression: str, good_to: float, bad_from: float) -> Column:
    measure = F.expr(expression)
    return F.when(measure >= bad_from, -1).when(measure <= good_to, 1).otherwise(0)


def rule_accuracies(patterns: list[tuple[tuple[int, ...], int]], rules: int, rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of a good text, and for each rule the log-odds that each of its votes adds.

    ``patterns`` are counted vote tuples.  Starts from the belief that a bad vote
    is mostly right; every vote counts once before any data.
    """
    good = [0.1 if min(votes, default=0) < 0 else 0.9 for votes, _ in patterns]
    prior, odds = 0.0, []
    for _ in range(rounds):
        totals = [1.0, 1.0]
        seen = [[{-1: 1.0, 0: 1.0, 1: 1.0} for _ in totals] for _ in range(rules)]
        for (votes, count), g in zip(patterns, good):
            for kind, weight in enumerate((g * count, (1 - g) * count)):
                totals[kind] += weight
                for rule, vote in zip(seen, votes):
                    rule[kind][vote] += weight
        prior = log(totals[0] / totals[1])
        odds = []
        for on_good, on_bad in seen:
            rest = (1 - FALSE_ALARMS) / (on_good[0] + on_good[1])
            rates = {-1: FALSE_ALARMS, 0: on_good[0] * rest, 1: on_good[1] * rest}
            odds.append({v: log(rate * sum(on_bad.values()) / on_bad[v]) for v, rate in rates.items()})
        good = [1 / (1 + exp(-max(-30.0, min(30.0, prior + sum(o[v] for o, v in zip(odds, votes)))))) for votes, _ in patterns]
    return prior, odds


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measures, ``base_failed``, ``quality`` (posterior probability) and ``kept``."""
    votes = [_vote(*rule).alias(f"vote_{name}") for name, rule in RULES.items()]
    names = [f"vote_{name}" for name in RULES]
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = staged(text_measures(docs, id_column, text_column).select("*", base_failed.alias("base_failed"), *votes), "text-measures")
    counted = measured.where(~F.col("base_failed")).groupBy(*names).count().collect()
    prior, added = rule_accuracies([(tuple(r[n] for n in names), r["count"]) for r in counted], len(names))
    odds = F.lit(prior)
    for name, by_vote in zip(names, added):
        odds = odds + F.when(F.col(name) < 0, by_vote[-1]).when(F.col(name) > 0, by_vote[1]).otherwise(by_vote[0])
    quality = 1 / (1 + F.exp(-odds))
    return (measured.withColumn("quality", F.when(F.col("n_words") > 0, quality).otherwise(0.0))
            .select(id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)).alias("kept"), "quality", *names))
