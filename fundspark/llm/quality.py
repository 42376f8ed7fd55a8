"""Text quality by weak supervision: rules vote, and their accuracies are learned from agreement.

Each rule votes "good" or "bad" where it sees a sign of it, and abstains elsewhere. Expectation maximisation over all documents
estimates how often each rule votes either way on good and on bad documents, without labels; a
document's quality is the posterior probability that it is good. Everything runs as DataFrame
expressions and aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.store import stored
from fundspark.tables import read_table

SPACE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
#: Per rule: its vote where the condition holds (-1 bad, 1 good); it abstains elsewhere.
RULES = {
    "symbols": (-1, "n_symbols > 0.1 * n_words"),
    "repeats": (-1, "n_repeat_words > 0.2 * n_words"),
    "same_lines": (-1, "n_dup_lines > 0.3 * n_lines"),
    "capitals": (-1, "n_upper > 0.4 * word_chars"),
    "exclamations": (-1, "n_exclaims > 0.2 * n_words"),
    "word_length": (-1, "word_chars > 16 * n_words or word_chars < 2.5 * n_words"),
    "run_on": (-1, "n_words > 150 * (n_stops + 1)"),
    "plain": (1, "n_symbols + n_exclaims <= 0.01 * n_words and n_upper < 0.1 * word_chars"),
}
ROUNDS, SETTLED = 15, 1e-3
#: Accuracy of a rule before any evidence, which counts as this share of its votes.
FIRST_ACCURACY, FIRST_SHARE = 0.9, 0.2


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to it per element."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, size: int = 5) -> Column:
    """Number of words inside ``size``-word windows that occur at least twice in the text."""
    def covered(places: Column) -> Column:
        step = F.aggregate(places, F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n")),
                           lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(size), at - s["last"])).alias("n")))
        return step["n"]

    def places(windows: Column) -> Column:
        same = F.filter(windows, lambda w, i: (w["h"] == F.get(windows, i - 1)["h"]) | (w["h"] == F.get(windows, i + 1)["h"]))
        return covered(F.sort_array(F.transform(same, lambda w: w["at"])))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at")))
        # Most texts repeat no window; only the others are sorted to find where.
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0))
                .otherwise(bind(F.sort_array(placed), places)))

    def later_runs(step: int) -> Callable[[Column], Column]:
        return lambda runs: F.zip_with(runs, F.slice(runs, step + 1, F.size(runs)), lambda a, b: F.xxhash64(a, b))

    def windows(hashed: Column) -> Column:
        # Hashes of runs of 1, 2, 4, ... words are joined until they span the window.
        joined, span = hashed, 1
        while span < size:
            step = min(span, size - span)
            joined = bind(joined, later_runs(step))
            span += step
        return F.slice(joined, 1, F.size(hashed) - size + 1)

    return F.when(F.size(words) <= size, F.lit(0)).otherwise(
        bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashed: bind(windows(hashed), count)))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules use, over the whole of every text (null: no words)."""
    text = F.coalesce("text", F.lit(""))

    def chars(of: str) -> Column:
        return F.regexp_count("text", F.lit(f"[{of}]"))

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return (docs.select("doc_id", text.alias("text"))
            .select("doc_id", "text", F.filter(F.split("text", SPACE), lambda w: w != "").alias("words"),
                    lines.alias("lines"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
                    chars(SYMBOLS).cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
                    F.size("lines").alias("n_lines"),
                    F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_upper"),
                    chars("!").alias("n_exclaims"), chars(".?").alias("n_stops")))


def _posterior(accuracy: dict[str, float]) -> Column:
    """Probability of good given the votes, each right with its rule's accuracy; 0.5 without votes."""
    odds = F.lit(0.0)
    for rule, right in accuracy.items():
        odds = odds + F.col(rule) * math.log(right / (1 - right))
    return 1 / (1 + F.exp(-odds))


def learn_votes(votes: DataFrame) -> Column:
    """Posterior expression for the vote columns, fitted by expectation maximisation.

    The fit works on the counts of vote patterns (at most 2 to the number of rules, however many
    documents there are). One aggregate per round returns how many votes of each rule are right
    under the current posterior; rules that agree with others gain accuracy, and lone ones keep it.
    """
    patterns = stored(votes.groupBy(*RULES).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    accuracy = dict.fromkeys(RULES, FIRST_ACCURACY)
    for _ in range(ROUNDS):
        scored = patterns.withColumn("good", _posterior(accuracy))
        right = {r: F.when(F.col(r) > 0, F.col("good")).when(F.col(r) < 0, 1 - F.col("good")) for r in RULES}
        sums = scored.agg(*(F.coalesce(F.sum(right[r] * F.col("n")), F.lit(0.0)).alias(r) for r in RULES),
                          *(F.coalesce(F.sum(F.abs(r) * F.col("n")), F.lit(0)).alias(f"{r}_votes") for r in RULES)).first()
        before, accuracy = accuracy, {
            r: min(0.999, (sums[r] + FIRST_ACCURACY * first) / (sums[f"{r}_votes"] + first))
            for r in RULES for first in [FIRST_SHARE * sums[f"{r}_votes"] + 1]}
        if max(abs(accuracy[r] - before[r]) for r in RULES) < SETTLED:
            break
    return _posterior(accuracy)


def quality(docs: DataFrame) -> DataFrame:
    """Counts, votes, quality probability and verdict for every document of ``docs`` (doc_id, text).

    ``base_failed`` marks texts of fewer than ten words or with more than a fifth of their words
    in repeated five-word windows. ``kept`` is false for those, else true if the posterior
    quality is one half or more. A null or empty text has no words and fails. Rows that share a
    doc_id are judged one by one; other columns are ignored.
    """
    measured = stored(text_measures(docs), "text-measures")
    votes = measured.withColumns({rule: F.when(F.expr(holds) & (F.col("n_words") > 0), sign).otherwise(0)
                                  for rule, (sign, holds) in RULES.items()})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (votes.withColumn("quality", learn_votes(votes)).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "quality", *RULES))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, votes and verdict of every document."""
    return quality(read_table(spark, folder, "documents"))
