"""Keeping good documents by the weighed votes of simple rules.

Each rule looks at one property of a document and votes that it is good or
bad, or abstains.  How far each rule can be trusted is not set by hand:
expectation-maximisation estimates from the votes alone how often a rule
votes each way on good and on bad documents, and how many documents are bad.
A document is kept if, given all its votes, it is more likely good than bad.

All work on documents is built-in column expressions.  The estimates need
only how often each combination of votes occurs, at most ``3 ** len(RULES)``
numbers however many documents there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.llm.common import SPACES, bound, stored

SYMBOLS = "#*$%&|<>"
#: Words in the windows whose repetition counts.
WINDOW = 8
#: Texts with fewer words always go.
LEAST_WORDS = 20
#: Texts with more than this percentage of their words in repeated windows always go.
MOST_REPEATED = 30


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur twice or more, from the hash of the window at each position."""

    def positions(found: Column) -> Column:
        again = F.filter(found, lambda w, i: (i > 0) & (w["hash"] == F.get(found, i - 1)["hash"]) | (w["hash"] == F.get(found, i + 1)["hash"]))
        return F.array_sort(F.transform(again, lambda w: w["at"]))

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)

    found = F.array_sort(F.transform(hashes, lambda hash, i: F.struct(hash.alias("hash"), i.alias("at"))))
    repeats = bound(bound(found, positions), covered)
    return bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeats).otherwise(F.lit(0).cast("long")))


def measures(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Counts over every whole text, as a struct ``m`` beside the row as a struct ``doc``.

    ``keep`` names the columns to carry along, all by default.

    Words are runs of characters other than ASCII white space.  A null text
    has none.  ``word_chars`` are the characters in words, ``n_symbols`` those
    of ``SYMBOLS``, ``n_dup_lines`` lines with a word that equal an earlier
    line, ``n_repeat_words`` words inside 8-word windows that the text has
    more than once.  ``n_distinct``, ``n_shouted``, ``n_stops`` and
    ``n_columns`` count different words, capitals, full stops and the bars
    between the columns of a table.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"[{SPACES}]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    rows = docs.select(F.struct(*(keep or ["*"])).alias("doc"), text.alias("text"), words.alias("words"), lines.alias("lines"))
    windows = F.when(
        F.size("words") > WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))
    length = lambda removed: (F.length("text") - F.length(F.translate("text", removed, ""))).cast("long")
    return rows.select(
        "doc",
        F.struct(
            F.size("words").cast("long").alias("n_words"),
            F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
            length(SYMBOLS).alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeated_words(windows).alias("n_repeat_words"),
            F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
            length("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_shouted"),
            length(".").alias("n_stops"),
            ((F.length("text") - F.length(F.replace("text", F.lit(" | "), F.lit("")))) / 3).cast("long").alias("n_columns"),
        ).alias("m"),
    )


def _vote(bad: Column, good: Column) -> Column:
    """1 for good, -1 for bad, 0 for an abstention."""
    return F.when(bad, -1).when(good, 1).otherwise(0).cast("int")


def _per_word(count: str) -> Column:
    return F.col(f"m.{count}") / F.greatest("m.n_words", F.lit(1))


#: The rules; between their bounds they abstain.
RULES: dict[str, Callable[[], Column]] = {
    "symbols": lambda: _vote(_per_word("n_symbols") > 0.1, _per_word("n_symbols") < 0.02),
    "word_length": lambda: _vote(~_per_word("word_chars").between(2.5, 7.5), _per_word("word_chars").between(3.5, 6.5)),
    "repetition": lambda: _vote(_per_word("n_repeat_words") > 0.2, _per_word("n_repeat_words") == 0),
    "variety": lambda: _vote(_per_word("n_distinct") < 0.2, _per_word("n_distinct") > 0.4),
    "capitals": lambda: _vote(F.col("m.n_shouted") > 0.3 * F.col("m.word_chars"), F.col("m.n_shouted") < 0.1 * F.col("m.word_chars")),
    "columns": lambda: _vote(_per_word("n_columns") > 0.1, F.lit(False)),
    "sentences": lambda: _vote(_per_word("n_stops") < 0.01, _per_word("n_stops").between(0.02, 0.3)),
}


def estimate(votes: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Log odds of good for a document without votes, and what each vote of each rule adds to them.

    ``votes`` has how often each combination occurs.  An abstention says
    nothing, and no vote is taken to mean its opposite.  Ten imagined
    documents of either kind start the estimates and keep small corpora
    steady: good ones hardly ever get a bad vote, while bad ones often look
    good to a single rule.
    """
    n_rules = len(next(iter(votes), ()))
    good = [{1: 0.6, -1: 0.002, 0: 0.398} for _ in range(n_rules)]
    bad = [{1: 0.5, -1: 0.4, 0: 0.1} for _ in range(n_rules)]
    start, share = (good, bad), 0.9
    adds: list[dict[int, float]] = []
    for _ in range(rounds):
        adds = [{v: math.log(g[v] / b[v]) for v in g} for g, b in zip(good, bad, strict=True)]
        adds = [{1: max(0.0, a[1]), -1: min(0.0, a[-1]), 0: 0.0} for a in adds]
        odds = math.log(share / (1 - share))
        sums = [[{v: 10 * p for v, p in rule.items()} for rule in kind] for kind in start]
        total = [10.0, 10.0]
        for found, n in votes.items():
            p = 1 / (1 + math.exp(-max(-700.0, min(700.0, odds + sum(a[v] for a, v in zip(adds, found, strict=True))))))
            for kind, part in enumerate((n * p, n * (1 - p))):
                total[kind] += part
                for rule, v in zip(sums[kind], found, strict=True):
                    rule[v] += part
        good, bad = ([{v: x / sum(rule.values()) for v, x in rule.items()} for rule in kind] for kind in sums)
        share = total[0] / sum(total)
    return math.log(share / (1 - share)), adds


def judge(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc`` with its measures ``m``, ``base_failed``, ``p_good`` and ``kept``.

    Texts with fewer than 20 words, or with more than 30% of their words in
    repeated windows, fail without a vote; null and empty texts are among
    them.  The others are kept if their votes make ``p_good`` at least one
    half.  Repeated rows are judged alike and each counts for the estimates.
    """
    failed = (F.col("m.n_words") < LEAST_WORDS) | (100 * F.col("m.n_repeat_words") > MOST_REPEATED * F.col("m.n_words"))
    votes = F.struct(*[rule().alias(name) for name, rule in RULES.items()])
    rows = stored(measures(docs, keep).select("doc", "m", failed.alias("base_failed"), votes.alias("votes")), "quality")
    counts = {tuple(row.votes): row["count"] for row in rows.where(~F.col("base_failed")).groupBy("votes").count().collect()}
    odds, adds = estimate(counts)
    total = F.lit(odds)
    for name, add in zip(RULES, adds or [{1: 0.0, -1: 0.0, 0: 0.0}] * len(RULES), strict=True):
        vote = F.col("votes")[name]
        total = total + F.when(vote == 1, add[1]).when(vote == -1, add[-1]).otherwise(add[0])
    judged = rows.withColumn("p_good", 1 / (1 + F.exp(-total)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
