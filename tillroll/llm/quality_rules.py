"""Quality rules: fixed limits on repetition and length, then rules learned from labelled documents.

Everything a rule looks at is computed by Spark's own functions from the whole
text, without a shuffle.  Words are separated by ASCII white space.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import decision_lists

BLANKS = " \t\n\u000b\f\r"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")


def _count(text: Column, pattern: str) -> Column:
    """Characters of ``text`` matching ``pattern``, counted by removing them."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def _repeated_words(placed: Column) -> Column:
    """Words inside windows that occur twice or more.

    ``placed`` holds the windows as (hash, position), sorted: equal windows lie
    side by side.
    """
    flagged = F.filter(
        placed,
        lambda x, i: x["gram"].eqNullSafe(F.get(placed, i - 1)["gram"]) | x["gram"].eqNullSafe(F.get(placed, i + 1)["gram"]),
    )
    return F.aggregate(
        F.sort_array(F.transform(flagged, lambda x: x["at"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total")),
        lambda seen, at: F.struct(
            at.alias("last"), (seen["total"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("total")
        ),
        lambda seen: seen["total"],
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``document`` (the whole row as a struct) with the counts in ``STATISTICS`` beside it, one row per row.

    A null text has no words.  Columns of ``docs`` cannot clash with the counts.
    """
    text = F.coalesce(F.col("document.text"), F.lit(""))
    split = docs.select(F.struct("*").alias("document")).select(
        "document",
        text.alias("text"),
        F.array_remove(F.split(text, "[ \\t-\\r]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"),
    )
    words = F.col("words")
    following = lambda i: [F.get(words, i + k) for k in range(1, WINDOW)]
    windows = F.slice(
        F.transform(words, lambda word, i: F.xxhash64(word, *following(i))),
        F.lit(1),
        F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)),
    )
    grams = split.withColumn("grams", windows)
    g = F.col("grams")
    # Most texts repeat no window; only the others need the positions.
    sorted_grams = F.sort_array(F.transform(g, lambda x, i: F.struct(x.alias("gram"), i.alias("at"))))
    placed = grams.withColumn("placed", F.when(F.size(F.array_distinct(g)) < F.size(g), sorted_grams))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": _count(F.col("text"), "[#*$%&|<>]+"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(_repeated_words(F.col("placed")), F.lit(0)),
        "n_capitals": _count(F.col("text"), "[A-Z]+"),
        "n_marks": _count(F.col("text"), "[!?]+"),
    }
    # A generator of one row: filters on the counts stay above it and do not compute them again.
    row = F.struct(*[c.cast("long").alias(k) for k, c in counts.items()])
    return placed.select("document", F.inline(F.array(row)))


def base_failed() -> Column:
    """Too few words, or too many of them inside repeated windows."""
    n = F.col("n_words")
    return (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)


def features() -> dict[str, Column]:
    """What learned rules may test: shares, so that they mean the same for short and long texts."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    letters = F.greatest(F.col("word_chars"), F.lit(1)).cast("double")
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "capital_share": F.col("n_capitals") / letters,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_lines_per_word": F.col("n_dup_lines") / words,
        "word_length": F.col("word_chars") / words,
    }


def learn_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> list[decision_lists.Rule]:
    """Rules that pick out documents labelled 0 among at most ``max_rows`` labelled ones.

    The sample is the rows with the smallest hashes of their id, so it is the
    same in every run.  Labels that are null, or that contradict each other for
    one id, are left out.  Without labelled documents there are no rules.
    """
    agreed = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
        .where("low = high")
        .select(F.col("doc_id").alias("labelled_id"), F.col("low").alias("quality"))
    )
    sample = agreed.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows)
    picked = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
    named = features()
    rows = (
        text_statistics(picked)
        .where(~base_failed())
        .select(F.col("document.quality"), *[c.alias(k) for k, c in named.items()])
        .collect()
    )
    if not rows:
        return []
    values = np.array(rows, float)
    return decision_lists.learn({k: values[:, i + 1] for i, k in enumerate(named)}, values[:, 0] == 0)


def judge(docs: DataFrame, rules: list[decision_lists.Rule]) -> DataFrame:
    """``document``, its statistics, ``base_failed``, ``rule`` (first learned rule that rejects it, or 0) and ``kept``."""
    judged = text_statistics(docs).withColumn("base_failed", base_failed()).withColumns(features())
    judged = judged.withColumn("rule", decision_lists.first_match(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def keep_good(docs: DataFrame, rules: list[decision_lists.Rule]) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns unchanged."""
    return judge(docs, rules).where("kept").select("document.*")
