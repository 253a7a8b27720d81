"""Rule-based cleaning, line by line first and then by document.

Each line is held against rules on its punctuation, on navigation and on
boilerplate phrases, which count only where they make up much of the line.  Lines
that fail go, and a document that loses too much of
its text with them is rejected.  Before that, documents that are too short or
mostly repeat themselves fail outright.  Everything is built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import corpus_table, worked_out_once
from tillroll.llm.words import WORD

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

# Phrases of page furniture, in lower case.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy",
    "enable javascript", "log in", "lorem ipsum", "privacy policy", "read more", "sign up",
    "subscribe to our", "terms of service", "terms of use",
)
_PHRASES = rf"\b(?:{'|'.join(BOILERPLATE)})\b"


@dataclass(frozen=True)
class Limits:
    """Most that a document or a line may have of each, in percent unless said otherwise."""

    least_words: int = 50
    repeated_words: int = 50
    separators_per_word: int = 10
    symbols_per_word: int = 50
    shouts_per_word: int = 30
    boilerplate_words: int = 25
    lost_characters: int = 40


def _in_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD))


def _repeated_words(words: Column) -> Column:
    """Words inside any run of three words that the text has twice or more.

    Runs are told apart by a 64-bit hash.  Sorting them brings equal ones side by
    side, so the work stays near linear in very long texts.
    """
    hashes = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)),
    )

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(pairs: Column) -> Column:
            again = F.filter(
                pairs,
                lambda p, i: (F.get(pairs, i - 1)["h"] == p["h"]) | (F.get(pairs, i + 1)["h"] == p["h"]),
            )
            places = F.sort_array(F.transform(again, lambda p: p["i"]))
            return F.aggregate(
                places,
                F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("total")),
                lambda s, i: F.struct(
                    i.alias("last"), (s["total"] + F.least(i - s["last"], F.lit(WINDOW_WORDS))).alias("total")
                ),
                lambda s: s["total"],
            )

        return worked_out_once(ordered, count)

    return worked_out_once(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def _words_in_phrases(line: Column) -> Column:
    return _in_words(F.array_join(F.regexp_extract_all(line, F.lit(_PHRASES), F.lit(0)), " "))


def _line_passes(limits: Limits):
    def passes(line: Column) -> Column:
        words = _in_words(line)
        per_word = lambda pattern: 100 * F.regexp_count(line, F.lit(pattern)) / words
        return (words > 0) & ~(
            (per_word(r"[|»›•]") > limits.separators_per_word)
            | (per_word(r"[#*$%&<>]") > limits.symbols_per_word)
            | (per_word(r"[!?]{2,}") > limits.shouts_per_word)
            | (
                F.lower(line).rlike(_PHRASES)
                & (100 * _words_in_phrases(F.lower(line)) > limits.boilerplate_words * words)
            )
        )

    return passes


def clean_lines(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per row of ``documents(doc_id, text)``: its counts, its verdict and what is left of it.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, lost_percent, clean_text``.  A null text has no words, so it
    fails; ``clean_text`` is then empty.  Other columns are ignored, repeated rows
    are judged alike, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = documents.select(
        "doc_id",
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.split(text, "\n").alias("lines"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).alias("word_chars"),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long"),
        F.col("n_symbols").cast("long"),
        F.filter("lines", lambda line: line.rlike(WORD)).alias("lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    judged = counted.withColumn("left", F.filter("lines", _line_passes(limits)))
    size = lambda lines: F.length(F.array_join(lines, ""))
    lost = 100 - 100 * size("left") / F.greatest(size("lines"), F.lit(1))
    failed = (F.col("n_words") < limits.least_words) | (
        100 * F.col("n_repeat_words") > limits.repeated_words * F.col("n_words")
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        failed.alias("base_failed"),
        lost.alias("lost_percent"),
        F.array_join("left", "\n").alias("clean_text"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("lost_percent") <= limits.lost_characters))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts for the whole corpus."""
    return clean_lines(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_percent",
    )
