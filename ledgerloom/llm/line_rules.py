"""Line-first cleaning: judge each line, drop those that fail, then judge what is left.

Everything is DataFrame functions, evaluated within the row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words in repeated 3-word windows
MAX_LOST = 0.5  # share of characters in lines that failed

# Phrases of site furniture, in lower case.
BOILERPLATE = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie", "javascript",
    "click here", "sign in", "sign up", "log in", "subscribe", "read more", "share this", "back to top", "lorem ipsum",
)
BOILERPLATE_WORDS = 30  # longer lines may mention such phrases


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def _symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))


def repeated_words(words: Column) -> Column:
    """How many words lie in 3-word windows that occur twice or more among ``words``."""
    last = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.transform(
        F.slice(words, 1, last),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )
    return F.transform(
        F.array(F.sort_array(windows)),  # names the sorted array once for use within the filter
        lambda s: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])),
            lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2),
        )))),
    )[0]


def _evaluated(df: DataFrame, kept: list[str], columns: dict[str, Column]) -> DataFrame:
    """The kept columns and new ones that are computed once for each row.

    A later filter on a plain column would be moved below it, and its expression would be
    computed again wherever it is used, within lambdas even for every word. Generated rows
    stop that.
    """
    return df.select(*kept, F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def line_passes(line: Column) -> Column:
    """Whether a line reads as running text. Blank lines pass.

    A line fails the punctuation rule if no word in it is followed by a mark, as those of
    sentences are, or if a tenth of it are symbols; the navigation rule if it is cut up by
    bars or arrows, or is all capitals; and the boilerplate rule if it is short and holds
    a phrase of site furniture.
    """
    closed = line.rlike(r"""[.!?:;…。！？]["'”’»)\]]*([\x20\x09-\x0D]|$)""")
    symbols = _symbols(line) * 10 >= F.length(line)
    navigation = line.rlike(r"(\s[|»›>]\s[^|»›>]*){3}") | ((line == F.upper(line)) & (line != F.lower(line)) & (F.length(line) >= 20))
    lower = F.lower(line)
    furniture = lower.rlike("|".join(BOILERPLATE)) & (F.size(F.split(line, WHITE_SPACE)) <= BOILERPLATE_WORDS)
    return (closed & ~symbols & ~navigation & ~furniture) | ~line.rlike(r"[^\x20\x09-\x0D]")


def clean_lines(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Documents with the facts of their text, their lines that pass, and a verdict.

    Added columns, which replace those of the same names:

    * ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
      (lines with a word that equal an earlier line), ``n_repeat_words``;
    * ``base_failed``: fewer than 50 words, or more than half in repeated 3-word windows;
    * ``clean_text``: the lines that pass; ``lost``: the share of characters in the others;
    * ``kept``: false if ``base_failed`` or if ``lost`` is over one half.

    A null or blank text has no words, so it fails; its ``clean_text`` is empty. Nothing
    else depends on other rows, so repeated rows get equal results.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    parts = _evaluated(docs.select(F.struct("*").alias("row"), text.alias("text")), ["row", "text"], {
        "words": _words(F.col("text")), "lines": F.split("text", "\n"),
        "clean": F.array_join(F.filter(F.split("text", "\n"), line_passes), "\n"),
    })
    words, length = F.col("words"), F.length("text")
    worded = F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    facts = _evaluated(parts, ["row", "clean"], {
        "n": F.size(words).cast("long"), "chars": F.length(F.array_join(words, "")).cast("long"),
        "symbols": _symbols(F.col("text")).cast("long"),
        "copies": (F.size(worded) - F.size(F.array_distinct(worded))).cast("long"),
        "repeated": repeated_words(words).cast("long"),
        "lost": F.when(length > 0, 1 - F.length("clean") / length).otherwise(0.0),
    })
    failed = (F.col("n") < MIN_WORDS) | (F.col("repeated") > MAX_REPEATED * F.col("n"))
    added = {
        "n_words": F.col("n"), "word_chars": F.col("chars"), "n_symbols": F.col("symbols"), "n_dup_lines": F.col("copies"),
        "n_repeat_words": F.col("repeated"), "base_failed": failed, "clean_text": F.col("clean"), "lost": F.col("lost"),
        "kept": ~failed & (F.col("lost") <= MAX_LOST),
    }
    old = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return facts.select(*old, *(c.alias(name) for name, c in added.items()))
