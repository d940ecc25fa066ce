"""Counts that describe a text, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines",
          "n_upper", "n_marks")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _removed(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur twice or more in the text."""
    last = F.size(words) - WINDOW_WORDS

    def covered(hashes: Column) -> Column:
        """Sorted by content, equal windows are neighbours; sorted by place, each repeated one adds
        the words that the one before it did not cover."""
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = _let(placed, lambda p: F.filter(p, lambda x, k: (
            (k > 0) & (x["h"] == F.get(p, k - 1)["h"])) | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False))))
        starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda i, k: F.when(k == 0, WINDOW_WORDS).otherwise(
                F.least(i - F.get(s, k - 1), F.lit(WINDOW_WORDS)))), F.lit(0), lambda a, b: a + b))

    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))))
    return F.when(last > 0, _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
                  ).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each row's ``text``, all long; a null text counts as empty.

    Words are runs of anything but ASCII white space.  ``word_chars``: code points in words.
    ``n_dup_lines``: lines that hold a word and equal an earlier line.  ``n_repeat_words``: words in
    windows of five words that occur twice or more, the first time included.  ``n_upper``: letters
    A-Z.  ``n_marks``: exclamation and question marks.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    words = F.array_remove(F.split(text, "[ \t\n\x0b\f\r]+"), "")
    of_words = _let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words"),
        F.size(F.array_distinct(w)).alias("n_distinct_words")))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"),
                                              (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    counted = docs.select(
        "doc_id", of_words.alias("w"), of_lines.alias("l"), F.length(F.translate(text, BLANKS, "")).alias("word_chars"),
        _removed(text, SYMBOLS).alias("n_symbols"), _removed(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_upper"),
        _removed(text, "!?").alias("n_marks"))
    return counted.select("doc_id", "w.*", "l.*", "word_chars", "n_symbols", "n_upper", "n_marks").select(
        "doc_id", *(F.col(c).cast("long") for c in COUNTS))


def ratios() -> dict[str, Column]:
    """Shares that do not depend on a text's length, from the columns of ``text_statistics``."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "distinct_share": F.col("n_distinct_words") / words,
        "word_length": F.col("word_chars") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "upper_share": F.col("n_upper") / chars,
        "marks_per_word": F.col("n_marks") / words,
        "words_per_line": F.col("n_words") / F.greatest("n_lines", F.lit(1)),
    }
