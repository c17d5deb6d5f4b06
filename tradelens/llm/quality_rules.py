"""Quality rules whose thresholds follow the data, in DataFrame functions throughout.

Fixed rules find texts that are too short or repeat themselves. For the rest, quantile
sketches of each text measure are kept per language and source. They merge, so a source
holds a task's worth of sketch at most, however hot it is. A text fails where a measure is far outside
the spread of its own language and source, and farther than chance takes a text of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import written

_SPACE = " \t\n\u000b\f\r"
_SYMBOLS = "#*$%&|<>"
#: Measures, each a count per unit of the text, and the column that counts these units.
MEASURES = {"symbol_share": "word_chars", "mark_share": "word_chars", "capital_share": "word_chars", "line_share": "n_lines",
            "word_length": "n_words"}


def rated_texts(documents: DataFrame, fences: float = 6.0, id_column: str = "doc_id", text_column: str = "text",
                group_columns: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts of each text and whether to keep it: (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept).

    ``base_failed``: under 10 words, or over 20 % of them in repeated 5-word windows. Of the
    others, ``kept`` is false if a measure exceeds its group's upper quartile by more than ``fences``
    times the spread between median and upper quartile, and by more than ``fences`` times what a count of
    independent events at the upper quartile's rate (one event at least) deviates in a text of this length. Null and empty texts have
    no words and fail. Null languages and sources are groups of their own. Repeated rows count
    as often as they come.
    """
    counted = written(_counts(documents, id_column, text_column, group_columns), "text-counts")
    groups = [f"group_{i}" for i in range(len(group_columns))]
    sketches = counted.where(~F.col("base_failed")).groupBy(*groups).agg(
        *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    quantile = lambda measure, rank: F.kll_sketch_get_quantile_double(measure, F.lit(rank))
    limits = sketches.select(*[F.col(g).alias(f"of_{g}") for g in groups], *[quantile(m, 0.75).alias(f"upper_{m}") for m in MEASURES],
                             *[(quantile(m, 0.75) - quantile(m, 0.5)).alias(f"spread_{m}") for m in MEASURES])
    same = [F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in groups]
    normal = F.lit(True)
    for measure, units in MEASURES.items():
        size, upper = F.greatest(F.col(units), F.lit(1)), F.col(f"upper_{measure}")
        chance = F.sqrt(F.greatest(upper, 1 / size) / size)
        normal &= F.col(measure) <= upper + fences * F.greatest(F.col(f"spread_{measure}"), chance)
    return counted.join(limits, same, "left").select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(normal, F.lit(True))).alias("kept"))


def _less(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _counts(documents: DataFrame, id_column: str, text_column: str, group_columns: tuple[str, ...]) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), text.alias("text"),
                            *[F.col(g).cast("string").alias(f"group_{i}") for i, g in enumerate(group_columns)])
    trimmed = F.trim("text", F.lit(_SPACE))
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(_SPACE)) != "")
    rows = rows.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+")))
    rows = rows.withColumn("lines", lines).select(
        "id", *[c for c in rows.columns if c.startswith("group_")],
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - _less(F.col("text"), _SPACE)).cast("long").alias("word_chars"),
        _less(F.col("text"), _SYMBOLS).cast("long").alias("n_symbols"),
        _less(F.col("text"), "!?=_~^{}[]\\/").alias("n_marks"),
        _less(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    rows = rows.withColumn("windows", F.when(F.col("n_words") < 5, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), (F.col("n_words") - 5).cast("int")),
        lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(5)])))).drop("hashes")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("ordered", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))))).drop("windows")
    twice = F.filter("ordered", lambda one, k: (one["window"] == F.get("ordered", k + 1)["window"])
                     | F.coalesce((k > 0) & (one["window"] == F.get("ordered", k - 1)["window"]), F.lit(False)))
    rows = rows.withColumn("starts", F.sort_array(F.transform(twice, lambda one: one["at"]))).drop("ordered")
    covered = F.aggregate(F.transform("starts", lambda start, k: F.least(F.lit(5), F.coalesce(F.get("starts", k + 1) - start, F.lit(5)))),
                          F.lit(0).cast("long"), lambda total, words: total + words)
    rows = rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("starts")
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return rows.withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "symbol_share": share("n_symbols", "word_chars"), "mark_share": share("n_marks", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"), "line_share": share("n_dup_lines", "n_lines"),
        "word_length": share("word_chars", "n_words")}).drop("n_marks", "n_capitals")
