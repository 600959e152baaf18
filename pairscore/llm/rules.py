"""Quality rules whose thresholds adapt to each language and source.

A few fixed rules catch texts that are broken in any corpus.  All other limits come
from the corpus: every measure of a text is compared with the spread of that measure
among texts of the same language and source, read from mergeable quantile sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairscore.llm.tables import SPACES, read_table, written

SYMBOLS = "#*$%&|<>"
#: Measures with an upper limit: the name, and the least spread and least limit that make sense.
MEASURES = {
    "symbol_share": (0.005, 0.05),      # symbols per character in words
    "dup_line_share": (0.02, 0.5),      # repeated lines
    "word_length": (0.2, 8.0),          # mean characters per word
}


def text_measures(docs: DataFrame, window: int = 5) -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text.

    Returns ``doc_id, lang, source`` and the longs ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_lines``.  Repetition inside a text is found by
    sorting the hashes of its word windows, so its cost follows the text's length.
    A null or empty text has only zeros.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    rows = (docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                        F.col("source").cast("string"), text.alias("text"))
            .withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn("_lines", lines))
    starts = F.when(F.size("_words") >= window, F.sequence(F.lit(1), F.size("_words") - (window - 1)))
    windows = F.transform(starts, lambda i: F.xxhash64(
        *[F.element_at("_words", i + k) for k in range(window)]))
    rows = rows.withColumn("_windows", windows)
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    def repeated(p: Column) -> Column:
        """Starts of windows that occur twice or more, in order."""
        found = F.filter(p, lambda x, i: same(x, F.get(p, i - 1)) | same(x, F.get(p, i + 1)))
        return F.array_sort(F.transform(found, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        """Words covered by windows that start at the given places."""
        gaps = F.transform(at, lambda x, i: F.least(
            F.coalesce(F.get(at, i + 1) - x, F.lit(window)), F.lit(window)))
        return F.aggregate(gaps, F.lit(0), lambda a, g: a + g)

    def bind(value: Column, then) -> Column:
        """``then(value)`` with ``value`` computed once."""
        return F.transform(F.array(value), then)[0]

    any_twice = F.size(F.array_distinct("_windows")) < F.size("_windows")
    letters = F.translate("text", SPACES, "")
    count = {
        "n_words": F.size("_words"), "word_chars": F.length(letters),
        "n_symbols": F.length("text") - F.length(F.translate("text", SYMBOLS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(any_twice, bind(placed, lambda p: bind(repeated(p), covered)))
        .otherwise(0),
        "n_lines": F.size("_lines"),
    }
    return rows.select("doc_id", "lang", "source",
                       *[c.cast("long").alias(name) for name, c in count.items()])


def _shares(rows: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return (rows.withColumn("symbol_share", F.col("n_symbols") / F.greatest("word_chars", F.lit(1)))
            .withColumn("dup_line_share", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))
            .withColumn("word_length", F.col("word_chars") / words))


def adaptive_limits(rows: DataFrame, spreads: float = 6.0, least_rows: int = 200) -> DataFrame:
    """Upper limits ``max_<measure>`` per language and source, one row each.

    A limit lies ``spreads`` interquartile ranges above the upper quartile of the texts
    that pass the fixed rules.  The sketches of a source with fewer than ``least_rows``
    such texts are too rough: it uses those of its language, merged from all its sources,
    or else of all texts.  So that a source full of junk does not set its own standard, no
    limit is above that of the other sources of its language.  Where these are too few,
    the others of all languages count, but not for the length of words.
    """
    passed = ~F.col("base_failed")
    sketches = written(rows.groupBy("lang", "source").agg(
        F.count(F.when(passed, 1)).alias("n"),
        *[F.kll_sketch_agg_double(F.when(passed, F.col(m))).alias(m) for m in MEASURES]),
        "quality-sketches")

    def merged(groups: DataFrame, level: str, *keys: str) -> DataFrame:
        """One row per key, with columns ``<name>_<level>`` and the keys as ``_<key>_<level>``."""
        found = groups.where("n > 0").groupBy(*keys).agg(
            F.sum("n").alias("_n"), *[F.kll_merge_agg_double(m).alias(f"_{m}") for m in MEASURES])
        return found.select(*[F.col(k).alias(f"_{k}_{level}") for k in keys],
                            *[F.col(f"_{c}").alias(f"{c}_{level}") for c in ("n", *MEASURES)])

    def with_others(groups: DataFrame, level: str, *keys: str) -> DataFrame:
        """Add the sketches merged from the other sources; of many sources, from 15 in 16."""
        number = F.row_number().over(Window.partitionBy(*keys).orderBy("lang", "source"))
        groups = groups.withColumn("part", number % 16)  # one row per source
        sixteenths = merged(groups, "part", *keys, "part").select(
            *[F.col(f"_{k}_part").alias(k) for k in (*keys, "part")],
            *[F.col(f"{c}_part").alias(c) for c in ("n", *MEASURES)])
        others = merged(sixteenths.withColumn("but", F.explode(F.sequence(F.lit(0), F.lit(15))))
                        .where("but <> part"), level, *keys, "but")
        same = F.col("part") == F.col(f"_but_{level}")
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}_{level}"))
        return groups.join(others, same, "left").drop("part")

    levels = with_others(with_others(sketches, "others", "lang"), "elsewhere")
    levels = (levels.join(merged(sketches, "lang", "lang"),
                          F.col("lang").eqNullSafe(F.col("_lang_lang")), "left")
              .join(F.broadcast(merged(sketches, "all")), F.lit(True), "left"))  # one row

    def limit(measure: str) -> Column:
        spread, floor = MEASURES[measure]

        def above(sketch: Column) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            return high + spreads * F.greatest(high - low, F.lit(spread))

        own = above(F.when(F.col("n") >= least_rows, F.col(measure))
                    .when(F.col("n_lang") >= least_rows, F.col(f"{measure}_lang"))
                    .when(F.col("n_all") > 0, F.col(f"{measure}_all")))
        others = F.when(F.col("n_others") >= least_rows, F.col(f"{measure}_others"))
        if measure != "word_length":
            others = others.when(F.col("n_elsewhere") >= least_rows, F.col(f"{measure}_elsewhere"))
        return F.greatest(F.least(own, above(others)), F.lit(floor))

    return levels.select("lang", "source", *[limit(m).alias(f"max_{m}") for m in MEASURES])


def judge_quality(docs: DataFrame, spreads: float = 6.0, least_rows: int = 200) -> DataFrame:
    """The counts of every text, whether a fixed rule fails it, and whether it is kept.

    ``base_failed``: under 10 words, or over 20% of the words in repeated windows.
    ``kept``: no fixed rule fails and no measure is above the limit for the text's
    language and source.  Null languages and sources are groups of their own; null
    and empty texts fail; repeated rows count each; an empty table gives an empty
    result.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = _shares(written(text_measures(docs), "text-measures")).withColumn("base_failed", failed)
    limits = adaptive_limits(rows, spreads, least_rows).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        *[f"max_{m}" for m in MEASURES])
    judged = rows.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                       & F.col("source").eqNullSafe(F.col("_source")))
    fits = F.lit(True)
    for m in MEASURES:
        fits = fits & (F.col(m) <= F.col(f"max_{m}"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & fits).alias("kept"), *MEASURES, *[f"max_{m}" for m in MEASURES])


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))
