"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE = "the quick brown fox jumps over the lazy dog while seven tired editors count every word twice"

# Invented texts: copies, near copies, nulls, empty and very long ones, repeats and odd characters.
TEXTS = [
    f"{LINE}. A first story about harbours, tides and lanterns follows here.", None, "", "   \n\t ",
    f"{LINE}. A first story about harbours, tides and lanterns follows here.",
    f"Before it all. {LINE}. Another ending, ünïcödé and 漢字 included.", "one", "one two",
    "x" * 450, "ab " * 300, " ".join(f"word{i}" for i in range(5000)), f"{LINE}\n" * 4,
    "### $$$ %%% &&& ||| <<< >>> *** ### $$$ %%% &&&", "tab\tand\x0bfeed\x0cand\x1cseparator",
    f"{LINE}. A first story about harbours, tides and lanterns follows HERE.",
]


def documents(spark: SparkSession) -> DataFrame:
    """``TEXTS`` twice over, with null languages and sources and columns with clashing names."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", 1, "x", "y")
            for i, t in enumerate(TEXTS * 2)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, "
              "size string, score string")


def pandas_of(df: DataFrame):
    return df.toPandas().sort_values("doc_id").reset_index(drop=True)
