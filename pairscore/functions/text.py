"""Text column expressions: tokenizing, stop words, query terms and search keys.

All of these are native Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six white-space characters a token boundary is made of: space, tab, line
# feed, vertical tab, form feed and carriage return.  A no-break space is not one.
SEPARATOR_CLASS = "[ \\t\\n\\x0B\\f\\r]"
SEPARATORS_BUT_SPACE = "\t\n\x0b\f\r"

# Spark's default English stop-word list (181 words, in its own order), as
# returned by StopWordsRemover.loadDefaultStopWords("english").
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lower-case and split at every single separator character.

    Empty pieces before or between separators are kept as ``""`` tokens, empty
    pieces at the end are dropped; empty text gives ``[""]`` and text made only of
    separators gives ``[]``.  Punctuation stays attached.  Null text is null.
    """
    # Every separator becomes a space, so trailing ones go with a plain right
    # trim and the split is on one literal character (no regex engine involved).
    spaced = F.translate(F.lower(_text(text)), SEPARATORS_BUT_SPACE, " " * len(SEPARATORS_BUT_SPACE))
    stripped = F.rtrim(spaced)
    return (
        F.when(spaced == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def token_pieces(text: Column | str) -> tuple[Column, Column]:
    """``(pieces, blank)`` for exploding tokens without building a conditional array.

    ``pieces`` is the text split at separators with trailing separators removed
    (empty text gives ``[""]``); ``blank`` is true for text made only of
    separators, whose single ``""`` piece is not a token.  Exploding ``pieces``
    and dropping rows where ``blank`` holds yields exactly ``tokenize(text)``.
    """
    spaced = F.translate(F.lower(_text(text)), SEPARATORS_BUT_SPACE, " " * len(SEPARATORS_BUT_SPACE))
    stripped = F.rtrim(spaced)
    return F.split(stripped, " ", -1), (stripped == "") & (spaced != "")


def is_lowercase_stop_word(token: Column | str) -> Column:
    """``is_stop_word`` for tokens that are already lower-case (as tokenize makes them)."""
    return _text(token).isin(list(ENGLISH_STOP_WORDS))


def is_stop_word(token: Column | str) -> Column:
    """True for tokens in the English stop-word list, ignoring case."""
    return F.lower(_text(token)).isin(list(ENGLISH_STOP_WORDS))


def remove_stop_words(tokens: Column | str) -> Column:
    """Drop stop words from a token array, keeping order and repeats of the rest."""
    return F.filter(_text(tokens), lambda t: ~is_stop_word(t))


def query_terms(search_term: Column | str) -> Column:
    """Split a search term at each single space, dropping trailing empty pieces.

    Only the space character separates; an empty term gives ``[""]`` and a term of
    spaces only gives ``[]``.
    """
    text = _text(search_term)
    stripped = F.rtrim(text)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def containment_hits(search_term: Column | str, text: Column | str) -> Column:
    """How many query terms (repeats included) occur as a substring of ``text``.

    Case-sensitive and unstemmed; a term counts at most once however often it
    occurs; the empty term always occurs.  Nulls read as empty text.
    """
    body = F.coalesce(_text(text), F.lit(""))
    terms = query_terms(F.coalesce(_text(search_term), F.lit("")))
    return F.size(F.filter(terms, lambda t: F.instr(body, t) > 0)).cast("int")


def search_key(search_term: Column | str) -> Column:
    """Normalised search key: lower-cased, trimmed, inner white-space runs made one space."""
    text = F.lower(F.coalesce(_text(search_term), F.lit("")))
    collapsed = F.regexp_replace(text, "\\s+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")
