"""English (Porter2 / Snowball) stemming as native Spark column expressions.

The stemmer is written from the published description of the algorithm
(M. F. Porter, "Snowball: A language for stemming algorithms", 2001, English
stemmer): exceptional forms, regions R1 and R2, then steps 0 (apostrophes),
1a-1c and 2-5, and the final ``Y`` -> ``y``.

``stem(col)`` is one JVM expression.  Intermediate values are bound once with a
one-element ``transform`` (a "let"), so a step that looks at the word several
times does not copy the previous steps into itself: the expression grows
linearly with the number of steps.  That also keeps Catalyst's predicate
pushdown from inlining a deep alias chain when a filter on the stem (or its
hash bucket) is pushed below the projection.

Letters other than ``a``-``z`` count as non-vowels, so punctuated tokens are
stemmed as they stand (``screws,`` keeps its ``s``).  The stem depends only on
the token.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole words with a fixed stem (Porter2's first exception list).
EXCEPTIONAL_FORMS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}

# Words left alone once step 1a has run (Porter2's second exception list).
INVARIANT_AFTER_1A = (
    "inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed",
)

# Prefixes whose end marks R1 directly.
R1_PREFIXES = ("gener", "commun", "arsen")

# Step 2 suffixes and their replacements ("ogi" and "li" carry extra conditions).
STEP2_SUFFIXES = {
    "tional": "tion", "enci": "ence", "anci": "ance", "abli": "able", "entli": "ent",
    "izer": "ize", "ization": "ize", "ational": "ate", "ation": "ate", "ator": "ate",
    "alism": "al", "aliti": "al", "alli": "al", "fulness": "ful", "ousli": "ous",
    "ousness": "ous", "iveness": "ive", "iviti": "ive", "biliti": "ble", "bli": "ble",
    "ogi": "og", "fulli": "ful", "lessli": "less", "li": "",
}

# Step 3 suffixes and their replacements ("ative" is removed only inside R2).
STEP3_SUFFIXES = {
    "tional": "tion", "ational": "ate", "alize": "al", "icate": "ic", "iciti": "ic",
    "ical": "ic", "ful": "", "ness": "", "ative": "",
}

# Step 4 suffixes, removed inside R2 ("ion" only after "s" or "t").
STEP4_SUFFIXES = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ism",
    "ate", "iti", "ous", "ive", "ize", "ion",
)

VOWEL = "[aeiouy]"
NON_VOWEL = "[^aeiouy]"
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
LI_ENDINGS = "[cdeghkmnrt]"



def _let(value: Column, body) -> Column:
    """Bind ``value`` once and evaluate ``body(value)``."""
    return F.transform(F.array(value), body)[0]


def _longest_suffix(word: Column, suffixes) -> Column:
    """The longest of ``suffixes`` that ends ``word``, or ``""``.

    A lazy prefix makes the regex try the earliest start, i.e. the longest suffix.
    """
    alternatives = "|".join(sorted(suffixes, key=len, reverse=True))
    return F.regexp_extract(word, f"(?s)^.*?({alternatives})$", 1)


def _drop_last(word: Column, n: Column | int) -> Column:
    n = F.lit(n) if isinstance(n, int) else n
    return word.substr(F.lit(1), F.greatest(F.length(word) - n, F.lit(0)))


def _ends_short_syllable(word: Column) -> Column:
    """Porter2 short syllable at the end of ``word``."""
    return word.rlike(f"{NON_VOWEL}{VOWEL}[^aeiouywxY]$") | word.rlike(f"^{VOWEL}{NON_VOWEL}$")


def _map_literal(mapping: dict[str, str]) -> Column:
    items = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


def _state(w: Column, p1: Column, p2: Column) -> Column:
    return F.struct(w.alias("w"), p1.alias("p1"), p2.alias("p2"))


def _with_word(s: Column, w: Column) -> Column:
    return _state(w, s["p1"], s["p2"])


REGION_RE = f"^({NON_VOWEL}*{VOWEL}+{NON_VOWEL})"
PREFIX_RE = "^(" + "|".join(R1_PREFIXES) + ")"
DOUBLE_RE = "(" + "|".join(DOUBLES) + ")$"


def _prelude(token: Column) -> Column:
    """Drop an initial apostrophe and mark consonant ``y`` as ``Y``."""
    return F.regexp_replace(
        F.regexp_replace(F.regexp_replace(token, "^'", ""), "^y", "Y"), f"({VOWEL})y", "$1Y")


def _regions(w: Column) -> Column:
    """State ``(w, p1, p2)``: R1 and R2 start at 0-based offsets p1 and p2."""
    def with_p1(m1: Column) -> Column:
        p1 = (F.when(w.rlike(PREFIX_RE), F.length(F.regexp_extract(w, PREFIX_RE, 1)))
              .when(F.length(m1) > 0, F.length(m1))
              .otherwise(F.length(w)))
        return _let(p1, lambda p1v: _let(
            F.regexp_extract(w.substr(p1v + 1, F.length(w) + 1), REGION_RE, 1),
            lambda m2: _state(w, p1v, F.when(F.length(m2) > 0, p1v + F.length(m2))
                              .otherwise(F.length(w)))))
    return _let(F.regexp_extract(w, REGION_RE, 1), with_p1)


def _step1a(s: Column) -> Column:
    def plural(w: Column) -> Column:
        return (F.when(w.endswith("sses"), _drop_last(w, 2))
                .when(w.rlike("(ied|ies)$"),
                      F.when(F.length(w) > 4, F.concat(_drop_last(w, 3), F.lit("i")))
                      .otherwise(F.concat(_drop_last(w, 3), F.lit("ie"))))
                .when(w.rlike("(us|ss)$"), w)
                .when(w.endswith("s") & _drop_last(w, 2).rlike(VOWEL), _drop_last(w, 1))
                .otherwise(w))
    return _with_word(s, _let(F.regexp_replace(s["w"], "('s'|'s|')$", ""), plural))


def _step1b(s: Column) -> Column:
    w, p1 = s["w"], s["p1"]

    def with_suffix(sfx: Column) -> Column:
        def with_base(base: Column) -> Column:
            return (
                F.when(sfx.isin("eed", "eedly"),
                       F.when(F.length(base) >= p1, F.concat(base, F.lit("ee"))).otherwise(w))
                .when(sfx.isin("ed", "edly", "ing", "ingly") & base.rlike(VOWEL),
                      F.when(base.rlike("(at|bl|iz)$"), F.concat(base, F.lit("e")))
                      .when(base.rlike(DOUBLE_RE), _drop_last(base, 1))
                      .when((F.length(base) == p1) & _ends_short_syllable(base),
                            F.concat(base, F.lit("e")))
                      .otherwise(base))
                .otherwise(w))
        return _let(_drop_last(w, F.length(sfx)), with_base)
    suffixes = ("eed", "eedly", "ed", "edly", "ing", "ingly")
    return _with_word(s, _let(_longest_suffix(w, suffixes), with_suffix))


def _step1c(s: Column) -> Column:
    return _with_word(s, F.regexp_replace(s["w"], f"(?s)^(.+{NON_VOWEL})[yY]$", "$1i"))


def _replace_suffix(s: Column, suffixes: dict[str, str], condition) -> Column:
    """Replace the longest matching suffix when ``condition(sfx, base, s)`` holds."""
    w = s["w"]
    replacements = _map_literal(suffixes)

    def with_suffix(sfx: Column) -> Column:
        return _let(_drop_last(w, F.length(sfx)), lambda base: F.when(
            (sfx != "") & condition(sfx, base, s),
            F.concat(base, F.try_element_at(replacements, sfx))).otherwise(w))
    return _with_word(s, _let(_longest_suffix(w, suffixes), with_suffix))


def _step2(s: Column) -> Column:
    return _replace_suffix(s, STEP2_SUFFIXES, lambda sfx, base, st: (
        (F.length(base) >= st["p1"])
        & F.when(sfx == "ogi", base.endswith("l"))
        .when(sfx == "li", base.rlike(LI_ENDINGS + "$"))
        .otherwise(F.lit(True))))


def _step3(s: Column) -> Column:
    return _replace_suffix(s, STEP3_SUFFIXES, lambda sfx, base, st: (
        (F.length(base) >= st["p1"])
        & F.when(sfx == "ative", F.length(base) >= st["p2"]).otherwise(F.lit(True))))


def _step4(s: Column) -> Column:
    return _replace_suffix(s, {sfx: "" for sfx in STEP4_SUFFIXES}, lambda sfx, base, st: (
        (F.length(base) >= st["p2"])
        & F.when(sfx == "ion", base.rlike("[st]$")).otherwise(F.lit(True))))


def _step5(s: Column) -> Column:
    w, p1, p2 = s["w"], s["p1"], s["p2"]
    return _with_word(s, _let(_drop_last(w, 1), lambda base: (
        F.when(w.endswith("e") & ((F.length(base) >= p2)
                                  | ((F.length(base) >= p1) & ~_ends_short_syllable(base))), base)
        .when(w.endswith("l") & (F.length(base) >= p2) & base.endswith("l"), base)
        .otherwise(w))))


def stem(token: Column | str) -> Column:
    """The Porter2 stem of ``token`` (null stays null)."""
    if isinstance(token, str):
        return _stem_of_column(token)
    return _stem_expression(token)


@functools.lru_cache(maxsize=64)
def _stem_of_column(name: str) -> Column:
    # Building the expression takes a few thousand calls into the JVM; a column
    # expression is immutable and unresolved, so one copy per name is reused.
    return _stem_expression(F.col(name))


def _stem_expression(token: Column) -> Column:

    def after_1a(s: Column) -> Column:
        state = s
        for step in (_step1b, _step1c, _step2, _step3, _step4, _step5):
            state = _let(state, step)
        return F.when(s["w"].isin(*INVARIANT_AFTER_1A), s["w"]).otherwise(
            F.translate(state["w"], "Y", "y"))

    def stem_bound(t: Column) -> Column:
        regions = _let(_prelude(t), _regions)
        steps = _let(_let(regions, _step1a), after_1a)
        exceptional = F.try_element_at(_map_literal(EXCEPTIONAL_FORMS), t)
        return F.coalesce(exceptional, F.when(F.length(t) < 3, t).otherwise(steps))
    return _let(token, stem_bound)


def with_stem(df: DataFrame, token_col: str = "token", stem_col: str = "stem") -> DataFrame:
    """Append ``stem_col``, the Porter2 stem of ``token_col``."""
    return df.withColumn(stem_col, stem(token_col))
