"""Porter2 stems against published and hand-worked examples."""

from __future__ import annotations

from pyspark.sql import functions as F

from pairscore.functions.stem import stem

EXAMPLES = {
    # Sample vocabulary of the English Snowball stemmer.
    "consign": "consign", "consigned": "consign", "consigning": "consign",
    "consignment": "consign", "consist": "consist", "consisted": "consist",
    "consistency": "consist", "consistent": "consist", "consistently": "consist",
    "consisting": "consist", "consists": "consist", "consolation": "consol",
    "consolations": "consol", "consolatory": "consolatori", "console": "consol",
    "consoled": "consol", "consoles": "consol", "consolidate": "consolid",
    "consolidated": "consolid", "consolidating": "consolid", "consoling": "consol",
    "consolingly": "consol", "consols": "consol", "consonant": "conson", "consort": "consort",
    "consorted": "consort", "consorting": "consort", "conspicuous": "conspicu",
    "conspicuously": "conspicu", "conspiracy": "conspiraci", "conspirator": "conspir",
    "conspirators": "conspir", "conspire": "conspir", "conspired": "conspir",
    "conspiring": "conspir", "constable": "constabl", "constables": "constabl",
    "constance": "constanc", "constancy": "constanc", "constant": "constant",
    "knack": "knack", "knackeries": "knackeri", "knacks": "knack", "knag": "knag",
    "knave": "knave", "knaves": "knave", "knavish": "knavish", "kneaded": "knead",
    "kneading": "knead", "knee": "knee", "kneel": "kneel", "kneeled": "kneel",
    "kneeling": "kneel", "kneels": "kneel", "knees": "knee", "knell": "knell",
    "knelt": "knelt", "knew": "knew", "knick": "knick", "knif": "knif", "knife": "knife",
    "knight": "knight", "knightly": "knight", "knights": "knight", "knit": "knit",
    "knits": "knit", "knitted": "knit", "knitting": "knit", "knives": "knive", "knob": "knob",
    "knobs": "knob", "knock": "knock", "knocked": "knock", "knocker": "knocker",
    "knockers": "knocker", "knocking": "knock", "knocks": "knock", "knopp": "knopp",
    "knot": "knot", "knots": "knot",
    # Rules worked by hand.
    "caresses": "caress", "ponies": "poni", "ties": "tie", "brackets": "bracket",
    "cordless": "cordless", "running": "run", "framing": "frame", "coated": "coat",
    "agreed": "agre", "relational": "relat", "generously": "generous", "angle": "angl",
    "hopping": "hop", "hoped": "hope", "happy": "happi", "generation": "generat",
    "gas": "gas", "gaps": "gap", "kiwis": "kiwi", "cries": "cri", "cry": "cri",
    "by": "by", "say": "say", "youth": "youth", "yelling": "yell", "enjoying": "enjoy",
    # Exceptions.
    "skies": "sky", "dying": "die", "news": "news", "innings": "inning", "only": "onli",
    # Punctuation is not a letter; the empty token stays empty.
    "screws,": "screws,", "": "",
}


def test_stems(spark):
    df = spark.createDataFrame(list(EXAMPLES.items()), "token string, expected string")
    rows = df.select("token", "expected", stem("token").alias("stem")).collect()
    wrong = [(r.token, r.expected, r.stem) for r in rows if r.stem != r.expected]
    assert wrong == []


def test_stem_is_null_safe_and_pure(spark):
    df = spark.createDataFrame([(None,), ("running",), ("running",)], "token string")
    got = [r.s for r in df.select(stem("token").alias("s")).collect()]
    assert got == [None, "run", "run"]


def test_stem_survives_filters_and_joins(spark):
    # A filter on the stem is pushed below the projection; the plan must stay small.
    tokens = spark.createDataFrame([("brackets",), ("framing",)], "token string")
    stems = tokens.withColumn("stem", stem("token"))
    other = spark.createDataFrame([("bracket", 1)], "stem string, n int")
    assert stems.join(other, "stem").where(F.col("stem") != "x").count() == 1
