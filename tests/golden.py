"""A hand-sized catalogue whose twelve features were worked out independently.

The rows are made up for the test.  Expected values come from the formulas
(TF-IDF over pairs per field, cosine / Euclidean / Tanimoto on the raw
weights, raw term containment) evaluated by hand in NumPy with hand-made stems.
"""

PAIRS = [
    (1, 100, "Steel Angle Bracket", "angle brackets", "3.0"),
    (2, 100, "Steel Angle Bracket", "wood screw", "1.0"),
    (3, 101, "Wood Screws for Decks", "wood screw", "2.67"),
    (4, 102, "Cordless Drill", "the", "1.33"),
    (5, 102, "Cordless Drill", "drill  bit", "2.0"),
]
ATTRIBUTES = [
    (100, "Material", "steel"), (100, "Type", "angle bracket"), (101, "Material", "wood"),
    (101, "Finish", None), (999, "Brand", "orphan"),
]
DESCRIPTIONS = [(100, "A bracket for wood framing"), (101, "Coated screws for wood decks")]

FEATURES = {
    1: (0.816497, 0.526430, 0.653016, 0.462035, 0.413235, 0.274147, 0.816497, 0.526430, 0.653016, 0, 0, 1),
    2: (0.000000, 0.392169, 0.000000, 0.270273, 0.447517, 0.155690, 0.000000, 0.392169, 0.000000, 0, 1, 0),
    3: (0.816497, 0.446577, 0.497915, 0.546648, 0.380044, 0.281495, 0.707107, 0.554622, 0.541471, 0, 2, 1),
    4: (1.000000, 0.504985, 0.000000, 1.000000, 0.590616, 0.000000, 1.000000, 0.590616, 0.000000, 0, 0, 0),
    5: (0.408248, 0.363778, 0.199332, 0.577350, 0.383773, 0.228008, 0.577350, 0.383773, 0.228008, 1, 1, 1),
}
