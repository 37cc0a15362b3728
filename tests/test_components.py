"""Connected components and letter terms on small made-up rows."""

import random

from pyspark.sql import functions as F

from transitwx.functions.text import letter_terms
from transitwx.operators.components import component_labels


def test_long_chains_are_one_component(spark):
    names = list(range(1, 151))
    random.Random(1).shuffle(names)
    edges = list(zip(names, names[1:])) + [(500, 501), (501, 500), (700, 700), (None, 3)]
    got = {r.node: r.label for r in component_labels(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(names, 1), 500: 500, 501: 500, 700: 700}


def test_terms_are_split_before_they_are_lowered(spark):
    row = spark.range(1).select(letter_terms(F.lit("Signal at \u0130stanbul")).alias("t")).first()
    assert row.t == ["signal", "at", "i\u0307stanbul"]
