import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds documents from (doc_id, text[, source]) rows."""

    def build(*rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, COLUMNS)

    return build


@pytest.fixture(scope="session")
def prose():
    """Made-up prose of different words: ``prose(seed, words)``."""
    import random

    def build(seed, words):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(words))

    return build
