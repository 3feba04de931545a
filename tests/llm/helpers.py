"""Small document tables; all texts are made up for the tests."""

import random

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "lem", "sor", "vin", "dax") for b in ("na", "mo", "tis", "rel", "gup", "fen", "zo")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(n))


def table(spark, rows):
    """(doc_id, text[, source]) rows with extra columns whose names operators use themselves."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "s1", 1, "x", 2) for r in rows]
    return spark.createDataFrame(full, "doc_id long, text string, source string, n long, hash string, key long")


ODD = [(None, "alone"), (1, None), (2, ""), (3, " \n\t "), (3, " \n\t "), (4, "a"), (5, "word " * 3000)]
