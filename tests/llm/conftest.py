import random

import pytest
from pyspark.sql import functions as F

#: Names that operators use for columns of their own.
CLASHING = ["row", "key", "cell", "end", "shard", "size", "found", "rank", "fingerprint", "component_id", "taken", "_dropped"]

SCHEMA = "doc_id long, text string, lang string, source string"


def sentence(random_, n, vocabulary=400):
    return " ".join(f"w{random_.randrange(vocabulary):03d}" for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    """Invented texts with copies, near copies, nulls, empty and blank texts, odd characters and one very long text."""
    r = random.Random(4)
    texts = [sentence(r, r.randrange(1, 200)) for _ in range(60)]
    texts += texts[:10] + [t.upper() for t in texts[10:15]] + [t + " tail" for t in texts[15:20]]
    texts += [None, None, "", " \t\n", "a", "été \U0001F600 naïve", "x\x00y\x1f z", sentence(r, 40_000), "same " * 3000]
    return [(i, t, ("en", "fr", None)[i % 3], (None, "a", "b", "B", "é")[i % 5]) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    plain = spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")
    return plain.select("*", *[F.lit(-1).alias(name) for name in CLASHING])


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
