"""Small tables with odd rows for the corpus operators."""

from __future__ import annotations

import random

import pytest

WORDS = "alder birch cedar dogwood elm fir gum hazel ironwood juniper kauri larch maple neem oak pine".split()


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds ``documents`` from ``(doc_id, text)`` rows, in several partitions."""

    def make(rows):
        full = [(i, t, "en", "a", None if t is None else len(t)) for i, t in rows]
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        return spark.createDataFrame(full, schema).repartition(3)

    return make


@pytest.fixture(scope="session")
def prose():
    """Invented prose of ``n`` words, the same for the same seed."""

    def make(n, seed):
        r = random.Random(seed)
        return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))

    return make
