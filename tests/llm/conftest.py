import pytest

WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ironwood juniper larch maple oak pine rowan spruce".split()


def prose(number: int, length: int, start: int = 0) -> str:
    """Made-up text: the same number always gives the same words."""
    return " ".join(WORDS[(number * 7919 + i * i * 31 + i * number) % 16] + str((number + i) % 97)
                    for i in range(start, start + length))


@pytest.fixture(scope="session")
def make_docs(spark):
    """A document table from texts, or from (doc_id, text) pairs, with columns
    whose names could clash with those of an operator."""
    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, None, None if n % 3 else f"src{n % 2}", None, "x", 1.5) for n, (i, t) in enumerate(rows)],
            "doc_id long, text string, lang string, source string, n_chars long, shard string, size double")
    return make
