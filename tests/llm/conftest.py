import pytest

# Rows that no operator may stumble over: NULLs, blanks, repeats, a long text, names the operators use themselves.
ODD = [(1, None), (2, ""), (3, " \n\t"), (None, "a text without an id"), (4, "twice the same"), (4, "twice the same"),
       (5, "long " * 60_000), (6, "Ünïcödé wörds, 漢字 and 🙂"), (7, "12 34 56")]


@pytest.fixture(scope="session")
def odd(spark):
    own = ["_key", "_row", "_bucket", "_local", "_group", "_at", "_start", "_found", "_known", "_seen", "_pid", "_off", "kept"]
    schema = "doc_id long, text string, lang string, " + ", ".join(f"{c} int" for c in own)
    return spark.createDataFrame([(i, t, None, *range(len(own))) for i, t in ODD], schema)


@pytest.fixture(scope="session")
def none(odd):
    return odd.limit(0)
