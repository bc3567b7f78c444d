import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Makes a documents table from texts, or from (doc_id, text) pairs."""

    def make(texts, lang="en"):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in rows], DOCUMENTS)

    return make


@pytest.fixture()
def stored(scratch):
    """Writes tables as Parquet under their names and returns the folder."""

    def write(**tables):
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write
