import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table, with a column that clashes with result names, from (doc_id, text) pairs."""
    def build(rows):
        return spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, score string")

    return build
