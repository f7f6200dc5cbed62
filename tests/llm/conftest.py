import pytest
from pyspark.sql import types as T

#: Texts that strain an operator: null, empty, blank, repeated, very long, without spaces, marks of other tools.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "a b c d e f g h", "x" * 30_000, "é ß 日本 \x00 ▁ 　 end",
             "word " * 8000, "Line one.\n\n\nLine two!!\n", "a  b   c "]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in every column, repeated rows and columns named like those that operators make."""
    rows = [(i, text, "en" if i % 3 else None, f"src{i % 2}" if i % 4 else None, None if text is None else len(text),
             "mine", "mine", 1.5, [1]) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[5], (None, *rows[7][1:]), (None,) * 9]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long,"
                                       " fingerprint string, component_id string, score double, ids array<int>")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")


@pytest.fixture(scope="session")
def make_docs(spark):
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("source", T.StringType())])
    return lambda texts, sources=None: spark.createDataFrame(
        [(i, text, (sources or {}).get(i, f"src{i}")) for i, text in enumerate(texts)], schema)
