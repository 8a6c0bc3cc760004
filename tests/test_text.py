import pytest
from pyspark.sql import functions as F

from eventlens.functions.text import line_tokens
from eventlens.plans import text as X
from eventlens.plans import text_sql as S
from tests.support import check_against_sql

CASES = [
    (X.windowed_word_count_job, S.WINDOWED_WORD_COUNT_SQL),
    (X.top_words_per_window_job, S.TOP_WORDS_PER_WINDOW_SQL),
    (X.word_totals_job, S.WORD_TOTALS_SQL),
    (X.publish_lines_job, S.LINE_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    check_against_sql(job(spark, base), base, sql)


def test_token_rules(spark):
    lines = ["a  b  ", " a", "", "  ", "a\tb c", "x　y", "The the.", "a b"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r.t for r in df.select(line_tokens("value").alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb", "c"], ["x　y"], ["The", "the."], ["a", "b"]]


def test_word_totals_counts_lines_once(spark):
    import datetime as dt
    now = dt.datetime(2026, 3, 2)
    rows = [("f", 1, now, "a a b"), ("f", 2, now, "a"), ("f", 3, now, "")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp, value string")
    got = {r.word: (r.word_count, r.line_count) for r in X.word_totals(df).collect()}
    assert got == {"a": (3, 2), "b": (1, 1), "": (1, 1)}
    total = X.windowed_word_count(df).agg(F.sum("word_count")).first()[0]
    assert total == 5
