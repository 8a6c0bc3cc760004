import pytest

from eventlens.plans import behavior_log as L
from eventlens.plans import behavior_log_sql as S
from eventlens.sources.behavior_lines import parse_lines, rejected_lines, valid_behaviors
from tests.support import check_against_sql

CASES = [
    (L.ingest_behaviors_job, S.INGEST_BEHAVIORS_SQL),
    (L.behavior_rejects_job, S.BEHAVIOR_REJECTS_SQL),
    (L.hot_items_from_log_job, S.HOT_ITEMS_FROM_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    check_against_sql(job(spark, base), base, sql)


def test_edge_lines(spark):
    lines = [
        ("f", 1, "1,10,3,pv,1700000000,extra"),   # extra field ignored
        ("f", 2, "1,10,3"),                       # short
        ("f", 3, "x,10,3,pv,1700000000"),         # non-numeric id
        ("f", 4, "user_id,item_id,category_id,behavior,ts"),
        ("f", 5, ""),                             # blank
        ("f", 6, "1, 10,3,pv,1700000000"),        # padded
        ("f", 7, "1,10,3,pv,1700000000\r"),       # carriage return
        ("f", 8, '1,10,3,"pv",1700000000'),       # quoted behaviour is kept as written
        ("f", 9, "+1,-10,007,pv,1700000000"),     # signs and leading zeros are integers
        ("f", 10, "1,10,2147483648,pv,1"),        # category beyond 32 bits
        ("f", 11, "1,10,,pv,1"),                  # blank field
        ("f", 1, "1,10,3,pv,1700000000,extra"),   # the same line landed twice
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, value string")
    parsed = parse_lines(df)
    ok = {r.line_no: r for r in valid_behaviors(parsed).collect()}
    bad = {r.line_no: r.reason for r in rejected_lines(parsed).collect()}
    assert sorted(ok) == [1, 8, 9]
    assert ok[8].behavior == '"pv"'
    assert (ok[9].user_id, ok[9].item_id, ok[9].category_id) == (1, -10, 7)
    assert bad == {2: "too_few_fields", 3: "bad_number", 4: "bad_number", 5: "too_few_fields",
                   6: "bad_number", 7: "bad_number", 10: "bad_number", 11: "bad_number"}
