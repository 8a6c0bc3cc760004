import random

import pytest

from eventlens.operators.components import linked_groups
from eventlens.plans import traffic as T
from eventlens.plans import traffic_sql as S
from tests.support import check_against_sql

CASES = [(T.category_flow_job, S.CATEGORY_FLOW_SQL), (T.peak_visitors_job, S.PEAK_VISITORS_SQL), (T.linked_accounts_job, S.LINKED_ACCOUNTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert check_against_sql(job(spark, base), base, sql)


def test_chains_and_stars_are_one_group(spark):
    rng = random.Random(8)
    names = rng.sample(range(-5000, 5000), 700)
    links = [(names[k], names[k + 1]) for k in range(299)]  # a chain
    links += [(names[300], x) for x in names[301:500]] + [(x, x) for x in names[500:520]]  # a star, and things on their own
    links += [(names[k], names[rng.randrange(520, 700)]) for k in range(520, 700)]
    first = {x: x for x in names}
    for _ in names:
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    found = {r.member: r.first for r in linked_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {x: m for x, m in first.items() if m != x}


def test_presence_spans_hours(spark):
    rows = [(1, 1000 * k) for k in range(12)] + [(2, 3599), (2, 3600), (3, 20000), (1, 0)]
    log = spark.createDataFrame([(u, 1, 1, "pv", ts, None) for u, ts in rows],
                                "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint, received_at timestamp")
    assert {tuple(r) for r in T.peak_visitors(log).collect()} == {
        (3600000, 2, 3599), (7200000, 2, 3600), (10800000, 1, 7200), (14400000, 1, 10800), (21600000, 1, 20000), (25200000, 1, 21600)}
    assert T.peak_visitors(log.limit(0)).count() == 0
