"""Reports without reference SQL, checked against brute force on the small tables."""

import bisect
import math

from chatlake import jobs
from chatlake.sources.exports import read_silver


def test_silver_sample_holds_the_smallest_ids(spark, data_root):
    sf = f"{data_root}/odd"
    got = [r.ID for r in jobs.silver_sample(spark, sf).collect()]
    ids = sorted(r.ID for r in read_silver(spark, sf).select("ID").collect() if r.ID is not None)
    assert got == ids[:10]


def test_confidence_quantiles_are_within_one_percent_of_rank(spark, data_root):
    sf = f"{data_root}/odd"
    rows = read_silver(spark, sf).select("INTENT_NAME", "INTENT_CONFIDENCE").collect()
    groups = {}
    for r in rows:
        c = r.INTENT_CONFIDENCE
        if c is not None and not math.isnan(c):
            groups.setdefault(r.INTENT_NAME, []).append(c)
    got = {r.INTENT_NAME: r for r in jobs.approx_confidence_quantiles(spark, sf).collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        values.sort()
        n = len(values)
        assert got[name].n == n
        for q, value in ((0.5, got[name].p50), (0.9, got[name].p90)):
            lo = bisect.bisect_left(values, value) + 1
            hi = bisect.bisect_right(values, value)
            target = q * n
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack, (name, q, value)


def test_top_intents_ranks_without_gaps(spark, data_root):
    rows = jobs.top_intents(spark, f"{data_root}/odd").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    totals = [r.total for r in rows]
    assert totals == sorted(totals, reverse=True)
