"""Approximate and sampled jobs checked against brute-force answers."""

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from ledgermatch.operators import positions as pos
from ledgermatch.plans import recon, summary


def _history_breaks(spark, root):
    return pos.breaks_only(recon.recon_of_all_days(spark, root))


def test_mv_diff_quantiles_are_actual_values_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.custodian_name: r for r in summary.break_mv_diff_quantiles(spark, root).collect()}
    breaks = recon.daily_recon_breaks(spark, root).filter(F.col("mv_diff").isNotNull())
    from ledgermatch.sources.tables import read_feed
    accts = read_feed(spark, root, "accounts").select("account_code", "custodian_name").distinct()
    rows = breaks.join(accts, breaks.account_id == accts.account_code, "left") \
        .select("custodian_name", "mv_diff").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.custodian_name, []).append(r.mv_diff)
    assert set(got) == set(groups)
    for name, values in groups.items():
        values.sort()
        n = len(values)
        assert got[name].breaks == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[name], col)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (name, col, v)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.snapshot_date: r for r in
           summary.approx_distinct_break_securities(spark, root).collect()}
    exact = {r.snapshot_date: r for r in _history_breaks(spark, root).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("security_id").alias("d")).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[d].distinct_securities - exact[d].d) <= 0.05 * exact[d].d for d in exact)
    assert close >= 0.95 * len(exact)
    assert all(got[d].break_rows == exact[d].n for d in exact)


def test_heavy_hitters_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.security_id: r.break_rows for r in
           summary.heavy_hitter_break_securities(spark, root).collect()}
    counts = Counter(r.security_id for r in _history_breaks(spark, root).select(
        "security_id").collect())
    n = sum(counts.values())
    for sec, c in counts.items():
        if sec is not None and c >= 0.01 * n:
            assert sec in got
    for sec, est in got.items():
        assert sec is not None and counts[sec] >= 0.005 * n
        assert abs(est - counts[sec]) <= 0.005 * n


def test_audit_sample_counts_and_membership(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    sample = recon.recon_audit_sample(spark, root, k=25, seed=3).collect()
    again = recon.recon_audit_sample(spark, root, k=25, seed=3).collect()
    assert sorted(map(tuple, sample)) == sorted(map(tuple, again))
    population = recon.daily_position_recon(spark, root).select(
        *recon.recon_audit_sample(spark, root).columns).collect()
    pop = Counter(map(tuple, population))
    picked = Counter(map(tuple, sample))
    assert all(picked[row] <= pop[row] for row in picked)
    per_cat = Counter(r.category for r in population)
    got_cat = Counter(r.category for r in sample)
    assert got_cat == Counter({c: min(25, n) for c, n in per_cat.items()})


def test_audit_sample_depends_on_seed(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    first = recon.recon_audit_sample(spark, root, k=25, seed=3).collect()
    other = recon.recon_audit_sample(spark, root, k=25, seed=4).collect()
    assert Counter(r.category for r in first) == Counter(r.category for r in other)
    assert sorted(map(tuple, first)) != sorted(map(tuple, other))
