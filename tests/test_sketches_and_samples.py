"""Approximate statistics within their stated error, and the QA sample's size and validity."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from contactlake.operators import activity
from contactlake.plans.tables import CallTables


def test_wait_percentiles_are_within_rank_tolerance(spark, sf_medium):
    e = CallTables(spark, sf_medium).enriched()
    got = activity.approx_wait_percentiles(e).collect()
    handled = e.where(F.col("nivel_servicio").isin("NS-Dentro", "NS-Fuera")).select("idmes", "campania", "TME").collect()
    groups = defaultdict(list)
    for r in handled:
        groups[(r.idmes, r.campania)].append(r.TME)
    assert len(got) == len(groups)
    for r in got:
        q = sorted(groups[(r.idmes, r.campania)])
        n = len(q)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(q) if x == v]
            assert ranks and any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks), (r, p)


def test_distinct_contacts_within_five_percent(spark, sf_medium):
    e = CallTables(spark, sf_medium).enriched(keep=("id_contacto",))
    got = {r.idmes: r.contacts for r in activity.approx_distinct_contacts(e).collect()}
    exact = {r.idmes: r.n for r in e.where(F.col("id_contacto").isNotNull()).groupBy("idmes")
             .agg(F.count_distinct("id_contacto").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_qa_sample_takes_min_five_distinct_answered_calls(spark, sf_medium):
    e = CallTables(spark, sf_medium).enriched(keep=("delivery_id", "id_llamada"))
    sample = activity.qa_sample_per_agent(e).collect()
    eligible = e.where((F.col("Aten") == 1) & F.col("agente").isNotNull() & (F.col("agente") != ""))
    sizes = Counter((r.idmes, r.agente) for r in eligible.select("idmes", "agente").collect())
    got = Counter((r.idmes, r.agente) for r in sample)
    assert got == Counter({k: min(5, m) for k, m in sizes.items()})
    pool = Counter((r.idmes, r.agente, r.delivery_id, r.id_llamada)
                   for r in eligible.select("idmes", "agente", "delivery_id", "id_llamada").collect())
    picked = Counter((r.idmes, r.agente, r.delivery_id, r.id_llamada) for r in sample)
    assert all(picked[k] <= pool[k] for k in picked)
