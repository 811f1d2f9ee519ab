"""Gold as facts and dimensions over several loads. All values are made up."""

from collections import Counter

from builders import call, landing
from contactlake.operators.enrich import silver
from contactlake.operators.summarize import gold_summary
from contactlake.plans import load_jobs, reports, star


def gold_of(spark, calls):
    return gold_summary(silver(landing(spark, [], [(1, c) for c in calls])[1]))


def ids(spark, root):
    return {(r.dimension, r.value): r.id for r in star.read_dimensions(spark, root).collect()}


def test_ids_last_over_loads(spark, scratch):
    loads = [
        [call("1", agente="b"), call("2", agente=None), call("3", agente=""), call("4", agente="B", dia="no date")],
        [call("5", agente="c"), call("6", agente="a")],
        [call("1", agente="b"), call("2", agente=None), call("7", agente="d"), call("7", agente="d")],
    ]
    before = {}
    for calls in loads:
        gold = gold_of(spark, calls)
        star.store_star(gold, scratch)
        assert Counter(star.star_rows(spark, scratch).collect()) == Counter(gold.collect())
        now = ids(spark, scratch)
        assert before.items() <= now.items() and None not in now.values()
        assert len({(d, i) for (d, _), i in now.items()}) == len(now)
        assert min([i for k, i in now.items() if k not in before and k[0] == "agente"]) > max(
            [i for (d, _), i in before.items() if d == "agente"], default=0)
        before = now
    used = {r.value: r.calls for r in star.dimension_calls(spark, scratch).where("dimension = 'agente'").collect()}
    assert used == {"b": 1, None: 1, "d": 2}
    star.store_star(gold_of(spark, []), scratch)
    assert ids(spark, scratch) == before and star.star_rows(spark, scratch).count() == 0


def test_calls_of_each_value(spark, data_root):
    for tables in ("sf0.001", "odd"):
        want = Counter()
        for r in reports.gold_rows(spark, f"{data_root}/{tables}").collect():
            for d in star.DIMENSIONS:
                want[d, r[d]] += r.Ent
        rows = load_jobs.reporting_star_schema(spark, f"{data_root}/{tables}").collect()
        assert Counter({(r.dimension, r.value): r.calls for r in rows}) == want and len(rows) == len(want)
