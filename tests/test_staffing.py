"""Staffing figures against second-by-second counts and hand-worked cases. All agents and times are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from builders import call, landing
from compare import assert_same
from contactlake.operators import staffing
from contactlake.operators.enrich import enrich
from contactlake.plans import checks

DAY = dt.datetime(2024, 1, 15)
SESSIONS = "agente string, login timestamp_ntz, logout timestamp_ntz"


def calls_of(spark, calls):
    return landing(spark, [], [(1, c) for c in calls])[1]


def on_call(agent, start, end):
    return call("x", agente=agent, fecha_respuesta=f"{start:%Y-%m-%d}", hora_respuesta=f"{start:%H:%M:%S}",
                fecha_colgado=f"{end:%Y-%m-%d}", hora_colgado=f"{end:%H:%M:%S}")


def test_occupancy_equals_a_count_of_seconds(spark):
    rng = random.Random(2)

    def spans(n, longest):
        starts = [(rng.choice("ab"), DAY + dt.timedelta(seconds=rng.randrange(2 * 86_400))) for _ in range(n)]
        made = [(a, s, s + dt.timedelta(seconds=rng.randrange(-50, longest))) for a, s in starts]
        return made + made[:3]

    sessions, calls = spans(12, 30_000), spans(40, 3000)
    odd = [(None, DAY, DAY + dt.timedelta(hours=1)), ("", DAY, DAY + dt.timedelta(hours=1)), ("a", None, DAY), ("a", DAY, None)]
    table = spark.createDataFrame(sessions + odd, SESSIONS)
    loaded = calls_of(spark, [on_call(*c) for c in calls] + [call("y", agente="a", fecha_respuesta="2024-02-31")])
    logged_in, busy = ({(a, s + dt.timedelta(seconds=i)) for a, s, e in part for i in range(int((e - s).total_seconds()))}
                       for part in (sessions, calls))
    want = defaultdict(lambda: [0, 0])
    for agent, second in logged_in:
        want[agent, second.date()][0] += 1
        want[agent, second.date()][1] += (agent, second) in busy
    got = {(r.agente, r.fecha): [r.logged_in_s, r.in_call_s] for r in staffing.agent_occupancy(table, loaded).collect()}
    assert got == want and len(got) >= 4


def test_session_across_midnight_counts_in_each_slot(spark):
    late = DAY.replace(hour=23, minute=45)
    sessions = spark.createDataFrame([
        ("a", late, late + dt.timedelta(minutes=60, microseconds=5)), ("a", late, late + dt.timedelta(minutes=60, microseconds=5)),
        ("a", late, late + dt.timedelta(minutes=30)), (None, late, late + dt.timedelta(hours=9)), ("b", late, late)], SESSIONS)
    silver = enrich(calls_of(spark, [call("1"), call("2", dia="2024-01-16"), call("3", dia=None)]))
    needed = spark.createDataFrame([(1, "23:30", 2), (2, "00:00", 1), (2, "00:30", 1), (2, "09:00", 3), (3, "09:00", 3)],
                                   "weekday int, rango_hora string, agents int")
    rows = staffing.staffing_coverage(sessions, silver, needed).collect()
    assert {(r.fecha.day, r.rango_hora): tuple(r)[2:] for r in rows} == {
        (15, "23:30"): (1.0, 2, -1.0), (16, "00:00"): (1.5, 1, 0.5), (16, "00:30"): (0.5, 1, -0.5), (16, "09:00"): (0.0, 3, -3.0)}


def test_patience_by_the_product_limit_formula(spark):
    def waited(seconds, answered, mode="Entrante ATC"):
        state = {"estado_llamada": "Atendida"} if answered else {"estado_llamada": "Abandonada", "agente": None}
        return call("x", tiempo_cola=f"00:00:{seconds:02}" if seconds is not None else "-", modo_llamada=mode, **state)

    calls = [waited(5, True), waited(10, False), waited(10, True), waited(10, False), waited(20, True), waited(30, False),
             waited(None, False), waited(7, False, "Saliente ATC"), waited(8, False, "Entrante VIP"), waited(9, False, "Entrante VIP")]
    rows = staffing.caller_patience(enrich(calls_of(spark, calls), keep=("tiempo_cola",))).collect()
    assert sorted(map(tuple, rows)) == [("ATC", 10, 5, 2, pytest.approx(3 / 5)), ("ATC", 30, 1, 1, 0.0),
                                        ("VIP", 8, 2, 1, 0.5), ("VIP", 9, 1, 1, 0.0)]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["agent_occupancy", "staffing_coverage", "caller_patience"])
def test_matches_reference(spark, data_root, tables, name):
    assert_same(getattr(checks, name)(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", getattr(staffing, f"{name.upper()}_SQL"))
