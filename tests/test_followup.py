"""Open call-backs, contact history and words of notes. All contacts, numbers and notes are made up."""

import datetime as dt

import pytest

from builders import call, landing
from compare import assert_same
from contactlake.operators import followup, history
from contactlake.operators.enrich import enrich
from contactlake.operators.repairs import REPAIRED_GOLD_SQL
from contactlake.plans import checks, load_jobs


def calls_of(spark, calls):
    return landing(spark, [], [(1, c) for c in calls])[1]


def at(day, hour=10):
    return dt.datetime(2024, 1, day, hour)


def on(contact, when, **values):
    return call("x", id_contacto=contact, ts_llamada=f"{when:%Y-%m-%d %H:%M:%S}", **values)


def abandoned(contact, when, phone):
    return on(contact, when, estado_llamada="Abandonada", agente=None, callerid2=phone)


def rung(contact, when, state="No contesta"):
    return on(contact, when, tipo_llamada="Saliente", modo_llamada="Saliente ATC", estado_llamada=state)


def test_callers_wait_until_somebody_speaks_to_them(spark):
    calls = [
        abandoned("a", at(1), "11"), abandoned("a", at(2), "12"), abandoned("a", at(2), "13"), abandoned("a", at(3), ""),
        rung("a", at(1)), rung("a", at(2)), rung("a", at(4)),
        abandoned("b", at(1), "21"), rung("b", at(1), "Atendida"),  # spoken to in the same second
        abandoned("c", at(1), "31"), on("c", at(2)), abandoned("c", at(3), None),
        abandoned("", at(1), "41"), abandoned(None, at(1), "51"), on("d", at(1)),
    ]
    rows = enrich(calls_of(spark, calls * 2), keep=("id_contacto", "ts_llamada", "callerid2"))
    assert sorted(tuple(r) for r in followup.open_callbacks(rows).collect()) == [
        ("a", at(1), at(3), 3, 2, "13"), ("c", at(3), at(3), 1, 0, None)]


def test_history_keeps_values_until_others_are_stated(spark):
    def stated(when, kind="001 - Persona", carrier="OpA", mobile=None, mail=None, contact="a"):
        return on(contact, when, tipo_cliente=kind, operador=carrier, celular_afiliado=mobile, correo_electronico=mail)

    calls = [
        stated(at(1, 8), None, ""), stated(at(1, 9)), stated(at(1, 10), carrier=None), stated(at(1, 11), mobile="7"),
        stated(at(3), mobile="7"), stated(at(3), mobile="8"), stated(at(4), mobile=""), stated(at(5), carrier="OpB"),
        stated(at(2), contact="b"), stated(at(2), contact=""),
    ]
    rows = history.contact_history(calls_of(spark, calls * 2)).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("a", at(1, 8), at(1, 9), None, None, None, None),
        ("a", at(1, 9), at(1, 11), "Persona", "OpA", None, None),
        ("a", at(1, 11), at(3), "Persona", "OpA", "7", None),
        ("a", at(3), at(5), "Persona", "OpA", "8", None),
        ("a", at(5), None, "Persona", "OpB", "8", None),
        ("b", at(2), None, "Persona", "OpA", None, None),
    ]


def test_words_are_compared_with_the_days_before(spark):
    notes = [("2024-01-01", "Avería, avería!"), ("2024-01-01", "pago"), ("2024-01-29", "AVERÍA x1"), ("2024-01-30", "pago"),
             ("2024-01-30", "123"), ("2024-01-30", None), ("mañana", "pago")]
    calls = calls_of(spark, [call("x", dia=day, observaciones=text) for day, text in notes]
                     + [call("y", dia="2024-01-30", observaciones="pago", hora_cola="2024-01-30")])
    rows = followup.notes_word_trends(enrich(calls, keep=("observaciones", "hora_cola"))).collect()
    assert {(r.fecha.day, r.word): tuple(r)[2:] for r in rows} == {
        (1, "avería"): (1, 0.5, None, None), (1, "pago"): (1, 0.5, None, None),
        (29, "avería"): (1, 1.0, 0.5, 2.0), (29, "x"): (1, 1.0, 0.0, None), (30, "pago"): (1, 0.5, 0.0, None),
    }


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (checks.open_callbacks, followup.OPEN_CALLBACKS_SQL),
    (checks.notes_word_trends, followup.NOTES_WORD_TRENDS_SQL),
    (load_jobs.contact_history, history.CONTACT_HISTORY_SQL),
    (load_jobs.gold_repaired, REPAIRED_GOLD_SQL),
])
def test_equals_plain_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    assert_same(job(spark, folder), folder, sql)
