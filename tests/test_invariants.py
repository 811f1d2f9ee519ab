"""Measure laws on generated calls: per call, and between Silver and Gold."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import call, landing
from contactlake.operators.enrich import silver
from contactlake.operators.summarize import gold_summary
from contactlake.schema import GOLD_KEYS, MEASURES
from contactlake.sources.landing import loaded_rows

texts = st.sampled_from([None, "", " ", "-", "00:00:44", "00:00:45", "0:4:10", "00:04:11", "24:00:00", "9:5", "x"])
calls = st.builds(
    lambda i, state, agent, q, t, mode, kind, dia, hora: call(
        f"g{i}", dia=dia, hora=hora, estado_llamada=state, agente=agent, tiempo_cola=q, tiempo_total=t,
        modo_llamada=mode, tipo_llamada=kind,
    ),
    st.integers(0, 10**6),
    st.sampled_from([None, "Atendida", "Completada", "Abandonada", "atendida ", "Ocupado"]),
    st.sampled_from([None, "", " ", "ag1", "AGT0000"]),
    texts,
    texts,
    st.sampled_from([None, "Entrante VIP", "Entrante ATC", "Saliente ATC", "entrante vip"]),
    st.sampled_from([None, "Entrante", "Saliente"]),
    st.sampled_from([None, "2024-01-31", "2024-2-1", "2024-02-30", "01/02/2024"]),
    st.sampled_from([None, "05:59:59", "06:00:00", "23:59:59", "10:29:59", "-"]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(calls, min_size=1, max_size=60))
def test_laws_hold_for_generated_calls(spark, generated):
    deliveries, lines = landing(spark, [(1, "s01_calls_20240201.csv", "landing", "2024-02-01 23:00")],
                                [(1, c) for c in generated])
    s = silver(loaded_rows(deliveries, lines))
    broken = s.where(
        (F.col("Aten") + F.col("Aban") > F.col("Ent"))
        | (F.col("TMO") + F.col("TME") != F.coalesce("Wra_Aten", F.lit(0)))
        | ((F.col("NS") == 1) != (F.col("nivel_servicio") == "NS-Dentro"))
        | F.col("hora_valida").isNull() | F.col("campania").isNull() | F.col("direccion").isNull()
    )
    assert broken.count() == 0
    g = gold_summary(s)
    assert g.count() == g.select(*GOLD_KEYS).distinct().count()
    silver_totals = s.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES]).first()
    gold_totals = g.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES]).first()
    assert silver_totals == gold_totals
    assert gold_totals["Ent"] == len(generated)
