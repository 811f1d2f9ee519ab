"""Contact analytics against brute force on small made-up calls, a very busy contact included."""

import datetime as dt
import random
from collections import defaultdict

from builders import call, landing
from contactlake.operators import contacts
from contactlake.operators.enrich import enrich
from contactlake.sources.landing import loaded_rows


def _calls(spark, n=400, seed=7):
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    lines = []
    for i in range(n):
        # A third of the calls belong to one invented contact id.
        contact = "CT-HOT" if i % 3 == 0 else f"CT{rnd.randint(1, 25):03d}"
        t = start + dt.timedelta(seconds=rnd.randint(0, 9 * 86400))
        end = t + dt.timedelta(seconds=rnd.choice([0, 30, 600, 4000, 90000]))
        state = rnd.choice(["Atendida", "Abandonada", "Completada"])
        mode = rnd.choice(["Entrante ATC", "Saliente ATC"])
        lines.append((1, call(
            f"id{i}", dia=t.strftime("%Y-%m-%d"), hora=t.strftime("%H:%M:%S"), id_contacto=contact,
            ts_llamada=t.strftime("%Y-%m-%d %H:%M:%S"), ts_colgado=end.strftime("%Y-%m-%d %H:%M:%S"),
            estado_llamada=state, agente=None if state == "Abandonada" and i % 2 else "ag1",
            modo_llamada=mode, tipo_llamada=mode.split()[0],
            nro_documento=f"D{i % 40}" if i % 5 == 0 else None, correo_electronico="" if i % 7 == 0 else None,
        )))
    deliveries, records = landing(spark, [(1, "calls_export_20240110.csv", "landing", "2024-01-10 23:00")], lines)
    return loaded_rows(deliveries, records), [c for _, c in lines]


def _ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def test_sessions(spark):
    loaded, raw = _calls(spark)
    got = sorted((r.id_contacto, r.session_start, r.session_end, r.calls) for r in contacts.contact_sessions(loaded).collect())
    by = defaultdict(list)
    for c in raw:
        by[c["id_contacto"]].append(_ts(c["ts_llamada"]))
    want = []
    for k, ts in by.items():
        ts.sort()
        s = [ts[0]]
        for prev, cur in zip(ts, ts[1:]):
            if (cur - prev).total_seconds() > 1800:
                want.append((k, s[0], s[-1], len(s)))
                s = []
            s.append(cur)
        want.append((k, s[0], s[-1], len(s)))
    assert got == sorted(want)


def test_callbacks_and_repeats(spark):
    loaded, raw = _calls(spark)
    e = enrich(loaded, keep=("id_contacto", "ts_llamada"))
    rows = e.collect()
    got = {r.day: (r.abandoned, r.called_back) for r in contacts.callback_after_abandon(e).collect()}
    want = defaultdict(lambda: [0, 0])
    outs = [(r.id_contacto, _ts(r.ts_llamada)) for r in rows if r.direccion == "Saliente"]
    for r in rows:
        if r.Aban == 1:
            t = _ts(r.ts_llamada)
            want[t.date()][0] += 1
            if any(c == r.id_contacto and t < o <= t + dt.timedelta(days=1) for c, o in outs):
                want[t.date()][1] += 1
    assert got == {k: tuple(v) for k, v in want.items()}

    rep = {r.idmes: (r.calls, r.repeats) for r in contacts.repeat_contact(e).collect()}
    alls = [(r.id_contacto, _ts(r.ts_llamada)) for r in rows]
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        if r.Aten == 1 and r.direccion == "Entrante":
            t = _ts(r.ts_llamada)
            want[r.idmes][0] += 1
            if any(c == r.id_contacto and t < o <= t + dt.timedelta(days=7) for c, o in alls):
                want[r.idmes][1] += 1
    assert rep == {k: tuple(v) for k, v in want.items()}


def test_concurrency_peak(spark):
    loaded, raw = _calls(spark)
    got = {r.day: (r.peak, r.first_at) for r in contacts.concurrent_calls_peak(loaded).collect()}
    spans = [(_ts(c["ts_llamada"]), _ts(c["ts_colgado"])) for c in raw]
    spans = [(a, b) for a, b in spans if b > a]
    instants = sorted({a for a, _ in spans} | {b for _, b in spans})
    days = sorted({a.date() for a, _ in spans} | {b.date() for _, b in spans})
    lo, hi = days[0], days[-1]
    cal = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    instants = sorted(set(instants) | {dt.datetime.combine(d, dt.time()) for d in cal})
    want = {}
    for t in instants:
        n = sum(1 for a, b in spans if a <= t < b)
        d = t.date()
        if n > 0 and (d not in want or n > want[d][0]):
            want[d] = (n, t)
    assert got == want


def test_identity_clusters_link_shared_documents_only(spark):
    loaded, raw = _calls(spark)
    got = {r.id_contacto: r.cluster_id for r in contacts.contact_identity_clusters(loaded).collect()}
    parent = {c["id_contacto"]: c["id_contacto"] for c in raw}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for c in raw:
        v = c["nro_documento"]
        if v:
            if v in first:
                a, b = find(first[v]), find(c["id_contacto"])
                parent[max(a, b)] = min(a, b)
            else:
                first[v] = c["id_contacto"]
    assert got == {k: find(k) for k in parent}


def test_identity_clusters_follow_long_chains(spark):
    # Made-up contacts: two chains linked hop by hop through alternating documents and e-mails.
    lines = []
    for chain, size in (("A", 40), ("B", 7)):
        for i in range(size):
            for j in (i, i + 1):
                if j >= size:
                    continue
                shared = {"nro_documento": f"{chain}D{i}"} if i % 2 == 0 else {"correo_electronico": f"{chain}{i}@x.invalid"}
                lines.append((1, call(f"{chain}{i}-{j}", id_contacto=f"{chain}{j:03d}", **shared)))
    lines.append((1, call("solo", id_contacto="Z001", nro_documento="")))
    deliveries, records = landing(spark, [(1, "s01_calls_20240110.csv", "landing", "2024-01-10 23:00")], lines)
    got = {r.id_contacto: r.cluster_id for r in contacts.contact_identity_clusters(loaded_rows(deliveries, records)).collect()}
    want = {f"A{i:03d}": "A000" for i in range(40)} | {f"B{i:03d}": "B000" for i in range(7)} | {"Z001": "Z001"}
    assert got == want
