"""Classifiers on held-out rows, exact vector search and licences."""

import random
from importlib.metadata import files as installed_files

from contactlake.llm.licences import licence_texts, scan_licences
from contactlake.llm.quality import score_quality
from contactlake.llm.top_vectors import nearest_vectors
from contactlake.llm.toxicity import score_toxicity
from rows import documents, odd_texts


def labelled(spark, texts, labels):
    rows = [(i, y) for i, y in enumerate(labels) if i % 3] + [(5, None), (10_000, 1)]
    return documents(spark, texts), spark.createDataFrame(rows, "doc_id long, label int")


def check_held_out(rows, labels):
    held = [r for r in rows if r.doc_id < len(labels) and r.doc_id % 3 == 0]
    assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choices(["river", "stone", "walks", "home", "late"], k=60)) + "." for _ in range(90)]
    labels = [i % 2 for i in range(90)]
    texts = [t if y else t.upper().replace(" ", "!! ") for t, y in zip(good, labels)]
    rows = score_quality(*labelled(spark, texts + odd_texts(), labels)).collect()
    assert len(rows) == 100
    check_held_out(rows, labels)


def test_toxicity_of_held_out_texts(spark):
    """Insults are made up for the test."""
    rng = random.Random(6)
    labels = [i % 2 for i in range(90)]
    texts = [" ".join(rng.choices(["river", "stone", "walks"], k=30) + ["you", "grumblehead"] * y) for y in labels]
    rows = score_toxicity(*labelled(spark, texts + odd_texts(), labels)).collect()
    assert len(rows) == 100
    check_held_out(rows, labels)


def test_toxicity_that_only_a_pair_of_terms_tells(spark):
    """Groups and names are made up; each is as common in toxic texts as in others."""
    rng = random.Random(8)
    chosen = [(rng.randrange(2), rng.randrange(2)) for _ in range(400)]
    texts = [" ".join([*rng.choices(["river", "stone", "walks", "late"], k=8), ["hillfolk", "shorefolk"][a], ["grumble", "sparkle"][b]])
             for a, b in chosen]
    labels = [int(a == b) for a, b in chosen]
    check_held_out(score_toxicity(*labelled(spark, texts, labels)).collect(), labels)


def test_scores_without_labels(spark):
    docs, none = documents(spark, ["a", None]), spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    assert {r.score for r in score_toxicity(docs, none).collect()} == {0.0}


def test_neighbours_equal_all_scores(spark):
    rng = random.Random(7)
    vectors = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(6)], 1) for i in range(900)]
    vectors += [(900, None, 1), (901, [float("nan")] * 6, 1), (902, [None] * 6, 1), (903, [1.0, 2.0], 1)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, score int")
    rows = nearest_vectors(table, table.where("vec_id % 50 = 0"), k=7).collect()
    import numpy as np

    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in vectors[:900]}
    want = set()
    for q in range(0, 900, 50):
        scored = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)}
    assert {tuple(r) for r in rows} == want


def test_licences_are_named_or_inherited(spark):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/code.txt", "x = 1"),
        (3, "a/b/own.txt", "first line\nLicensed under the Apache License, Version 2.0.\nlast line"),
        (4, "c/plain.txt", None),
        (5, None, "Released under the MIT License."),
        (6, "a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (7, "a/b/c/d/e.txt", ""),
        (8, "top.txt", "we licensed nothing to the public under this roof"),
    ]
    rows = scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert {r.doc_id: (r.licence, r.origin) for r in rows} == {
        1: ("MIT", "named"), 2: ("MIT", "inherited"), 3: ("Apache-2.0", "named"), 4: (None, "none"),
        5: (None, "none"), 6: ("GPL-3.0", "named"), 7: ("GPL-3.0", "inherited"), 8: (None, "none"),
    }


def test_licence_files_and_headers_are_named(spark):
    def installed(package, name):
        return next(f for f in installed_files(package) if f.name.startswith(name)).read_text()

    texts = dict(licence_texts())
    gpl = texts["GPL-2.0"].split("<name of author>\n\n")[1].split("Also add")[0]
    bsd = "\n".join(f" * {line}" for line in texts["BSD-3-Clause"].splitlines())
    agpl = texts["GPL-3.0"].replace("29 June", "19 November")  # much like the real text, made up for the test
    agpl = agpl.replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    files = {
        "pytest/LICENSE": ("MIT", installed("pytest", "LICENSE")),
        "py4j/LICENSE.txt": ("BSD-3-Clause", installed("py4j", "LICENSE")),
        "requests/LICENSE": ("Apache-2.0", texts["Apache-2.0"].split("APPENDIX")[0]),
        "gpl/main.py": ("GPL-2.0", "#!/usr/bin/python\n# Sorts.\n#\n" + "".join(f"# {x}\n" for x in gpl.splitlines()) + "x = 1"),
        "bsd/main.c": ("BSD-3-Clause", f"/*\n{bsd}\n */\nint main() {{ return 0; }}\n" + "int x;\n" * 500),
        "agpl/COPYING": ("AGPL-3.0", agpl),
    } | {f"{name}/COPYING": (name, text) for name, text in texts.items()}
    rows = [(i, path, text) for i, (path, (_, text)) in enumerate(files.items())]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {r.path: (r.licence, r.origin) for r in found} == {p: (name, "named") for p, (name, _) in files.items()}
