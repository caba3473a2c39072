"""Dropping shared lines, against a plain loop over documents made up for the test."""

from __future__ import annotations

import random

from duesledger.llm.repeated_lines import drop_repeated_lines

LOWER = {c: c + 32 for c in range(65, 91)}


def key_of(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def by_plain_loop(rows, least_documents=2):
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key_of(line), set()).add(doc)
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        stays = []
        for line in lines:
            docs = holders[key_of(line)]
            keeper = min((d for d in docs if d is not None), default=None)
            stays.append(len(key_of(line)) < 10 or len(docs) < least_documents or doc == keeper)
        result.append((doc, "\n".join(line for line, keep in zip(lines, stays) if keep), len(lines), stays.count(False)))
    return sorted(result, key=repr)


def test_lines_shared_by_documents_stay_in_the_first(spark):
    rng = random.Random(4)
    shared = ["Read our terms of use", "  SHARE this page\t", "Share This Page", "short", "ÉCOLE ouverte", "école ouverte", "🙂" * 9, "🙂" * 10, ""]
    rows = []
    for i in range(60):
        own = [f"sentence {rng.random()}" for _ in range(rng.randint(0, 5))]
        lines = own + rng.choices(shared, k=rng.randint(0, 8))
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    # NULL, empty, repeated and very long rows, a shared id and missing ids.
    rows += [(70, None), (71, ""), rows[3], rows[3], (5, "Share this page\nalone in here"), (None, "share this page\nnobody's line"),
             (None, "nobody's line"), (72, "\n"), (73, "\n".join(["again and again"] * 20_000)), (74, "x" * 300_000 + "\nagain and again")]
    documents = spark.createDataFrame([(i, t, "row") for i, t in rows], "doc_id long, text string, doc string").repartition(7)
    for least in (2, 3):
        found = [tuple(r)[:2] + tuple(r)[3:] for r in drop_repeated_lines(documents, least).collect()]
        assert sorted(found, key=repr) == by_plain_loop(rows, least)


def test_columns_stay_and_an_empty_table_gives_no_rows(spark):
    kept = drop_repeated_lines(spark.createDataFrame([], "n_lines string, text string, hash int, doc_id long, `a.b` int"))
    assert kept.columns == ["text", "hash", "doc_id", "a.b", "n_lines", "n_dropped"] and kept.count() == 0
