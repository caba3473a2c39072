"""Suggested branches against a plain loop, on made-up members and on the smallest tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from duesledger.operators.attribution import sized_lookup
from duesledger.operators.suggestions import branch_suggestions
from duesledger.plans import reports
from duesledger.schemas import PARTNER
from duesledger.sources.tables import SettlementTables
from tests import fixture as fx
from tests.conftest import assert_same_rows, data_dir, rows_of


def plain(postcode):
    return re.sub("^[Bb]-", "", re.sub(r"\s", "", postcode or "")) or None


def suggest(without, members, organisations):
    """(member, branch, name, agreeing, neighbours) of each (member, postcode) in ``without``."""
    names = {o.id: o.name for o in organisations}
    known = set(names) | {m.id for m in members}
    payees = {o.id for o in organisations if o.org_type == 1 and o.active and o.id != 199}
    homes = defaultdict(Counter)
    for m in members:
        branch = next((b for b in (m.chosen_branch_id, m.default_branch_id) if b in known), 0)
        if branch in payees and plain(m.postcode):
            homes[plain(m.postcode)][branch] += 1
    rows = []
    for member, postcode in without:
        near = homes.get(plain(postcode))
        if near:
            branch, n = min(near.items(), key=lambda home: (-home[1], home[0]))
            rows.append((member, branch, names[branch], n, sum(near.values())))
        else:
            rows.append((member, None, None, 0, 0))
    return rows


def test_most_neighbours_decide_and_the_smallest_branch_wins_ties(spark):
    # Postcode, chosen and assigned branch of made-up members: archived, suspense, missing and umbrella branches don't count.
    homes = [
        ("1000", None, 102), ("B-1000", 101, 102), (" 10 00", 999, 101), ("b-1000", None, 102), ("1000", 105, 101), ("1000", 199, 101),
        ("2000", None, 103), ("2000", None, 101), ("2000", None, 10), ("", None, 101), (None, None, 101), ("B-", None, 101), ("3000", 105, None),
    ]
    fields = [f.name for f in PARTNER.fields]
    rows = [
        tuple({"id": 5000 + i, "postcode": p, "chosen_branch_id": c, "default_branch_id": d, "status": "old"}.get(f) for f in fields)
        for i, (p, c, d) in enumerate(homes)
    ]
    members = spark.createDataFrame(rows, PARTNER)
    tables = SettlementTables(spark, None, partners=members, organisations=fx.fixture_tables(spark).organisations)
    ledger = spark.createDataFrame(
        [(1, 0, "1000"), (2, 0, "B-2000"), (3, 0, "3000"), (4, 0, None), (5, 0, " "), (6, 101, "1000"), (1, 0, "1000")],
        "member_id long, branch_id long, postcode string",
    )
    found = branch_suggestions(ledger, tables.members, tables.partners, sized_lookup(tables.partners))
    first = (1, 101, "Alder", 2, 4)
    assert_same_rows(rows_of(found), [first, first, (2, 101, "Alder", 1, 2), (3, None, None, 0, 0), (4, None, None, 0, 0), (5, None, None, 0, 0)])


def test_suggestions_of_the_year_end_equal_a_plain_loop(spark):
    folder = data_dir("sf0.01")
    tables = SettlementTables(spark, folder)
    members = tables.members.collect()
    postcodes = {m.id: m.postcode for m in members}
    settled = reports.branch_attribution(spark, folder).filter("period = 'DEC' AND branch_id = 0").collect()
    expected = suggest([(r.member_id, postcodes[r.member_id]) for r in settled], members, tables.organisations.collect())
    assert any(row[1] for row in expected)
    assert_same_rows(rows_of(reports.branch_suggestions(spark, folder)), expected)
