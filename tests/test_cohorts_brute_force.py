"""Cohort classification against a direct, row-by-row reading of the rules.

The members and lines are random and made up for the test, with the odd
rows real exports have: NULL and reversed dates, NULL flags and states,
unknown products, lines of ids that have no partner row, repeated lines.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal as D

from duesledger.operators.calendar import SettlementRuns
from duesledger.operators.cohorts import classified_members
from duesledger.schemas import MEMBERSHIP_LINE, PARTNER, PRODUCT

YEARS = (2023, 2024)
MEMBERSHIP_PRODUCTS = {1, 2}
PRODUCTS = [(1, "Membership", True, D("30.00"), None), (2, "Family", True, D("42.00"), None),
            (3, "Magazine", False, D("14.00"), None), (4, "Pledge", None, D("10.00"), None)]


def random_day(rng: random.Random, start: date, end: date) -> date:
    return start + timedelta(days=rng.randrange((end - start).days + 1))


def make_data(seed: int = 3, members: int = 400):
    rng = random.Random(seed)
    partners, lines = [], []
    line_id = 0
    for k in range(members):
        pid = 5000 + k
        active = rng.choice([True, True, True, False, None])
        reason = rng.choice([None, 0, 2, 11, 3, 5]) if active is not True else rng.choice([None, None, 5])
        since = rng.choice([None, random_day(rng, date(2015, 1, 1), date(2024, 12, 31))])
        # Boundary days around the windows.
        since = rng.choice([since, date(2022, 7, 1), date(2022, 6, 30), date(2023, 7, 1), date(2023, 6, 30)])
        row = {f.name: None for f in PARTNER.fields}
        row.update(id=pid, name=f"Member {k}", active=active, inactive_reason=reason, member_since=since, status="paid")
        partners.append(tuple(row[f.name] for f in PARTNER.fields))
        for _ in range(rng.randrange(0, 5)):
            start = rng.choice([
                random_day(rng, date(2016, 1, 1), date(2025, 6, 30)),
                date(2024, 1, 1), date(2024, 4, 30), date(2024, 5, 1), date(2024, 8, 31), date(2024, 9, 1),
                date(2023, 12, 31), date(2023, 1, 1), date(2023, 8, 31),
            ])
            end = rng.choice([date(start.year, 12, 31), date(start.year + 1, 12, 31), date(2024, 1, 1),
                              date(2024, 1, 2), None, start - timedelta(days=3)])
            state = rng.choice(["paid", "paid", "paid", "canceled", "invoiced", None, "Paid"])
            product = rng.choice([1, 1, 2, 3, 4, 99, None])
            line_id += 1
            owner = pid if rng.random() > 0.03 else 900000 + k
            line = (line_id, owner, product, start, end, state, None, D("30.00"), datetime(2020, 1, 1))
            lines.append(line)
            if rng.random() < 0.05:
                lines.append(line)
    return partners, lines


def brute_force(partners, lines):
    names = [f.name for f in PARTNER.fields]
    people = {r[0]: dict(zip(names, r)) for r in partners}
    paid = [l for l in lines if l[5] == "paid" and l[2] in MEMBERSHIP_PRODUCTS]
    expected = {}
    for pid, p in people.items():
        eligible = p["active"] is True or (p["active"] is False and (p["inactive_reason"] or 0) in (0, 2, 11))
        mine = [l for l in paid if l[1] == pid]
        if not eligible or not mine:
            continue
        first_paid = min(l[3] for l in mine)
        for year in YEARS:
            for period, new_to in (("APR", date(year, 4, 30)), ("DEC", date(year, 12, 31))):
                is_new = date(year, 1, 1) <= first_paid <= new_to
                candidate = any(
                    l[3] <= date(year, 8, 31) and l[4] is not None and l[4] > date(year, 1, 1) for l in mine
                )
                tenure = p["member_since"] is not None and p["member_since"] < date(year - 1, 7, 1)
                if is_new or candidate:
                    cohort = "new" if is_new else ("renewal" if tenure else None)
                    expected[(year, period, pid)] = (is_new, candidate, cohort)
    return expected


def test_classification_matches_brute_force(spark):
    partners, lines = make_data()
    got = classified_members(
        spark.createDataFrame(partners, PARTNER),
        spark.createDataFrame(lines, MEMBERSHIP_LINE),
        spark.createDataFrame(PRODUCTS, PRODUCT),
        SettlementRuns.of(list(YEARS)),
    ).collect()
    result = {(r.year, r.period, r.member_id): (r.is_new, r.is_candidate, r.cohort) for r in got}
    expected = brute_force(partners, lines)
    assert len(result) == len(got)
    assert result == expected
    assert {c for _, _, c in expected.values()} >= {"new", "renewal", None}
