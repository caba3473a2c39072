"""Payments matched with purchases, misspelt names and lapse alerts, against plain loops over made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal as D

from duesledger.operators import quality
from duesledger.operators.duplicates import plain_name, similar_members
from duesledger.operators.payments import payment_allocation
from duesledger.plans.storage import latest_version
from duesledger.schemas import MEMBERSHIP_LINE, PARTNER, PAYMENT, PRODUCT
from duesledger.streaming import jobs as sj
from tests.conftest import assert_same_rows, rows_of


def test_payments_fill_lines_in_order(spark):
    rng = random.Random(9)
    starts = [date(2024, 1, 1), date(2024, 3, 1)]
    lines = [(i, rng.randint(1, 15), 1, rng.choice(starts), None, rng.choice(["paid"] * 4 + ["old"]), None, D(rng.choice([0, -5, 10, 20, 30])), datetime(2024, 1, 1)) for i in range(80)]
    payments = [(i, rng.randint(1, 15), rng.choice(starts), D(rng.choice([0, -3, 5, 10, 30, 45])), rng.choice([None, *(date(2024, 1, d) for d in range(1, 9))]), "BANK") for i in range(80)]
    money = defaultdict(list)
    for i, partner, start, amount, day, _ in payments:
        if day and amount > 0:
            money[partner, start].append([day, i, amount])
    expected = []
    for i, partner, _, start, _, state, _, price, _ in sorted(lines):
        if state != "paid":
            continue
        received, full = D(0), start if price <= 0 else None
        for part in sorted(money[partner, start]):
            taken = min(part[2], max(price, D(0)) - received)
            part[2] -= taken
            received += taken
            if taken and received == price:
                full = part[0]
        money[partner, start] = [p for p in sorted(money[partner, start]) if p[2] > 0]
        expected.append((i, partner, start, price, received, full))
    found = payment_allocation(spark.createDataFrame(lines + lines[:9], MEMBERSHIP_LINE), spark.createDataFrame(payments, PAYMENT))
    assert_same_rows(rows_of(found), [tuple(v.normalize() if isinstance(v, D) else v for v in r) for r in expected])


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_names_one_character_apart_are_all_found(spark):
    rng = random.Random(5)
    names = ["Ann Lee", "Anne Lee", "ANN  LEÉ ", "An Lee", "Ann Le", "Annlee", "Nan Lee", "Ann Lea", "🙂b", "b", "c", "", None, " ", "aab", "aba", "ab"]
    rows = []
    for i in range(150):
        row = dict(id=i, name=rng.choice(names), postcode=rng.choice(["1000", "B-1000", " 10 00", "2000", None, ""]))
        rows.append(tuple(row.get(f.name) for f in PARTNER.fields))
    key = {r[0]: (plain_name(r[1]), (next(v for f, v in zip(PARTNER.fields, r) if f.name == "postcode") or "").replace(" ", "").removeprefix("B-")) for r in rows}
    expected = [
        (a[0], b[0], a[1], b[1]) for a in rows for b in rows
        if a[0] < b[0] and key[a[0]][0] and key[b[0]][0] and key[a[0]][1] and key[a[0]][1] == key[b[0]][1] and one_apart(key[a[0]][0], key[b[0]][0])
    ]
    assert expected
    assert_same_rows(rows_of(similar_members(spark.createDataFrame(rows, PARTNER))), expected)


def test_shortened_names_are_not_sent_to_every_task(spark, tmp_path):
    # Made-up names, no two alike but the last: their shortened forms take many times the room of the names.
    names = [f"{i:04d}" * 10 for i in range(2000)] + ["0007" * 9 + "000"]
    rows = [tuple(dict(id=i, name=name, postcode="1000").get(f.name) for f in PARTNER.fields) for i, name in enumerate(names)]
    spark.createDataFrame(rows, PARTNER).write.parquet(f"{tmp_path}/partners")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8m")
    try:
        found = rows_of(similar_members(spark.read.schema(PARTNER).parquet(f"{tmp_path}/partners")))
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert_same_rows(found, [(7, 2000, names[7], names[2000])])


def test_copies_of_lines_are_counted_in_tasks_of_bounded_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(quality, "LINES_PER_TASK", 10, raising=False)
    kinds = [dict(state="paid", date_to=date(2020, 12, 31)), dict(date_to=date(2019, 12, 31)), dict()]
    rows = []
    for i in range(45):
        row = dict(line_id=i, partner_id=i % 9, product_id=i % 5 or None, date_from=date(2020, 1, 1), created_at=datetime(2020, 3, 1 + i % 2), member_price=D(1)) | kinds[i % 3]
        rows += [tuple(row.get(f.name) for f in MEMBERSHIP_LINE.fields)] * (1 + i % 2)
    products = spark.createDataFrame([(i,) for i in range(1, 4)], "id long")
    partners = spark.createDataFrame([(i,) for i in range(7)], "id long")
    checks = quality.membership_line_checks(spark.createDataFrame(rows, MEMBERSHIP_LINE), products, partners)
    expected = [
        ("repeated_export", 22), ("null_date_to", 15), ("date_to_before_from", 15), ("null_product", 9),
        ("unknown_product", 9), ("unknown_partner", 10), ("null_state", 30), ("entered_late", 22),
    ]
    assert_same_rows(rows_of(checks), expected)
    checks.explain()
    # 67 rows: the lines are dealt out before any task collects their ids.
    assert re.search(r"hashpartitioning\(line_id#\d+L?, 7\)", capsys.readouterr().out)


def test_alerts_do_not_depend_on_arrival_or_restarts(spark, tmp_path):
    rng = random.Random(8)
    lines = []
    for i in range(400):
        start = date(2018, 1, 1) + timedelta(days=rng.randint(0, 2500))
        end = rng.choice([None, start - timedelta(days=1), *[start + timedelta(days=rng.choice([30, 200, 365]))] * 8])
        entered = datetime(start.year, start.month, start.day) + timedelta(days=rng.choice([0, 0, 5, 200, 500]), seconds=i)
        lines.append((i, rng.randint(1, 60), rng.choice([1, 1, 1, 2, None]), start, end, rng.choice(["paid"] * 5 + ["canceled", None]), None, D(1), entered))
    terms = defaultdict(list)
    for _, member, product, start, end, state, _, _, entered in lines:
        if product == 1 and state == "paid" and end and end >= start:
            terms[member].append((end, entered))
    today = max(line[-1] for line in lines)
    expected = set()
    for member, own in terms.items():
        for end, _ in own:
            due = end + timedelta(days=60)
            at = datetime(due.year, due.month, due.day)
            if at <= today and end == max((e for e, entered in own if entered <= at), default=None):
                expected.add((member, end, due))
    products = spark.createDataFrame([(1, "Membership", True, D(1), None), (2, "Magazine", False, D(1), None)], PRODUCT)
    rng.shuffle(lines)
    for part in (lines[:150], lines[100:300], lines[250:]):  # some lines come twice
        spark.createDataFrame(part, MEMBERSHIP_LINE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/arrivals")
        sj.maintain_lapse_alerts(sj.line_stream(spark, f"{tmp_path}/arrivals"), products, f"{tmp_path}/stream")
    sj.maintain_lapse_alerts(sj.line_stream(spark, f"{tmp_path}/arrivals"), products, f"{tmp_path}/stream")
    assert_same_rows(rows_of(spark.read.parquet(latest_version(spark, f"{tmp_path}/stream/alerts"))), list(expected))


def test_a_replaced_export_is_read_and_an_added_file_continues_the_stream(spark, tmp_path):
    import os
    import shutil

    from duesledger.plans import reports
    from tests.conftest import data_dir

    src = str(tmp_path / "export")
    shutil.copytree(data_dir("sf0.001"), src, copy_function=shutil.copyfile)
    os.chmod(src, 0o755)
    lines = f"{src}/membership_lines.parquet"
    members = lambda: reports.stream_first_paid_dates(spark, src).count()
    states = lambda: {name for d, names, _ in os.walk(spark.conf.get("spark.duesledger.output.dir")) if "export-" in d for name in names if name.startswith("state-")}
    first = members()
    shutil.copyfile(data_dir("sf0.01/membership_lines.parquet"), lines)
    larger = members()
    assert larger > 5 * first and len(states()) == 2
    shutil.copyfile(data_dir("odd/membership_lines.parquet"), f"{src}/membership_lines_2.parquet")
    assert members() >= larger and len(states()) == 2
