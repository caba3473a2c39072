"""A hand-sized association, made up for the tests, covering every date boundary and rule.

Year 2019; product 1 is a membership, product 2 is not; branch 199 is the
suspense account. The expected statements were worked out by hand from the
settlement rules.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import SparkSession

from duesledger.schemas import MEMBERSHIP_LINE, PARTNER, PRODUCT
from duesledger.sources.tables import SettlementTables

YEAR = 2019

# id, name, org_type, active, parent_id, member_rate, recruit_rate
ORGANISATIONS = [
    (10, "North", 7, True, None, D("2.50"), D("10.00")),
    (11, "South", 7, True, None, None, None),
    (101, "Alder", 1, True, 10, D("3.00"), D("20.00")),
    (102, "Birch", 1, True, 10, D("2.25"), D("20.00")),
    (103, "Cedar", 1, True, 11, None, D("20.00")),
    (104, "Dune", 1, True, None, D("3.00"), None),
    (105, "Elm", 1, False, 10, D("3.00"), D("20.00")),
    (106, "Fen", 1, True, 10, D("3.00"), D("20.00")),
    (199, "Suspense", 1, True, None, D("3.00"), D("20.00")),
    (300, "Fair", 3, True, None, None, D("5.00")),
]

# id, default_branch_id, chosen_branch_id, recruiter_id, active, inactive_reason, member_since
MEMBERS = [
    (1001, 101, None, None, True, None, date(2019, 1, 1)),
    (1002, 101, None, 102, True, None, date(2019, 4, 30)),
    (1003, 101, 102, None, True, None, date(2015, 3, 1)),
    (1004, 102, None, 101, True, None, date(2018, 6, 30)),
    (1005, 101, None, None, True, None, date(2018, 7, 1)),
    (1006, 103, None, None, False, 2, date(2010, 1, 1)),
    (1007, 101, None, 103, True, None, date(2019, 5, 1)),
    (1008, 101, None, None, False, 5, date(2019, 2, 1)),
    (1009, 101, None, None, None, None, date(2019, 2, 1)),
    (1010, None, None, None, True, None, date(2012, 1, 1)),
    (1011, 104, None, None, False, None, date(2011, 1, 1)),
    (1012, 105, None, None, True, None, date(2011, 1, 1)),
    (1013, 101, None, 300, True, None, date(2019, 3, 1)),
    (1014, 101, None, 10, True, None, date(2019, 12, 31)),
    (1015, 101, None, None, True, None, date(2010, 1, 1)),
    (1016, 199, None, None, True, None, date(2010, 1, 1)),
    (1017, 101, None, 102, True, None, date(2010, 1, 1)),
]

# partner_id, product_id, date_from, date_to, state
LINES = [
    (1001, 1, date(2019, 1, 1), date(2019, 12, 31), "paid"),
    (1002, 1, date(2019, 4, 30), date(2019, 12, 31), "paid"),
    (1003, 1, date(2015, 3, 1), date(2015, 12, 31), "paid"),
    (1003, 1, date(2018, 11, 1), date(2019, 12, 31), "paid"),
    (1003, 1, date(2019, 1, 1), date(2019, 12, 31), "paid"),
    (1004, 1, date(2018, 6, 30), date(2018, 12, 31), "paid"),
    (1004, 1, date(2019, 8, 31), date(2019, 12, 31), "paid"),
    (1005, 1, date(2018, 7, 1), date(2018, 12, 31), "paid"),
    (1005, 1, date(2019, 1, 1), date(2019, 12, 31), "paid"),
    (1006, 1, date(2018, 10, 1), date(2019, 12, 31), "paid"),
    (1007, 1, date(2019, 5, 1), date(2019, 12, 31), "paid"),
    (1008, 1, date(2019, 2, 1), date(2019, 12, 31), "paid"),
    (1009, 1, date(2019, 2, 1), date(2019, 12, 31), "paid"),
    (1010, 1, date(2018, 11, 1), date(2019, 12, 31), "paid"),
    (1011, 1, date(2018, 12, 1), date(2019, 12, 31), "paid"),
    (1012, 1, date(2018, 12, 1), date(2019, 12, 31), "paid"),
    (1013, 1, date(2019, 3, 1), date(2019, 12, 31), "paid"),
    (1014, 1, date(2019, 12, 31), date(2020, 12, 31), "paid"),
    (1015, 1, date(2018, 1, 1), date(2019, 1, 1), "paid"),
    (1015, 1, date(2019, 9, 1), date(2020, 12, 31), "paid"),
    (1015, 1, date(2019, 1, 1), date(2019, 12, 31), "canceled"),
    (1015, 2, date(2019, 1, 1), date(2019, 12, 31), "paid"),
    (1016, 1, date(2018, 12, 1), date(2019, 12, 31), "paid"),
    (1017, 1, date(2019, 6, 1), date(2019, 12, 31), "paid"),
]

# (level, org_id, org, members, fees, recruits, premiums, total)
STATEMENT_APR = [
    (1, 101, "Alder", 2, D("6.0"), 0, D("0.0"), D("6.0")),
    (1, 102, "Birch", 2, D("4.6"), 1, D("20.0"), D("24.6")),
    (1, 103, "Cedar", 1, None, 0, D("0.0"), D("0.0")),
    (1, 104, "Dune", 1, D("3.0"), 0, D("0.0"), D("3.0")),
    (1, 106, "Fen", 0, D("0.0"), 0, D("0.0"), D("0.0")),
    (2, 10, "North", 5, D("12.5"), 0, D("0.0"), D("12.5")),
    (2, 11, "South", 1, D("0.0"), 0, D("0.0"), D("0.0")),
    (3, None, "TOTAL", None, D("26.1"), None, D("20.0"), D("46.1")),
]

STATEMENT_DEC = [
    (1, 101, "Alder", 1, D("3.0"), 0, D("0.0"), D("3.0")),
    (1, 102, "Birch", 2, D("4.6"), 2, D("40.0"), D("44.6")),
    (1, 103, "Cedar", 1, None, 1, D("20.0"), D("0.0")),
    (1, 104, "Dune", 1, D("3.0"), 0, D("0.0"), D("3.0")),
    (1, 106, "Fen", 0, D("0.0"), 0, D("0.0"), D("0.0")),
    (2, 10, "North", 4, D("10.0"), 1, D("10.0"), D("20.0")),
    (2, 11, "South", 1, D("0.0"), 0, D("0.0"), D("0.0")),
    (3, None, "TOTAL", None, D("20.6"), None, D("70.0"), D("70.6")),
]

COHORTS = {
    "APR": {1001: "new", 1002: "new", 1003: "renewal", 1004: "renewal", 1006: "renewal", 1010: "renewal",
            1011: "renewal", 1012: "renewal", 1013: "new", 1016: "renewal", 1017: "renewal"},
    "DEC": {1001: "new", 1002: "new", 1003: "renewal", 1004: "renewal", 1006: "renewal", 1007: "new",
            1010: "renewal", 1011: "renewal", 1012: "renewal", 1013: "new", 1014: "new", 1016: "renewal",
            1017: "new"},
}


def _partner_row(**values):
    return tuple(values.get(f.name) for f in PARTNER.fields)


def fixture_tables(spark: SparkSession, organisations=None, members=None, lines=None) -> SettlementTables:
    organisations = ORGANISATIONS if organisations is None else organisations
    members = MEMBERS if members is None else members
    lines = LINES if lines is None else lines
    org_rows = [
        _partner_row(id=i, name=n, org_type=t, active=a, parent_id=up, member_rate=mr, recruit_rate=rr)
        for i, n, t, a, up, mr, rr in organisations
    ]
    member_rows = [
        _partner_row(
            id=i, name=f"Member {i}", default_branch_id=d, chosen_branch_id=c, recruiter_id=r,
            active=a, inactive_reason=reason, member_since=since, status="paid",
        )
        for i, d, c, r, a, reason, since in members
    ]
    line_rows = [
        (k + 1, p, prod, f, t, s, None, D("30.00"), datetime(f.year, f.month, f.day) if f else datetime(2000, 1, 1))
        for k, (p, prod, f, t, s) in enumerate(lines)
    ]
    products = [(1, "Membership", True, D("30.00"), None), (2, "Magazine", False, D("14.00"), None)]
    return SettlementTables(
        spark,
        None,
        partners=spark.createDataFrame(member_rows, PARTNER),
        organisations=spark.createDataFrame(org_rows, PARTNER),
        membership_lines=spark.createDataFrame(line_rows, MEMBERSHIP_LINE),
        products=spark.createDataFrame(products, PRODUCT),
    )
