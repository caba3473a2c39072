"""People under several member ids, on members made up for the test."""

from __future__ import annotations

from datetime import date

from duesledger.operators.duplicates import duplicate_members


def test_one_person_under_several_ids(spark):
    members = spark.createDataFrame(
        [
            (1, " Zo\u00eb  Example", "B-1000"),
            (2, "ZOE\u0308 EXAMPLE", "10 00"),
            (3, "zoe example", "1001"),
            (4, "Strau\u00df", "2000"),
            (5, "STRAUSS ", " b-2000"),
            (6, None, "3000"),
            (7, None, "3000"),
            (8, "Same", " "),
            (9, "Same", "B-"),
            (10, " ", "4000"),
            (11, "", "4000"),
        ],
        "id long, name string, postcode string",
    )
    paid = spark.createDataFrame(
        [(1, date(2019, 5, 1)), (2, date(2024, 2, 1)), (4, date(2023, 12, 31)), (9, date(2010, 1, 1))],
        "partner_id long, first_paid date",
    )
    cohorts = spark.createDataFrame([(2, "new"), (4, "new"), (8, "new")], "member_id long, cohort string")
    found = {tuple(r) for r in duplicate_members(members, paid, cohorts, 2024).collect()}
    assert found == {
        (1, 1, date(2019, 5, 1), None, False),
        (2, 1, date(2024, 2, 1), "new", True),
        (4, 4, date(2023, 12, 31), "new", False),  # paid early itself, the other row never
        (5, 4, None, None, False),
    }
