"""Declared schemas of the input tables and of the settlement outputs."""

from __future__ import annotations

from pyspark.sql import types as T

FEE = T.DecimalType(3, 1)
AMOUNT = T.DecimalType(18, 1)
RATE = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Members (``partners``) and organisations share one layout and one id space.
PARTNER = _schema(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("active", T.BooleanType()),
    ("inactive_reason", T.IntegerType()),
    ("org_type", T.IntegerType()),
    ("parent_id", T.LongType()),
    ("default_branch_id", T.LongType()),
    ("chosen_branch_id", T.LongType()),
    ("recruiter_id", T.LongType()),
    ("member_rate", RATE),
    ("recruit_rate", RATE),
    ("postcode", T.StringType()),
    ("created_at", T.TimestampNTZType()),
    ("member_since", T.DateType()),
    ("paid_on", T.DateType()),
    ("status", T.StringType()),
    ("stopped_on", T.DateType()),
    ("renewed_on", T.DateType()),
    ("ends_on", T.DateType()),
    ("canceled_on", T.DateType()),
)

MEMBERSHIP_LINE = _schema(
    ("line_id", T.LongType()),
    ("partner_id", T.LongType()),
    ("product_id", T.LongType()),
    ("date_from", T.DateType()),
    ("date_to", T.DateType()),
    ("state", T.StringType()),
    ("date_cancel", T.DateType()),
    ("member_price", RATE),
    ("created_at", T.TimestampNTZType()),
)

PRODUCT = _schema(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("is_membership", T.BooleanType()),
    ("list_price", RATE),
    ("valid_year", T.IntegerType()),
)

PAYMENT = _schema(
    ("move_line_id", T.LongType()),
    ("partner_id", T.LongType()),
    ("date_from", T.DateType()),
    ("amount", RATE),
    ("reconciled_on", T.DateType()),
    ("journal", T.StringType()),
)

CALENDAR_OVERRIDE = _schema(
    ("year", T.IntegerType()),
    ("period", T.StringType()),
    ("renewal_from", T.DateType()),
    ("renewal_to", T.DateType()),
)

UMBRELLA_RULE = _schema(
    ("priority", T.IntegerType()),
    ("branch_id", T.LongType()),
    ("except_postcode", T.StringType()),
    ("umbrella_id", T.LongType()),
    ("umbrella", T.StringType()),
    ("rate", FEE),
)

INPUT_SCHEMAS = {
    "partners": PARTNER,
    "organisations": PARTNER,
    "membership_lines": MEMBERSHIP_LINE,
    "products": PRODUCT,
    "payments": PAYMENT,
    "calendar_overrides": CALENDAR_OVERRIDE,
    "umbrella_rules": UMBRELLA_RULE,
}

# One row per (run, member): who is settled, where the money goes, how much.
LEDGER = _schema(
    ("year", T.IntegerType()),
    ("period", T.StringType()),
    ("member_id", T.LongType()),
    ("branch_id", T.LongType()),
    ("branch", T.StringType()),
    ("branch_fee", FEE),
    ("new_member_id", T.StringType()),
    ("recruiter_id", T.LongType()),
    ("recruiter", T.StringType()),
    ("premium", FEE),
    ("umbrella_id", T.LongType()),
    ("umbrella", T.StringType()),
    ("umbrella_fee", FEE),
    ("postcode", T.StringType()),
    ("created_on", T.DateType()),
    ("member_since", T.DateType()),
    ("paid_on", T.DateType()),
    ("cohort", T.StringType()),
    ("active", T.StringType()),
)

# One row per (run, payee) plus a TOTAL row per run.
STATEMENT = _schema(
    ("year", T.IntegerType()),
    ("period", T.StringType()),
    ("level", T.IntegerType()),
    ("org_id", T.LongType()),
    ("org", T.StringType()),
    ("members", T.LongType()),
    ("fees", AMOUNT),
    ("recruits", T.LongType()),
    ("premiums", AMOUNT),
    ("total", AMOUNT),
)

PAYOUT = T.StructType([f for f in STATEMENT.fields if f.name != "period"])

# One row per (payee, member it is paid for).
SPECIFICATION = _schema(
    ("level", T.IntegerType()),
    ("org_id", T.LongType()),
    ("org", T.StringType()),
    ("member_id", T.LongType()),
    ("kind", T.StringType()),
    ("cohort", T.StringType()),
    ("amount", FEE),
)
