"""The reports restated as plain SQL for DuckDB, over the input tables as views.

Each constant is an independent, row-by-row statement of what one report
returns, written directly from the settlement rules (fixed dates per run,
correlated NOT EXISTS, plain joins), so that tests can compare the Spark
plans with it on small inputs. It is not used by the reports themselves.
"""

from __future__ import annotations


def runs_cte(runs: list[tuple[int, str]]) -> str:
    rows = " UNION ALL ".join(f"SELECT {y} AS year, '{p}' AS period" for y, p in runs)
    return f"""runs AS (
    SELECT year, period,
        make_date(year, 1, 1) AS year_start,
        CASE period WHEN 'APR' THEN make_date(year, 4, 30) ELSE make_date(year, 12, 31) END AS new_to,
        make_date(year, 8, 31) AS cutoff,
        make_date(year - 1, 7, 1) AS tenure_before,
        CASE period WHEN 'APR' THEN make_date(year - 1, 9, 1) ELSE make_date(year, 5, 1) END AS renewal_from,
        CASE period WHEN 'APR' THEN make_date(year, 8, 31) ELSE make_date(year, 11, 30) END AS renewal_to
    FROM ({rows}) r
)"""


def ledger_ctes(runs: list[tuple[int, str]], lines_filter: str = "TRUE") -> str:
    """CTEs p, ml, paid, firsts, elig, new_m, cand, renew, cohorts, att, att2, ledger."""
    return f"""{runs_cte(runs)},
p AS (SELECT * FROM partners UNION ALL SELECT * FROM organisations),
ml AS (SELECT * FROM membership_lines WHERE {lines_filter}),
paid AS (
    SELECT ml.* FROM ml
    WHERE ml.state = 'paid' AND ml.product_id IN (SELECT id FROM products WHERE is_membership)
),
firsts AS (SELECT partner_id, MIN(date_from) AS first_paid FROM paid GROUP BY partner_id),
elig AS (SELECT * FROM p WHERE active OR (NOT active AND COALESCE(inactive_reason, 0) IN (0, 2, 11))),
new_m AS (
    SELECT r.year, r.period, e.id AS member_id, f.first_paid
    FROM runs r JOIN firsts f ON f.first_paid BETWEEN r.year_start AND r.new_to
    JOIN elig e ON e.id = f.partner_id
),
cand AS (
    SELECT DISTINCT r.year, e.id AS member_id
    FROM (SELECT DISTINCT year, year_start, cutoff FROM runs) r
    JOIN paid l ON l.date_from <= r.cutoff AND l.date_to > r.year_start
    JOIN elig e ON e.id = l.partner_id
),
renew AS (
    SELECT r.year, r.period, c.member_id
    FROM runs r JOIN cand c ON c.year = r.year JOIN p m ON m.id = c.member_id
    WHERE m.member_since < r.tenure_before
      AND NOT EXISTS (
        SELECT 1 FROM new_m n
        WHERE n.year = r.year AND n.period = r.period AND n.member_id = c.member_id)
),
cohorts AS (
    SELECT year, period, member_id, 'new' AS cohort FROM new_m
    UNION ALL SELECT year, period, member_id, 'renewal' AS cohort FROM renew
),
att AS (
    SELECT c.year, c.period, c.member_id, c.cohort,
        m.postcode, m.created_at, m.member_since, m.paid_on, m.active, m.default_branch_id,
        COALESCE(ch.id, df.id, 0) AS branch_id,
        COALESCE(ch.name, df.name, 'unknown') AS branch,
        COALESCE(rc.id, 0) AS recruiter_id,
        COALESCE(rc.name, 'unknown') AS recruiter,
        CASE WHEN rc.id IS NULL THEN 0 ELSE COALESCE(rc.recruit_rate, 0) END AS premium_rate,
        ow.id AS own_id, ow.name AS own_name
    FROM cohorts c JOIN p m ON m.id = c.member_id
    LEFT JOIN p ch ON ch.id = m.chosen_branch_id
    LEFT JOIN p df ON df.id = m.default_branch_id
    LEFT JOIN p rc ON rc.id = m.recruiter_id
    LEFT JOIN p ow ON ow.id = m.parent_id AND m.org_type = 1
),
att2 AS (
    SELECT a.*, b.id AS b_id, b.member_rate AS b_rate,
        CASE WHEN b.id IS NOT NULL THEN COALESCE(b.parent_id, 0)
             WHEN a.own_id IS NOT NULL THEN a.own_id ELSE 0 END AS umbrella_id,
        CASE WHEN b.id IS NOT NULL THEN COALESCE(bp.name, '')
             WHEN a.own_id IS NOT NULL THEN COALESCE(a.own_name, 'unknown') ELSE 'unknown' END AS umbrella
    FROM att a LEFT JOIN p b ON b.id = a.branch_id LEFT JOIN p bp ON bp.id = b.parent_id
),
ledger AS (
    SELECT a.year, a.period, a.member_id, a.branch_id, a.branch,
        CAST(CASE WHEN a.b_id IS NULL THEN 0 ELSE a.b_rate END AS DECIMAL(3, 1)) AS branch_fee,
        CASE WHEN a.cohort = 'new' THEN CAST(a.member_id AS VARCHAR) END AS new_member_id,
        a.recruiter_id, a.recruiter, CAST(a.premium_rate AS DECIMAL(3, 1)) AS premium,
        a.umbrella_id, a.umbrella,
        CAST(CASE WHEN u.id IS NULL THEN 0 ELSE COALESCE(u.member_rate, 0) END AS DECIMAL(3, 1)) AS umbrella_fee,
        a.postcode, CAST(a.created_at AS DATE) AS created_on, a.member_since, a.paid_on, a.cohort,
        CASE WHEN a.active THEN 'true' WHEN NOT a.active THEN 'false' END AS active,
        a.default_branch_id
    FROM att2 a LEFT JOIN p u ON u.id = a.umbrella_id
)"""


def statement_ctes(
    runs: list[tuple[int, str]],
    lines_filter: str = "TRUE",
    ledger_filter: str = "TRUE",
    extra_ctes: str = "",
    ledger_name: str = "ledger",
) -> str:
    """Adds counted, bt, ut, rt, payees, prow and stmt to :func:`ledger_ctes`."""
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"""{ledger_ctes(runs, lines_filter)}{extra},
sledger AS (SELECT * FROM {ledger_name} WHERE {ledger_filter}),
counted AS (SELECT * FROM sledger WHERE NOT (cohort = 'new' AND recruiter <> 'unknown')),
bt AS (SELECT year, period, branch_id AS id, COUNT(*) AS n, SUM(branch_fee) AS fees FROM counted GROUP BY ALL),
ut AS (SELECT year, period, umbrella_id AS id, COUNT(*) AS n, SUM(umbrella_fee) AS fees FROM counted GROUP BY ALL),
rt AS (SELECT year, period, recruiter_id AS id, COUNT(*) AS n, SUM(premium) AS prem FROM sledger WHERE cohort = 'new' GROUP BY ALL),
payees AS (
    SELECT CASE WHEN org_type = 1 THEN 1 ELSE 2 END AS level, id AS org_id, name AS org FROM p
    WHERE active AND ((org_type = 1 AND id NOT IN (199)) OR org_type = 7)
),
prow AS (
    SELECT r.year, r.period, py.level, py.org_id, py.org,
        CASE WHEN ut.id IS NOT NULL THEN ut.n WHEN py.level = 1 AND bt.id IS NOT NULL THEN bt.n ELSE 0 END AS members,
        CAST(CASE WHEN ut.id IS NOT NULL THEN ut.fees WHEN py.level = 1 AND bt.id IS NOT NULL THEN bt.fees ELSE 0 END
             AS DECIMAL(18, 1)) AS fees,
        COALESCE(rt.n, 0) AS recruits,
        CAST(COALESCE(rt.prem, 0) AS DECIMAL(18, 1)) AS premiums
    FROM runs r CROSS JOIN payees py
    LEFT JOIN bt ON bt.year = r.year AND bt.period = r.period AND bt.id = py.org_id
    LEFT JOIN ut ON ut.year = r.year AND ut.period = r.period AND ut.id = py.org_id
    LEFT JOIN rt ON rt.year = r.year AND rt.period = r.period AND rt.id = py.org_id
    WHERE py.org IS NOT NULL AND py.org NOT IN ('unknown', 'no umbrella')
),
stmt AS (
    SELECT year, period, level, org_id, org, members, fees, recruits, premiums,
        CAST(COALESCE(fees + premiums, 0) AS DECIMAL(18, 1)) AS total
    FROM prow
    UNION ALL
    SELECT year, period, 3, NULL, 'TOTAL', NULL, CAST(SUM(fees) AS DECIMAL(18, 1)), NULL,
        CAST(SUM(premiums) AS DECIMAL(18, 1)), CAST(SUM(COALESCE(fees + premiums, 0)) AS DECIMAL(18, 1))
    FROM prow GROUP BY year, period
)"""


Y2024 = [(2024, "APR"), (2024, "DEC")]
DEC2024 = [(2024, "DEC")]
APR2024 = [(2024, "APR")]
HISTORY = [(y, p) for y in range(2016, 2026) for p in ("APR", "DEC")]
STATEMENT_COLUMNS = "year, period, level, org_id, org, members, fees, recruits, premiums, total"
LEDGER_COLUMNS = (
    "year, period, member_id, branch_id, branch, branch_fee, new_member_id, recruiter_id, recruiter, "
    "premium, umbrella_id, umbrella, umbrella_fee, postcode, created_on, member_since, paid_on, cohort, active"
)
RUN_AS_OF = "created_at <= TIMESTAMP '2024-05-08 00:00:00'"

ELIGIBLE_PARTNERS_SQL = f"""WITH {ledger_ctes(Y2024)}
SELECT id AS partner_id, active, inactive_reason FROM elig"""

PAID_MEMBERSHIP_LINES_SQL = f"""WITH {ledger_ctes(Y2024)}
SELECT DISTINCT line_id, partner_id, product_id, date_from, date_to, date_cancel FROM paid"""

FIRST_PAID_DATES_SQL = f"""WITH {ledger_ctes(Y2024)}
SELECT partner_id, MIN(date_from) AS first_paid, MAX(date_to) AS last_paid_to,
    COUNT(DISTINCT line_id) AS paid_lines
FROM paid GROUP BY partner_id"""

NEW_MEMBERS_SQL = f"""WITH {ledger_ctes(Y2024)}
SELECT year, period, member_id, first_paid FROM new_m"""

RENEWAL_CANDIDATES_SQL = f"""WITH {ledger_ctes(Y2024)}
SELECT year, member_id FROM cand"""

RENEWED_MEMBERS_SQL = f"""WITH {ledger_ctes(Y2024)}
SELECT year, period, member_id FROM renew"""

MEMBER_COHORTS_SQL = f"""WITH {ledger_ctes(Y2024)}
SELECT year, period, member_id, cohort FROM cohorts"""

BRANCH_ATTRIBUTION_SQL = f"""WITH {ledger_ctes(Y2024)}
SELECT year, period, member_id, branch_id, branch FROM ledger"""

RECRUITER_ATTRIBUTION_SQL = f"""WITH {ledger_ctes(Y2024)}
SELECT year, period, member_id, recruiter_id, recruiter, premium FROM ledger"""

UMBRELLA_ATTRIBUTION_SQL = f"""WITH {ledger_ctes(Y2024)}
SELECT year, period, member_id, umbrella_id, umbrella, umbrella_fee FROM ledger"""

MEMBER_LEDGER_SQL = f"""WITH {ledger_ctes(Y2024)}
SELECT {LEDGER_COLUMNS} FROM ledger"""

COUNTED_MEMBERS_SQL = f"""WITH {statement_ctes(Y2024)}
SELECT year, period, member_id, cohort, branch_id, branch_fee, umbrella_id, umbrella_fee FROM counted"""

BRANCH_TOTALS_SQL = f"""WITH {statement_ctes(Y2024)}
SELECT year, period, branch_id, branch, COUNT(*) AS members, CAST(SUM(branch_fee) AS DECIMAL(18, 1)) AS fees
FROM counted GROUP BY year, period, branch_id, branch"""

UMBRELLA_TOTALS_SQL = f"""WITH {statement_ctes(Y2024)}
SELECT year, period, umbrella_id, umbrella, COUNT(*) AS members,
    CAST(SUM(umbrella_fee) AS DECIMAL(18, 1)) AS fees
FROM counted GROUP BY year, period, umbrella_id, umbrella"""

RECRUITER_TOTALS_SQL = f"""WITH {statement_ctes(Y2024)}
SELECT year, period, recruiter_id, MIN(recruiter) AS recruiter, COUNT(*) AS recruits,
    CAST(COUNT(*) * MIN(premium) AS DECIMAL(18, 1)) AS premiums
FROM ledger WHERE cohort = 'new' AND recruiter_id <> 0 GROUP BY year, period, recruiter_id"""

PAYEE_LIST_SQL = f"""WITH {statement_ctes(Y2024)}
SELECT level, org_id, org FROM payees"""

STATEMENT_DEC_SQL = f"""WITH {statement_ctes(DEC2024)}
SELECT {STATEMENT_COLUMNS} FROM stmt"""

STATEMENT_APR_SQL = f"""WITH {statement_ctes(APR2024)}
SELECT {STATEMENT_COLUMNS} FROM stmt"""

UMBRELLA_STATEMENT_SQL = f"""WITH {statement_ctes(DEC2024)}
SELECT {STATEMENT_COLUMNS} FROM stmt WHERE level = 2"""

STATEMENT_GRAND_TOTAL_SQL = f"""WITH {statement_ctes(Y2024)}
SELECT year, period, fees, premiums, total FROM stmt WHERE level = 3"""

AUDIT_HEADCOUNT_SQL = f"""WITH {statement_ctes(Y2024)}
SELECT year, period, SUM(members) AS branch_members FROM stmt WHERE level = 1 GROUP BY year, period"""


def payout_sql(years: list[int]) -> str:
    runs = [(y, p) for y in years for p in ("APR", "DEC")]
    return f"""WITH {statement_ctes(runs)},
d AS (SELECT * FROM stmt WHERE period = 'DEC'),
a AS (SELECT * FROM stmt WHERE period = 'APR'),
payee_rows AS (
    SELECT COALESCE(d.year, a.year) AS year, COALESCE(d.level, a.level) AS level,
        COALESCE(d.org_id, a.org_id) AS org_id, COALESCE(d.org, a.org) AS org,
        COALESCE(d.members, 0) - COALESCE(a.members, 0) AS members,
        CAST((CASE WHEN d.level IS NULL THEN 0 ELSE d.fees END)
           - (CASE WHEN a.level IS NULL THEN 0 ELSE a.fees END) AS DECIMAL(18, 1)) AS fees,
        COALESCE(d.recruits, 0) - COALESCE(a.recruits, 0) AS recruits,
        CAST(COALESCE(d.premiums, 0) - COALESCE(a.premiums, 0) AS DECIMAL(18, 1)) AS premiums,
        CAST(COALESCE(d.total, 0) - COALESCE(a.total, 0) AS DECIMAL(18, 1)) AS total
    FROM (SELECT * FROM d WHERE level < 3) d
    FULL OUTER JOIN (SELECT * FROM a WHERE level < 3) a
      ON d.year = a.year AND d.level = a.level AND d.org_id = a.org_id
)
SELECT year, level, org_id, org, members, fees, recruits, premiums, total FROM payee_rows
UNION ALL
SELECT d.year, 3, NULL, 'TOTAL', NULL, CAST(d.fees - a.fees AS DECIMAL(18, 1)), NULL,
    CAST(d.premiums - a.premiums AS DECIMAL(18, 1)), CAST(d.total - a.total AS DECIMAL(18, 1))
FROM (SELECT * FROM d WHERE level = 3) d JOIN (SELECT * FROM a WHERE level = 3) a ON a.year = d.year"""


SETTLEMENT_DELTA_SQL = payout_sql([2024])
PAYOUT_HISTORY_SQL = payout_sql(list(range(2016, 2026)))

COHORT_COUNTS_BY_BRANCH_SQL = f"""WITH {ledger_ctes(Y2024)}
SELECT year, period, branch_id, branch,
    COUNT(*) FILTER (WHERE cohort = 'new') AS new_members,
    COUNT(*) FILTER (WHERE cohort = 'renewal') AS renewals
FROM ledger GROUP BY year, period, branch_id, branch"""

SETTLEMENT_HISTORY_SQL = f"""WITH {statement_ctes(HISTORY)}
SELECT {STATEMENT_COLUMNS} FROM stmt"""

LEDGER_HISTORY_SQL = f"""WITH {ledger_ctes(HISTORY)}
SELECT year, period, member_id, branch_id, branch, branch_fee, recruiter_id, premium, umbrella_id,
    umbrella_fee, cohort
FROM ledger"""

AUDIT_DUPLICATES_SQL = f"""WITH {ledger_ctes(DEC2024)},
numbered AS (
    SELECT member_id, branch_id, branch,
        ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY branch DESC NULLS FIRST) AS rn
    FROM ledger
)
SELECT a.member_id, a.branch_id, a.branch, CAST(x.rn AS INTEGER) AS rank
FROM ledger a JOIN numbered x ON x.member_id = a.member_id WHERE x.rn > 1"""

CANCELLATION_DATES_SQL = """SELECT partner_id, MAX(date_cancel) AS canceled_on
FROM membership_lines WHERE date_cancel IS NOT NULL GROUP BY partner_id"""

AUDIT_ORPHAN_PREMIUMS_SQL = f"""WITH {ledger_ctes(Y2024)}
SELECT year, period, member_id, recruiter_id, recruiter, premium FROM ledger
WHERE premium <> 0 AND (recruiter = '' OR recruiter_id = 0)"""

AUDIT_MEMBER_DETAIL_SQL = f"""WITH {ledger_ctes(DEC2024)},
canc AS (SELECT partner_id, MAX(date_cancel) AS latest_cancel FROM membership_lines
         WHERE date_cancel IS NOT NULL GROUP BY partner_id)
SELECT l.member_id, l.cohort, l.branch_id, m.status,
    COALESCE(CAST(m.created_at AS DATE), m.member_since) AS joined_on,
    m.member_since, m.stopped_on, m.paid_on, m.renewed_on, m.ends_on, m.canceled_on,
    c.latest_cancel, m.active
FROM ledger l JOIN p m ON m.id = l.member_id LEFT JOIN canc c ON c.partner_id = l.member_id"""

TRACE_MEMBERS_SQL = f"""WITH {ledger_ctes(DEC2024)}
SELECT member_id, cohort, branch_id, branch, recruiter_id, recruiter, premium FROM ledger
WHERE member_id IN (100000, 100007, 100042, 100777) OR strpos(recruiter, 'Fair') > 0"""

AUDIT_PAYEE_NAMES_SQL = f"""WITH {statement_ctes(DEC2024)},
named AS (
    SELECT DISTINCT id, name FROM (
        SELECT org_id AS id, org AS name FROM payees
        UNION ALL
        SELECT id, name FROM p WHERE id IN (SELECT recruiter_id FROM p WHERE recruiter_id IS NOT NULL)
    ) x WHERE name IS NOT NULL
)
SELECT c.id AS org_id, c.name, n.k AS namesakes
FROM named c JOIN (SELECT name, COUNT(DISTINCT id) AS k FROM named GROUP BY name HAVING COUNT(DISTINCT id) > 1) n
  ON n.name = c.name"""

AUDIT_DANGLING_LINKS_SQL = """WITH p AS (SELECT * FROM partners UNION ALL SELECT * FROM organisations),
links AS (
    SELECT id AS partner_id, 'default_branch' AS link, default_branch_id AS target_id FROM p
    UNION ALL SELECT id, 'chosen_branch', chosen_branch_id FROM p
    UNION ALL SELECT id, 'recruiter', recruiter_id FROM p
    UNION ALL SELECT id, 'parent', parent_id FROM p
)
SELECT partner_id, link, target_id FROM links
WHERE target_id IS NOT NULL AND target_id NOT IN (SELECT id FROM p)"""

AUDIT_UNCLASSIFIED_PAYERS_SQL = f"""WITH {ledger_ctes(DEC2024)},
payers AS (
    SELECT DISTINCT partner_id AS member_id FROM paid
    WHERE date_from <= DATE '2024-12-31' AND date_to >= DATE '2024-01-01'
)
SELECT y.member_id,
    CASE WHEN y.member_id NOT IN (SELECT id FROM p) THEN 'no_partner'
         WHEN y.member_id NOT IN (SELECT id FROM elig) THEN 'ineligible'
         WHEN y.member_id IN (SELECT member_id FROM cand WHERE year = 2024) THEN 'tenure'
         ELSE 'window' END AS reason
FROM payers y WHERE y.member_id NOT IN (SELECT member_id FROM cohorts)"""

AUDIT_UNRECONCILED_PAYMENTS_SQL = f"""WITH {ledger_ctes(DEC2024)},
terms AS (SELECT DISTINCT line_id, partner_id, date_from FROM paid WHERE year(date_from) = 2024),
pays AS (SELECT move_line_id, partner_id, date_from FROM payments
         WHERE reconciled_on IS NOT NULL AND year(date_from) = 2024)
SELECT 'term_unpaid' AS kind, t.line_id AS id, t.partner_id, t.date_from FROM terms t
WHERE NOT EXISTS (SELECT 1 FROM pays y WHERE y.partner_id = t.partner_id AND y.date_from = t.date_from)
UNION ALL
SELECT 'payment_unmatched', y.move_line_id, y.partner_id, y.date_from FROM pays y
WHERE NOT EXISTS (SELECT 1 FROM terms t WHERE y.partner_id = t.partner_id AND y.date_from = t.date_from)"""

EFFECTIVE_PAYMENT_DATES_SQL = f"""WITH {ledger_ctes(DEC2024)},
terms AS (SELECT DISTINCT line_id, partner_id, date_from FROM paid)
SELECT t.line_id, t.partner_id, t.date_from,
    COALESCE((SELECT MAX(reconciled_on) FROM payments y
              WHERE y.partner_id = t.partner_id AND y.date_from = t.date_from), t.date_from) AS effective_paid_on,
    (SELECT MAX(reconciled_on) FROM payments y
     WHERE y.partner_id = t.partner_id AND y.date_from = t.date_from) IS NOT NULL AS reconciled
FROM terms t"""

NEW_BY_CREATION_DATE_SQL = f"""WITH {ledger_ctes(Y2024)},
j AS (SELECT id, COALESCE(CAST(created_at AS DATE), member_since) AS joined_on FROM elig)
SELECT r.year, r.period, j.id AS member_id, j.joined_on FROM runs r JOIN j
  ON j.joined_on BETWEEN r.year_start AND r.new_to"""

RENEWALS_WITH_LATE_CANCEL_SQL = f"""WITH {ledger_ctes(Y2024)}
SELECT DISTINCT 2024 AS year, e.id AS member_id
FROM ml l JOIN elig e ON e.id = l.partner_id
WHERE l.product_id IN (SELECT id FROM products WHERE is_membership)
  AND (l.state = 'paid' OR (l.state = 'canceled' AND l.date_cancel > DATE '2024-12-31'))
  AND l.date_from <= DATE '2024-08-31' AND l.date_to > DATE '2024-01-01'"""


def renewals_by_period_sql(overrides: bool) -> str:
    window = "runs"
    extra = ""
    if overrides:
        extra = """,
ov AS (SELECT DISTINCT year, period, renewal_from, renewal_to FROM calendar_overrides),
wins AS (
    SELECT r.year, r.period, r.year_start,
        COALESCE(o.renewal_from, r.renewal_from) AS renewal_from,
        COALESCE(o.renewal_to, r.renewal_to) AS renewal_to
    FROM runs r LEFT JOIN ov o ON o.year = r.year AND o.period = r.period
)"""
        window = "wins"
    return f"""WITH {ledger_ctes(Y2024)}{extra}
SELECT DISTINCT w.year, w.period, l.partner_id AS member_id
FROM {window} w JOIN paid l ON
    CASE WHEN w.period = 'APR' THEN l.date_to > w.year_start
        AND (l.date_from BETWEEN w.renewal_from AND w.renewal_to OR w.year_start BETWEEN l.date_from AND l.date_to)
    ELSE l.date_from BETWEEN w.renewal_from AND w.renewal_to END"""


RENEWALS_BY_PERIOD_SQL = renewals_by_period_sql(False)
RENEWALS_BY_OVERRIDDEN_PERIOD_SQL = renewals_by_period_sql(True)

RECRUITER_FALLBACK_LEDGER_SQL = f"""WITH {ledger_ctes(DEC2024)}
SELECT l.year, l.period, l.member_id, l.cohort,
    CASE WHEN l.recruiter_id = 0 AND b.id IS NOT NULL THEN b.id ELSE l.recruiter_id END AS recruiter_id,
    CASE WHEN l.recruiter_id = 0 AND b.id IS NOT NULL THEN b.name ELSE l.recruiter END AS recruiter,
    CASE WHEN l.recruiter_id = 0 AND b.id IS NOT NULL THEN CAST(3.0 AS DECIMAL(3, 1)) ELSE l.premium END AS premium
FROM ledger l LEFT JOIN p b ON b.id = l.default_branch_id"""

_RULE_WINNER = """rw AS (
    SELECT l.year, l.period, l.member_id, r.umbrella_id, r.umbrella, r.rate,
        ROW_NUMBER() OVER (PARTITION BY l.year, l.period, l.member_id ORDER BY r.priority) AS k
    FROM ledger l JOIN umbrella_rules r ON r.branch_id = l.branch_id
      AND (r.except_postcode IS NULL OR r.except_postcode <> l.postcode)
),
rl AS (
    SELECT l.year, l.period, l.member_id, l.branch_id, w.umbrella_id AS umbrella_id,
        COALESCE(w.umbrella, 'no umbrella') AS umbrella,
        CAST(COALESCE(w.rate, 0) AS DECIMAL(3, 1)) AS umbrella_fee
    FROM ledger l LEFT JOIN (SELECT * FROM rw WHERE k = 1) w
      ON w.year = l.year AND w.period = l.period AND w.member_id = l.member_id
)"""

UMBRELLA_BY_RULES_SQL = f"""WITH {ledger_ctes(DEC2024)},
{_RULE_WINNER}
SELECT year, period, member_id, branch_id, umbrella_id, umbrella, umbrella_fee FROM rl"""

UNKNOWN_BUCKET_SQL = f"""WITH {statement_ctes(Y2024)}
SELECT r.year, r.period, 1 AS level, CAST(0 AS BIGINT) AS org_id, 'unknown' AS org,
    (SELECT COUNT(*) FROM counted c WHERE c.year = r.year AND c.period = r.period AND c.branch_id = 0) AS members,
    CAST(COALESCE((SELECT SUM(branch_fee) FROM counted c
                   WHERE c.year = r.year AND c.period = r.period AND c.branch_id = 0), 0) AS DECIMAL(18, 1)) AS fees,
    0 AS recruits, CAST(0 AS DECIMAL(18, 1)) AS premiums,
    CAST(COALESCE((SELECT SUM(branch_fee) FROM counted c
                   WHERE c.year = r.year AND c.period = r.period AND c.branch_id = 0), 0) AS DECIMAL(18, 1)) AS total
FROM runs r"""

PAYMENT_CUTOFF_LEDGER_SQL = f"""WITH {ledger_ctes(APR2024)}
SELECT year, period, member_id, cohort, branch_id, recruiter_id, umbrella_id, paid_on FROM ledger
WHERE paid_on <= DATE '2024-04-30'"""

STATEMENT_PAID_BY_CUTOFF_SQL = f"""WITH {statement_ctes(APR2024, ledger_filter="paid_on <= DATE '2024-04-30'")}
SELECT {STATEMENT_COLUMNS} FROM stmt"""

STATEMENT_AS_OF_SQL = f"""WITH {statement_ctes(APR2024, lines_filter=RUN_AS_OF)}
SELECT {STATEMENT_COLUMNS} FROM stmt"""

APR_DRIFT_MEMBERS_SQL = f"""WITH then_c AS (
    WITH {ledger_ctes(APR2024, lines_filter=RUN_AS_OF)} SELECT member_id, cohort FROM cohorts
), now_c AS (
    WITH {ledger_ctes(APR2024)} SELECT member_id, cohort FROM cohorts
)
SELECT COALESCE(t.member_id, n.member_id) AS member_id, t.cohort AS then_cohort, n.cohort AS now_cohort
FROM then_c t FULL OUTER JOIN now_c n ON n.member_id = t.member_id
WHERE t.cohort IS DISTINCT FROM n.cohort"""

AUDIT_HIERARCHY_DEPTH_SQL = """WITH RECURSIVE p AS (SELECT * FROM partners UNION ALL SELECT * FROM organisations),
walk(org_id, cur_id, cur_parent, depth, visited, done) AS (
    SELECT id, id, parent_id, 0, [id], NULL::VARCHAR FROM p WHERE parent_id IS NOT NULL
    UNION ALL
    SELECT w.org_id,
        CASE WHEN nx.id IS NOT NULL AND NOT list_contains(w.visited, w.cur_parent) THEN nx.id ELSE w.cur_id END,
        CASE WHEN nx.id IS NOT NULL AND NOT list_contains(w.visited, w.cur_parent) THEN nx.parent_id ELSE w.cur_parent END,
        CASE WHEN nx.id IS NOT NULL AND NOT list_contains(w.visited, w.cur_parent) THEN w.depth + 1 ELSE w.depth END,
        CASE WHEN nx.id IS NOT NULL AND NOT list_contains(w.visited, w.cur_parent)
             THEN list_append(w.visited, nx.id) ELSE w.visited END,
        CASE WHEN w.cur_parent IS NULL THEN 'root'
             WHEN nx.id IS NULL THEN 'dangling'
             WHEN list_contains(w.visited, w.cur_parent) THEN 'cycle' END
    FROM walk w LEFT JOIN p nx ON nx.id = w.cur_parent
    WHERE w.done IS NULL
)
SELECT org_id, CAST(depth AS INTEGER) AS depth, cur_id AS top_id, done AS outcome FROM walk WHERE done IS NOT NULL"""

MEMBERSHIP_LINE_CHECKS_SQL = """WITH p AS (SELECT * FROM partners UNION ALL SELECT * FROM organisations),
l AS (SELECT DISTINCT * FROM membership_lines),
c AS (
    SELECT
        (SELECT COUNT(*) FROM membership_lines) - (SELECT COUNT(DISTINCT line_id) FROM membership_lines) AS repeated_export,
        COUNT(DISTINCT line_id) FILTER (WHERE date_to IS NULL) AS null_date_to,
        COUNT(DISTINCT line_id) FILTER (WHERE date_to < date_from) AS date_to_before_from,
        COUNT(DISTINCT line_id) FILTER (WHERE product_id IS NULL) AS null_product,
        COUNT(DISTINCT line_id) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)) AS unknown_product,
        COUNT(DISTINCT line_id) FILTER (WHERE partner_id NOT IN (SELECT id FROM p)) AS unknown_partner,
        COUNT(DISTINCT line_id) FILTER (WHERE state IS NULL) AS null_state,
        COUNT(DISTINCT line_id) FILTER (WHERE created_at > CAST(date_from AS TIMESTAMP) + INTERVAL 60 DAY) AS entered_late
    FROM l
)
SELECT * FROM (UNPIVOT c ON repeated_export, null_date_to, date_to_before_from, null_product, unknown_product,
    unknown_partner, null_state, entered_late INTO NAME "check" VALUE failing)"""

PARTNER_CHECKS_SQL = """WITH p AS (SELECT * FROM partners UNION ALL SELECT * FROM organisations),
c AS (
    SELECT
        COUNT(*) FILTER (WHERE m.active IS NULL) AS null_active,
        COUNT(*) FILTER (WHERE m.member_since IS NULL) AS null_member_since,
        COUNT(*) FILTER (WHERE m.active AND m.inactive_reason IS NOT NULL) AS stale_reason,
        COUNT(*) FILTER (WHERE m.default_branch_id IS NOT NULL AND m.default_branch_id NOT IN (SELECT id FROM p)) AS dangling_default_branch,
        COUNT(*) FILTER (WHERE m.chosen_branch_id IS NOT NULL AND m.chosen_branch_id NOT IN (SELECT id FROM p)) AS dangling_chosen_branch,
        COUNT(*) FILTER (WHERE m.recruiter_id IS NOT NULL AND m.recruiter_id NOT IN (SELECT id FROM p)) AS dangling_recruiter,
        COUNT(*) FILTER (WHERE b.id IS NOT NULL AND b.org_type IS DISTINCT FROM 1) AS branch_not_type_1,
        COUNT(*) FILTER (WHERE m.postcode IS NULL OR NOT regexp_full_match(m.postcode, '[0-9]{4}')) AS postcode_not_4_digits
    FROM partners m LEFT JOIN p b ON b.id = m.default_branch_id
)
SELECT * FROM (UNPIVOT c ON null_active, null_member_since, stale_reason, dangling_default_branch,
    dangling_chosen_branch, dangling_recruiter, branch_not_type_1, postcode_not_4_digits
    INTO NAME "check" VALUE failing)"""

STAGE_MEMBERSHIP_LINES_SQL = """WITH p AS (SELECT * FROM partners UNION ALL SELECT * FROM organisations)
SELECT DISTINCT line_id, partner_id, product_id, date_from, date_to, state, date_cancel, member_price, created_at
FROM membership_lines
WHERE date_to IS NOT NULL AND date_to >= date_from AND product_id IS NOT NULL
  AND product_id IN (SELECT id FROM products) AND partner_id IN (SELECT id FROM p)"""

PAYING_MEMBERS_BY_YEAR_SQL = f"""WITH {ledger_ctes(DEC2024)}
SELECT y.year, (SELECT COUNT(DISTINCT partner_id) FROM paid
                WHERE date_from <= make_date(y.year, 12, 31) AND date_to >= make_date(y.year, 1, 1)) AS paying_members
FROM (SELECT CAST(range AS INTEGER) AS year FROM range(2008, 2026)) y"""

RETURNING_MEMBERS_SQL = f"""WITH {ledger_ctes(DEC2024)},
r AS (
    SELECT partner_id,
        MIN(date_from) FILTER (WHERE year(date_from) = 2024) AS resumed_on,
        MAX(date_to) FILTER (WHERE date_from < DATE '2024-01-01') AS previous_end
    FROM paid GROUP BY partner_id
)
SELECT r.partner_id AS member_id, r.previous_end, r.resumed_on,
    CAST(r.resumed_on - r.previous_end AS INTEGER) AS gap_days, c.cohort
FROM r LEFT JOIN cohorts c ON c.member_id = r.partner_id
WHERE r.resumed_on IS NOT NULL AND r.previous_end IS NOT NULL AND r.resumed_on - r.previous_end > 365"""

_DEC_HISTORY = [(y, "DEC") for y in range(2016, 2026)]

COHORT_HISTORY_SQL = f"""WITH {ledger_ctes(_DEC_HISTORY)}
SELECT r.year,
    (SELECT COUNT(*) FROM cohorts c WHERE c.year = r.year AND c.cohort = 'new') AS new_members,
    (SELECT COUNT(*) FROM cohorts c WHERE c.year = r.year AND c.cohort = 'renewal') AS renewals
FROM runs r"""

BRANCH_RETENTION_SQL = f"""WITH {ledger_ctes(_DEC_HISTORY)}
SELECT l.year, l.branch_id, COUNT(*) AS members,
    COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM ledger n WHERE n.year = l.year + 1 AND n.member_id = l.member_id)) AS retained,
    COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM ledger n WHERE n.year = l.year + 1 AND n.member_id = l.member_id))
        / COUNT(*) AS retention
FROM ledger l WHERE l.year <= 2024 GROUP BY l.year, l.branch_id"""

STATEMENT_YEAR_OVER_YEAR_SQL = f"""WITH {statement_ctes([(2023, "DEC"), (2024, "DEC")])},
c AS (SELECT * FROM stmt WHERE year = 2024), v AS (SELECT * FROM stmt WHERE year = 2023)
SELECT COALESCE(c.level, v.level) AS level, COALESCE(c.org_id, v.org_id) AS org_id, COALESCE(c.org, v.org) AS org,
    CAST(COALESCE(v.total, 0) AS DECIMAL(18, 1)) AS total_prev, CAST(COALESCE(c.total, 0) AS DECIMAL(18, 1)) AS total_curr,
    CAST(COALESCE(c.total, 0) - COALESCE(v.total, 0) AS DECIMAL(18, 1)) AS change
FROM c FULL OUTER JOIN v ON c.level = v.level AND c.org_id IS NOT DISTINCT FROM v.org_id"""

TOP_RECRUITERS_SQL = f"""WITH {ledger_ctes(_DEC_HISTORY)},
n AS (SELECT recruiter_id, COUNT(*) AS recruits FROM ledger WHERE cohort = 'new' AND recruiter_id <> 0 GROUP BY recruiter_id),
t AS (SELECT *, ROW_NUMBER() OVER (ORDER BY recruits DESC, recruiter_id) AS rank FROM n)
SELECT CAST(t.rank AS INTEGER) AS rank, t.recruiter_id, x.name AS recruiter, t.recruits
FROM t LEFT JOIN p x ON x.id = t.recruiter_id WHERE t.rank <= 10"""

MONTHLY_NEW_MEMBERS_SQL = f"""WITH {ledger_ctes(DEC2024)}
SELECT CAST(month(n.first_paid) AS INTEGER) AS month, l.branch_id, COUNT(*) AS new_members,
    COUNT(*) FILTER (WHERE l.recruiter <> 'unknown') AS recruited
FROM new_m n JOIN ledger l ON l.member_id = n.member_id AND l.year = n.year AND l.period = n.period
GROUP BY ALL"""

STATEMENT_EXPORT_SQL = f"""WITH {statement_ctes(Y2024)}
SELECT {STATEMENT_COLUMNS} FROM stmt"""

LEDGER_CHANGES_SQL = f"""WITH saved AS (
    WITH {ledger_ctes(APR2024, lines_filter=RUN_AS_OF)} SELECT {LEDGER_COLUMNS} FROM ledger
), cur AS (
    WITH {ledger_ctes(APR2024)} SELECT {LEDGER_COLUMNS} FROM ledger
)
SELECT COALESCE(s.member_id, c.member_id) AS member_id,
    CASE WHEN s.member_id IS NULL THEN 'insert' WHEN c.member_id IS NULL THEN 'delete' ELSE 'update' END AS action,
    s.cohort AS old_cohort, c.cohort AS new_cohort
FROM saved s FULL OUTER JOIN cur c ON c.member_id = s.member_id
WHERE s.member_id IS NULL OR c.member_id IS NULL
   OR {" OR ".join(f"s.{c} IS DISTINCT FROM c.{c}" for c in LEDGER_COLUMNS.split(", "))}"""

SETTLEMENT_INVARIANTS_SQL = f"""WITH {statement_ctes(Y2024)},
dup AS (SELECT period, COUNT(*) AS k FROM (SELECT period, member_id FROM ledger GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY period),
split AS (
    SELECT period, abs(COUNT(*) - COUNT(*) FILTER (WHERE NOT (cohort = 'new' AND recruiter <> 'unknown'))
        - COUNT(*) FILTER (WHERE cohort = 'new' AND recruiter <> 'unknown')) AS k
    FROM ledger GROUP BY period
),
spring AS (
    SELECT COUNT(*) AS k FROM ledger a WHERE a.period = 'APR' AND a.cohort = 'new'
      AND NOT EXISTS (SELECT 1 FROM ledger d WHERE d.period = 'DEC' AND d.cohort = 'new' AND d.member_id = a.member_id)
),
sums AS (
    SELECT t.period,
        CASE WHEN t.fees IS NOT DISTINCT FROM s.f THEN 0 ELSE 1 END AS kf,
        CASE WHEN t.premiums IS NOT DISTINCT FROM s.p THEN 0 ELSE 1 END AS kp,
        CASE WHEN t.total IS NOT DISTINCT FROM s.t THEN 0 ELSE 1 END AS kt
    FROM (SELECT * FROM stmt WHERE level = 3) t
    JOIN (SELECT period, SUM(fees) AS f, SUM(premiums) AS p, SUM(total) AS t FROM stmt WHERE level < 3 GROUP BY period) s
      ON s.period = t.period
),
checks AS (
    SELECT r.period, 'one_row_per_member' AS "check", COALESCE((SELECT k FROM dup WHERE dup.period = r.period), 0) AS offending FROM runs r
    UNION ALL SELECT r.period, 'counted_plus_recruited', COALESCE((SELECT k FROM split WHERE split.period = r.period), 0) FROM runs r
    UNION ALL SELECT r.period, 'apr_new_within_dec', (SELECT k FROM spring) FROM runs r
    UNION ALL SELECT period, 'total_fees', kf FROM sums
    UNION ALL SELECT period, 'total_premiums', kp FROM sums
    UNION ALL SELECT period, 'total_total', kt FROM sums
)
SELECT period, "check", offending = 0 AS holds, CAST(offending AS BIGINT) AS offending FROM checks"""

STREAM_LINE_DEDUP_SQL = """SELECT DISTINCT line_id, partner_id, product_id, date_from, date_to, state, created_at
FROM membership_lines"""

STREAM_FIRST_PAID_DATES_SQL = FIRST_PAID_DATES_SQL

STREAM_NEW_MEMBER_COUNTS_SQL = f"""WITH {ledger_ctes(DEC2024)}
SELECT branch_id, COUNT(*) AS new_members FROM ledger WHERE cohort = 'new' GROUP BY branch_id"""

STREAM_STATEMENT_DEC_SQL = STATEMENT_DEC_SQL

_RULE_LEDGER = f"""{_RULE_WINNER},
rledger AS (
    SELECT l.* REPLACE (rl.umbrella_id AS umbrella_id, rl.umbrella AS umbrella, rl.umbrella_fee AS umbrella_fee)
    FROM ledger l JOIN rl ON rl.year = l.year AND rl.period = l.period AND rl.member_id = l.member_id
)"""

STATEMENT_WITH_RULE_UMBRELLAS_SQL = f"""WITH {statement_ctes(DEC2024, extra_ctes=_RULE_LEDGER, ledger_name="rledger")}
SELECT {STATEMENT_COLUMNS} FROM stmt"""

AUDIT_STATUS_MISMATCH_SQL = f"""WITH {ledger_ctes(DEC2024)},
r AS (
    SELECT l.year, l.period, l.member_id, l.cohort, l.branch_id, m.status, m.paid_on,
        CASE WHEN m.status IS DISTINCT FROM 'paid' THEN 'status_not_paid'
             WHEN m.paid_on IS NULL THEN 'no_payment_date'
             WHEN m.paid_on > DATE '2024-12-31' THEN 'paid_after_year_end' END AS reason
    FROM ledger l JOIN p m ON m.id = l.member_id
)
SELECT * FROM r WHERE reason IS NOT NULL"""

RECRUIT_RETENTION_SQL = f"""WITH {ledger_ctes(_DEC_HISTORY)}
SELECT l.year, l.recruiter_id, COUNT(*) AS recruits,
    COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM ledger n WHERE n.year = l.year + 1 AND n.member_id = l.member_id)) AS retained,
    COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM ledger n WHERE n.year = l.year + 1 AND n.member_id = l.member_id))
        / COUNT(*) AS retention
FROM ledger l WHERE l.year <= 2024 AND l.cohort = 'new' AND l.recruiter_id <> 0 GROUP BY l.year, l.recruiter_id"""

PAYEE_TOTALS_BY_YEAR_SQL = f"""WITH {statement_ctes(_DEC_HISTORY)}
SELECT level, org_id, arg_max(org, year) AS org,
    {", ".join(f"MAX(total) FILTER (WHERE year = {y}) AS total_{y}" for y in range(2016, 2026))}
FROM stmt GROUP BY level, org_id"""
