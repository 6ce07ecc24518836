"""Plain-SQL statements of what several jobs compute, for checking them.

Each constant is a standalone query over the three raw feeds registered as
views named ``lms_loan_daily``, ``features_attributes`` and
``features_financials``.  They are written for DuckDB, an independent
engine, so a test that runs both and compares results checks the Spark
plans against a second implementation of the same rules.
"""

# Rows on a first-of-month of the business calendar, 2023-01-01..2025-01-01.
CALENDAR = "day(snapshot_date) = 1 AND snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-01-01'"

BRONZE_LOAN_DAILY = f"SELECT * FROM lms_loan_daily WHERE {CALENDAR}"
BRONZE_ATTRIBUTES = f"SELECT * FROM features_attributes WHERE {CALENDAR}"
BRONZE_FINANCIALS = f"SELECT * FROM features_financials WHERE {CALENDAR}"


def _silver_ledger(fill_all: bool = True) -> str:
    amounts = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")
    counts = ("tenure", "installment_num")
    if fill_all:
        amt = ", ".join(f"coalesce(CAST({a} AS FLOAT), 0) AS {a}" for a in amounts)
        cnt = ", ".join(f"coalesce({c}, 0) AS {c}" for c in counts)
        mob = "coalesce(installment_num, 0) AS mob"
    else:
        amt = ", ".join(f"CAST({a} AS FLOAT) AS {a}" for a in amounts)
        cnt = ", ".join(counts)
        mob = "installment_num AS mob"
    missed = (
        "coalesce(TRY_CAST(ceil(CAST(CAST(overdue_amt AS FLOAT) AS DOUBLE) / "
        "nullif(CAST(CAST(due_amt AS FLOAT) AS DOUBLE), 0)) AS INTEGER), 0)"
    )
    return f"""
    SELECT loan_id, Customer_ID, loan_start_date, {cnt}, {amt}, snapshot_date, landed_at, {mob},
           {missed} AS installments_missed
    FROM lms_loan_daily WHERE {CALENDAR}
    """


def _with_dpd(base: str) -> str:
    return f"""
    SELECT *, CASE WHEN coalesce(overdue_amt, 0) > 0 THEN date_diff('day', first_missed_date, snapshot_date) ELSE 0 END AS dpd
    FROM (
      SELECT *, CASE WHEN installments_missed > 0
                THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
      FROM ({base})
    )
    """


SILVER_LEDGER_ROWS = _with_dpd(_silver_ledger(True))
SILVER_LEDGER_COLUMNS = (
    "loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, "
    "balance, snapshot_date, landed_at, mob, installments_missed, first_missed_date, dpd"
)

SILVER_LOAN_DAILY = f"SELECT {SILVER_LEDGER_COLUMNS} FROM ({SILVER_LEDGER_ROWS})"
SILVER_LOAN_DAILY_KEEP_NULLS = f"SELECT {SILVER_LEDGER_COLUMNS} FROM ({_with_dpd(_silver_ledger(False))})"


def _silver_attributes(age_text: str, unknown: str) -> str:
    age = (
        f"CASE WHEN regexp_matches({age_text}, '^\\s*[+-]?[0-9]+\\s*$') "
        f"THEN TRY_CAST(trim({age_text}) AS INTEGER) END"
    )
    return f"""
    SELECT Customer_ID, Name, Age, Occupation, snapshot_date, landed_at,
           CASE WHEN Age IS NULL THEN '{unknown}' WHEN Age < 26 THEN '18-25' WHEN Age < 36 THEN '26-35'
                WHEN Age < 46 THEN '36-45' ELSE '46+' END AS age_group
    FROM (
      SELECT Customer_ID, Name,
             CASE WHEN {age} BETWEEN 18 AND 99 THEN {age} END AS Age,
             nullif(trim(Occupation, ' '), '_______') AS Occupation, snapshot_date, landed_at
      FROM features_attributes WHERE {CALENDAR}
    )
    """


SILVER_ATTRIBUTES = _silver_attributes("Age", "46+")
SILVER_ATTRIBUTES_UNKNOWN_AGE = _silver_attributes("Age", "Unknown")
SILVER_ATTRIBUTES_RECOVERED = _silver_attributes("replace(Age, '_', '')", "46+")

# The four label-store features from the financial feed, cleaned by the silver rules.
SILVER_FINANCIAL_FEATURES = f"""
SELECT Customer_ID, snapshot_date, landed_at, Annual_Income, Num_Credit_Card, Credit_Utilization_Ratio,
       CAST(CASE WHEN Annual_Income <> 0 THEN CAST(debt AS DOUBLE) / CAST(Annual_Income AS DOUBLE) END AS FLOAT)
         AS debt_to_income_ratio
FROM (
  SELECT Customer_ID, snapshot_date, landed_at,
         CAST(round(CAST(CASE WHEN regexp_matches(Annual_Income, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*$')
                     THEN TRY_CAST(trim(Annual_Income) AS FLOAT) END AS DOUBLE), 2) AS FLOAT) AS Annual_Income,
         CASE WHEN Num_Credit_Card BETWEEN 0 AND 35 THEN Num_Credit_Card END AS Num_Credit_Card,
         CAST(Credit_Utilization_Ratio AS FLOAT) AS Credit_Utilization_Ratio,
         CASE WHEN regexp_matches(Outstanding_Debt, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*$')
              THEN TRY_CAST(trim(Outstanding_Debt) AS FLOAT) END AS debt
  FROM features_financials WHERE {CALENDAR}
)
"""


def _rate(key: str, name: str = "default_rate", where: str = "TRUE") -> str:
    return f"""
    SELECT {key}, avg(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END)::DOUBLE AS {name}
    FROM ({SILVER_LEDGER_ROWS}) WHERE {where} GROUP BY {key} ORDER BY {key}
    """


DEFAULT_RATE_BY_MOB = _rate("mob")
DEFAULT_RATE_BY_MISSED = _rate("installments_missed")
DEFAULT_RATE_BY_SNAPSHOT = _rate("snapshot_date")
COHORT_BAD_RATE_BY_MOB = _rate("mob", "bad_rate", "loan_start_date < DATE '2024-01-01'")

GOLD_LABELS = f"""
SELECT loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label, '30dpd_6mob' AS label_def, snapshot_date
FROM ({SILVER_LEDGER_ROWS}) WHERE mob = 6
"""

OVERDUE_WITHOUT_DUE_AUDIT = f"""
SELECT snapshot_date, count(*) FILTER (WHERE dpd IS NULL) AS null_dpd_count, count(*) AS row_count
FROM ({SILVER_LEDGER_ROWS}) GROUP BY snapshot_date ORDER BY snapshot_date
"""

SHORT_MONTH_DPD_AUDIT = f"""
SELECT snapshot_date, count(*) FILTER (WHERE dpd IN (28, 29)) AS short_month_rows, count(*) AS row_count
FROM ({SILVER_LEDGER_ROWS}) GROUP BY snapshot_date ORDER BY snapshot_date
"""


def _label_store(mob: int) -> str:
    return f"""
    SELECT l.loan_id, l.Customer_ID, CASE WHEN l.dpd >= 30 THEN 1 ELSE 0 END AS label,
           '30dpd_{mob}mob' AS label_def, l.snapshot_date,
           f.Annual_Income, f.Num_Credit_Card, f.Credit_Utilization_Ratio, f.debt_to_income_ratio
    FROM ({SILVER_LEDGER_ROWS}) l
    LEFT JOIN ({SILVER_ATTRIBUTES}) a ON a.Customer_ID = l.Customer_ID AND a.snapshot_date = l.snapshot_date
    LEFT JOIN ({SILVER_FINANCIAL_FEATURES}) f ON f.Customer_ID = l.Customer_ID AND f.snapshot_date = l.snapshot_date
    WHERE l.mob = {mob}
    """


GOLD_LABEL_STORE = _label_store(6)
GOLD_LABEL_STORE_MOB3 = _label_store(3)

LABEL_STORE_NULL_AUDIT = f"""
SELECT snapshot_date, count(*) FILTER (WHERE Annual_Income IS NULL) AS null_count, count(*) AS row_count
FROM ({GOLD_LABEL_STORE}) GROUP BY snapshot_date ORDER BY snapshot_date
"""

ANALYSIS_FRAME = f"""
SELECT CASE WHEN l.dpd >= 30 THEN 1 ELSE 0 END AS "default", a.Age, a.age_group,
       f.Annual_Income, f.Num_Credit_Card, f.Credit_Utilization_Ratio, f.debt_to_income_ratio, l.mob
FROM ({SILVER_LEDGER_ROWS}) l
LEFT JOIN ({SILVER_ATTRIBUTES}) a ON a.Customer_ID = l.Customer_ID
LEFT JOIN ({SILVER_FINANCIAL_FEATURES}) f ON f.Customer_ID = l.Customer_ID
"""


def _frame_rate(key: str) -> str:
    return f"""
    SELECT {key}, avg("default")::DOUBLE AS default_rate FROM ({ANALYSIS_FRAME})
    WHERE {key} IS NOT NULL GROUP BY {key} ORDER BY {key}
    """


DEFAULT_RATE_BY_AGE_GROUP = _frame_rate("age_group")
DEFAULT_RATE_BY_CARD_COUNT = _frame_rate("Num_Credit_Card")


def _band_rate(value: str, edges: list, labels: list) -> str:
    bands = ", ".join(
        f"({i}, '{lab}', {float(lo)}, {('NULL' if hi == float('inf') else float(hi))})"
        for i, (lab, lo, hi) in enumerate(zip(labels, edges[:-1], edges[1:]), start=1)
    )
    return f"""
    WITH bands(bucket_idx, bucket, lo, hi) AS (VALUES {bands}),
         frame AS (SELECT "default", CAST({value} AS DOUBLE) AS v FROM ({ANALYSIS_FRAME}))
    SELECT b.bucket_idx, b.bucket, avg(f."default")::DOUBLE AS default_rate
    FROM bands b LEFT JOIN frame f ON f.v > b.lo AND (b.hi IS NULL OR f.v <= b.hi)
    GROUP BY b.bucket_idx, b.bucket ORDER BY b.bucket_idx
    """


DEFAULT_RATE_BY_INCOME = _band_rate(
    "Annual_Income", [0, 20000, 50000, 100000, 200000, float("inf")],
    ["<20k", "20k–50k", "50k–100k", "100k–200k", "200k+"],
)
DEFAULT_RATE_BY_UTILIZATION = _band_rate(
    "CAST(Credit_Utilization_Ratio / 100.0 AS FLOAT)", [0, 0.2, 0.3, 0.4, 0.5, 0.6],
    ["0–20%", "20–30%", "30–40%", "40–50%", "50–60%"],
)
DEFAULT_RATE_BY_DTI = _band_rate(
    "debt_to_income_ratio", [0, 0.2, 0.5, 0.8, 1.5], ["0–0.2", "0.2–0.5", "0.5–0.8", "0.8+"]
)

HISTORY_JOIN_FANOUT = f"""
WITH l AS (SELECT Customer_ID, count(*) AS n FROM ({SILVER_LEDGER_ROWS}) WHERE Customer_ID IS NOT NULL GROUP BY 1),
     a AS (SELECT Customer_ID, count(*) AS n FROM features_attributes WHERE {CALENDAR} GROUP BY 1),
     f AS (SELECT Customer_ID, count(*) AS n FROM features_financials WHERE {CALENDAR} GROUP BY 1)
SELECT l.Customer_ID, l.n AS ledger_rows, coalesce(a.n, 0) AS attr_rows, coalesce(f.n, 0) AS fin_rows,
       l.n * greatest(coalesce(a.n, 0), 1) * greatest(coalesce(f.n, 0), 1) AS frame_rows
FROM l LEFT JOIN a USING (Customer_ID) LEFT JOIN f USING (Customer_ID) ORDER BY 1
"""

FEATURE_TIMING_COVERAGE = f"""
WITH l AS (SELECT * FROM ({SILVER_LEDGER_ROWS}) WHERE mob = 6),
     f AS (SELECT Customer_ID, snapshot_date FROM features_financials WHERE {CALENDAR})
SELECT snapshot_date, count(*) AS label_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM f WHERE f.Customer_ID = l.Customer_ID
                                      AND f.snapshot_date = l.snapshot_date)) AS same_month_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM f WHERE f.Customer_ID = l.Customer_ID
                                      AND f.snapshot_date <= l.loan_start_date)) AS at_start_rows
FROM l GROUP BY snapshot_date ORDER BY snapshot_date
"""

LAYER_ROW_COUNTS = f"""
WITH cal AS (SELECT CAST(d AS DATE) AS snapshot_date
             FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(d)),
     c AS (
       SELECT 'lms_loan_daily' AS table_name, snapshot_date, count(*) AS n FROM lms_loan_daily WHERE {CALENDAR} GROUP BY 2
       UNION ALL SELECT 'features_attributes', snapshot_date, count(*) FROM features_attributes WHERE {CALENDAR} GROUP BY 2
       UNION ALL SELECT 'features_financials', snapshot_date, count(*) FROM features_financials WHERE {CALENDAR} GROUP BY 2
       UNION ALL SELECT 'gold_label_store', snapshot_date, count(*) FROM ({GOLD_LABEL_STORE}) GROUP BY 2),
     t AS (SELECT * FROM (VALUES ('lms_loan_daily'), ('features_attributes'), ('features_financials'),
                                 ('gold_label_store')) v(table_name))
SELECT t.table_name, cal.snapshot_date, coalesce(c.n, 0) AS row_count
FROM t CROSS JOIN cal LEFT JOIN c ON c.table_name = t.table_name AND c.snapshot_date = cal.snapshot_date
ORDER BY 1, 2
"""

BACKFILL_LAYERS = (
    ("bronze_loan_daily", "lms_loan_daily"),
    ("bronze_attributes", "features_attributes"),
    ("bronze_financials", "features_financials"),
)


def _backfill_counts(pairs) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, snapshot_date, count(*) AS n FROM {src} WHERE {CALENDAR} GROUP BY 2"
        for name, src in pairs
    )
    names = ", ".join(f"('{name}')" for name, _ in pairs)
    return f"""
    WITH cal AS (SELECT CAST(d AS DATE) AS snapshot_date
                 FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(d)),
         c AS ({parts}),
         t AS (SELECT * FROM (VALUES {names}) v(table_name))
    SELECT t.table_name, cal.snapshot_date, coalesce(c.n, 0) AS row_count
    FROM t CROSS JOIN cal LEFT JOIN c ON c.table_name = t.table_name AND c.snapshot_date = cal.snapshot_date
    ORDER BY 1, 2
    """


BRONZE_BACKFILL = _backfill_counts(BACKFILL_LAYERS)
SILVER_BACKFILL = _backfill_counts(
    (("silver_loan_daily", "lms_loan_daily"), ("silver_attributes", "features_attributes"),
     ("silver_financials", "features_financials"))
)

CORRELATION_COLUMNS = ("default", "Age", "Annual_Income", "Num_Credit_Card", "credit_util_ratio_norm", "debt_to_income_ratio")


def _correlation() -> str:
    cols = CORRELATION_COLUMNS
    cells = []
    for a in cols:
        for b in cols:
            cells.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN regr_count(\"{b}\", \"{a}\") >= 2 AND regr_sxx(\"{b}\", \"{a}\") > 0 "
                f"AND regr_syy(\"{b}\", \"{a}\") > 0 THEN "
                + ("1.0" if a == b else f"regr_sxy(\"{b}\", \"{a}\") / sqrt(regr_sxx(\"{b}\", \"{a}\") * regr_syy(\"{b}\", \"{a}\"))")
                + " END::DOUBLE AS corr FROM x"
            )
    body = " UNION ALL ".join(cells)
    return f"""
    WITH x AS (SELECT CAST("default" AS DOUBLE) AS "default", CAST(Age AS DOUBLE) AS Age,
                      CAST(Annual_Income AS DOUBLE) AS Annual_Income, CAST(Num_Credit_Card AS DOUBLE) AS Num_Credit_Card,
                      CAST(CAST(Credit_Utilization_Ratio / 100.0 AS FLOAT) AS DOUBLE) AS credit_util_ratio_norm,
                      CAST(debt_to_income_ratio AS DOUBLE) AS debt_to_income_ratio
               FROM ({ANALYSIS_FRAME}))
    {body}
    """


CORRELATION_MATRIX = _correlation()


# Text that is wholly a decimal number (outer spaces allowed).
_NUMERIC = "'^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*$'"
_INTEGER = "'^\\s*[+-]?[0-9]+\\s*$'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_NUMERIC}) THEN TRY_CAST(trim({c}) AS FLOAT) END"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_INTEGER}) THEN TRY_CAST(trim({c}) AS INTEGER) END"


def _between(x: str, lo, hi) -> str:
    return f"CASE WHEN {x} BETWEEN {lo} AND {hi} THEN {x} END"


def _non_negative(x: str) -> str:
    return f"CASE WHEN {x} >= 0 THEN {x} END"


SILVER_FINANCIALS = f"""
SELECT Customer_ID, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate,
       Num_of_Loan, Type_of_Loan, Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit,
       Num_Credit_Inquiries, Credit_Mix, Outstanding_Debt, Credit_Utilization_Ratio, Payment_of_Min_Amount,
       Total_EMI_per_month, Amount_invested_monthly, Payment_Behaviour, Monthly_Balance, snapshot_date, landed_at,
       CASE WHEN Changed_Credit_Limit > 0 THEN 1 ELSE 0 END AS credit_limit_increased,
       credit_history_months,
       CAST(CASE WHEN Annual_Income <> 0 THEN CAST(Outstanding_Debt AS DOUBLE) / CAST(Annual_Income AS DOUBLE) END
            AS FLOAT) AS debt_to_income_ratio
FROM (
  SELECT Customer_ID,
         CAST(round(CAST({_num('Annual_Income')} AS DOUBLE), 2) AS FLOAT) AS Annual_Income,
         CAST(round(CAST(CAST(Monthly_Inhand_Salary AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS Monthly_Inhand_Salary,
         {_between('Num_Bank_Accounts', 0, 30)} AS Num_Bank_Accounts,
         {_between('Num_Credit_Card', 0, 35)} AS Num_Credit_Card,
         CASE WHEN Interest_Rate BETWEEN 2 AND 50 THEN CAST(Interest_Rate / 100.0 AS FLOAT) END AS Interest_Rate,
         {_between(_int('Num_of_Loan'), 0, 15)} AS Num_of_Loan,
         CASE WHEN Type_of_Loan = 'Not Specified' THEN NULL ELSE Type_of_Loan END AS Type_of_Loan,
         {_non_negative('Delay_from_due_date')} AS Delay_from_due_date,
         {_non_negative(_int('Num_of_Delayed_Payment'))} AS Num_of_Delayed_Payment,
         {_non_negative(_num('Changed_Credit_Limit'))} AS Changed_Credit_Limit,
         CAST(Num_Credit_Inquiries AS FLOAT) AS Num_Credit_Inquiries,
         replace(Credit_Mix, '_', 'None') AS Credit_Mix,
         {_num('Outstanding_Debt')} AS Outstanding_Debt,
         CAST(Credit_Utilization_Ratio AS FLOAT) AS Credit_Utilization_Ratio,
         Payment_of_Min_Amount,
         CAST(Total_EMI_per_month AS FLOAT) AS Total_EMI_per_month,
         {_num('Amount_invested_monthly')} AS Amount_invested_monthly,
         replace(Payment_Behaviour, '!@9#%8', 'None') AS Payment_Behaviour,
         CAST(Monthly_Balance AS FLOAT) AS Monthly_Balance,
         snapshot_date, landed_at,
         CAST(12 * {_int("string_split(Credit_History_Age, ' ')[1]")}
              + {_int("string_split(Credit_History_Age, ' ')[4]")} AS INTEGER) AS credit_history_months
  FROM features_financials WHERE {CALENDAR}
)
"""

# Stored and streamed layers hold exactly the rows of the batch layers.
STREAMING_BRONZE_LEDGER = BRONZE_LOAN_DAILY
STREAMING_SILVER_LEDGER = SILVER_LOAN_DAILY
STREAMING_SILVER_ATTRIBUTES = SILVER_ATTRIBUTES
STREAMING_SILVER_FINANCIALS = SILVER_FINANCIALS
STREAMING_GOLD_LABELS = GOLD_LABELS
STREAMING_LABEL_STORE = GOLD_LABEL_STORE
STREAMING_DEFAULT_RATE_BY_MOB = DEFAULT_RATE_BY_MOB


def _as_of(ledger: str, features: str, cols: tuple[str, ...], name: str) -> str:
    """Per ledger row (``rid``), the columns of the customer's feature row with
    the latest snapshot_date on or before the loan's start (latest landed_at
    among rows of that date)."""
    picked = ", ".join(f"f.{c}" for c in cols)
    return f"""
    {name} AS (
      SELECT rid, {", ".join(cols)} FROM (
        SELECT l.rid, {picked},
               row_number() OVER (PARTITION BY l.rid ORDER BY f.snapshot_date DESC, f.landed_at DESC) AS pick
        FROM {ledger} l JOIN ({features}) f
          ON f.Customer_ID = l.Customer_ID AND f.snapshot_date <= l.loan_start_date
      ) WHERE pick = 1
    )"""


_FIN_FEATURES = ("Annual_Income", "Num_Credit_Card", "Credit_Utilization_Ratio", "debt_to_income_ratio")

GOLD_LABEL_STORE_ORIGINATION = f"""
WITH l AS (SELECT row_number() OVER () AS rid, * FROM ({SILVER_LEDGER_ROWS}) WHERE mob = 6),
{_as_of("l", SILVER_FINANCIAL_FEATURES, _FIN_FEATURES, "f")}
SELECT l.loan_id, l.Customer_ID, CASE WHEN l.dpd >= 30 THEN 1 ELSE 0 END AS label, '30dpd_6mob' AS label_def,
       l.snapshot_date, f.Annual_Income, f.Num_Credit_Card, f.Credit_Utilization_Ratio, f.debt_to_income_ratio
FROM l LEFT JOIN f ON f.rid = l.rid
"""

ANALYSIS_FRAME_ORIGINATION = f"""
WITH l AS (SELECT row_number() OVER () AS rid, * FROM ({SILVER_LEDGER_ROWS})),
{_as_of("l", SILVER_ATTRIBUTES, ("Age", "age_group"), "a")},
{_as_of("l", SILVER_FINANCIAL_FEATURES, _FIN_FEATURES, "f")}
SELECT CASE WHEN l.dpd >= 30 THEN 1 ELSE 0 END AS "default", a.Age, a.age_group,
       f.Annual_Income, f.Num_Credit_Card, f.Credit_Utilization_Ratio, f.debt_to_income_ratio, l.mob
FROM l LEFT JOIN a ON a.rid = l.rid LEFT JOIN f ON f.rid = l.rid
"""

_BUCKET = (
    "CASE WHEN coalesce(dpd, 0) >= 90 THEN '90+' WHEN coalesce(dpd, 0) >= 60 THEN '60-89' "
    "WHEN coalesce(dpd, 0) >= 30 THEN '30-59' WHEN coalesce(dpd, 0) >= 1 THEN '1-29' ELSE 'current' END"
)

ROLL_RATE_MATRIX = f"""
WITH states AS (
  SELECT loan_id, snapshot_date, {_BUCKET} AS bucket
  FROM ({SILVER_LEDGER_ROWS})
  QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY landed_at DESC, coalesce(dpd, 0) DESC) = 1
), moves AS (
  SELECT a.bucket AS from_bucket, b.bucket AS to_bucket, count(*) AS moves
  FROM states a JOIN states b ON b.loan_id = a.loan_id AND b.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
  GROUP BY ALL
), names AS (SELECT unnest(['current', '1-29', '30-59', '60-89', '90+']) AS bucket)
SELECT f.bucket AS from_bucket, t.bucket AS to_bucket, coalesce(moves, 0) AS moves,
       CASE WHEN sum(moves) OVER (PARTITION BY f.bucket) > 0
            THEN coalesce(moves, 0) / sum(moves) OVER (PARTITION BY f.bucket) END AS share
FROM names f CROSS JOIN names t LEFT JOIN moves ON from_bucket = f.bucket AND to_bucket = t.bucket
"""

VINTAGE_DEFAULT_CURVE = f"""
WITH rows AS (
  SELECT loan_id, date_trunc('month', loan_start_date)::DATE AS start_month, mob, coalesce(dpd, 0) >= 30 AS bad
  FROM (SELECT *, max(landed_at) OVER (PARTITION BY loan_id, snapshot_date) AS landed_last FROM ({SILVER_LEDGER_ROWS}))
  WHERE landed_at = landed_last AND loan_start_date IS NOT NULL
), grid AS (SELECT DISTINCT start_month, mob FROM rows)
SELECT start_month, mob, loans, defaulted_loans, defaulted_loans / loans AS cumulative_default_rate
FROM (
  SELECT g.start_month, g.mob, count(DISTINCT r.loan_id) AS loans,
         count(DISTINCT CASE WHEN r.bad AND r.mob <= g.mob THEN r.loan_id END) AS defaulted_loans
  FROM grid g JOIN rows r USING (start_month) GROUP BY g.start_month, g.mob
)
"""

LABEL_STORE_DEDUP_AUDIT = f"""
WITH per_loan AS (SELECT snapshot_date, loan_id, count(*) AS n FROM ({GOLD_LABEL_STORE}) GROUP BY ALL),
ledger AS (SELECT snapshot_date, count(*) AS n FROM ({SILVER_LEDGER_ROWS}) WHERE mob = 6 GROUP BY ALL)
SELECT snapshot_date, sum(p.n)::BIGINT AS label_rows, count(*) AS loans, count(*) FILTER (p.n > 1) AS repeated_loans,
       any_value(l.n) - count(*) AS ledger_repeat_rows, sum(p.n)::BIGINT - any_value(l.n) AS feature_repeat_rows
FROM per_loan p JOIN ledger l USING (snapshot_date) GROUP BY snapshot_date
"""

ARREARS_RECONCILIATION = f"""
WITH months AS (
  SELECT loan_id, snapshot_date, round(overdue_amt, 2)::DECIMAL(18, 2) AS overdue, round(due_amt, 2)::DECIMAL(18, 2) AS due,
         round(paid_amt, 2)::DECIMAL(18, 2) AS paid
  FROM lms_loan_daily WHERE {CALENDAR}
  QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY landed_at DESC, overdue DESC NULLS LAST,
                             paid DESC NULLS LAST, due DESC NULLS LAST) = 1
)
SELECT m.loan_id, m.snapshot_date, m.overdue::DOUBLE AS overdue_amt, (b.overdue + m.due - m.paid)::DOUBLE AS expected_overdue,
       (m.overdue - (b.overdue + m.due - m.paid))::DOUBLE AS difference
FROM months m JOIN months b ON b.loan_id = m.loan_id AND m.snapshot_date = b.snapshot_date + INTERVAL 1 MONTH
WHERE m.overdue <> b.overdue + m.due - m.paid
"""

TIME_TO_DEFAULT_CURVE = f"""
WITH rows AS (
  SELECT loan_id, mob, coalesce(dpd, 0) >= 30 AS bad
  FROM (SELECT *, max(landed_at) OVER (PARTITION BY loan_id, snapshot_date) AS landed_last FROM ({SILVER_LOAN_DAILY_KEEP_NULLS}))
  WHERE landed_at = landed_last AND mob IS NOT NULL
), exits AS (
  SELECT coalesce(min(mob) FILTER (bad), max(mob)) AS mob, bool_or(bad) AS bad FROM rows GROUP BY loan_id
), risk AS (
  SELECT m.mob, count(*) AS at_risk, count(*) FILTER (e.bad AND e.mob = m.mob) AS defaults
  FROM (SELECT DISTINCT mob FROM rows) m JOIN exits e ON e.mob >= m.mob GROUP BY m.mob
)
SELECT mob, at_risk, defaults, 1 - product(1 - defaults / at_risk) OVER (ORDER BY mob) AS default_probability FROM risk
"""

STREAMING_DEFAULT_EVENTS = f"""
WITH months AS (
  SELECT loan_id, snapshot_date, dpd FROM ({SILVER_LEDGER_ROWS})
  QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY landed_at DESC, dpd DESC NULLS LAST) = 1
), telling AS (
  SELECT *, CASE WHEN dpd >= 30 THEN 'default' ELSE 'cure' END AS event FROM months WHERE dpd >= 30 OR dpd = 0
)
SELECT loan_id, snapshot_date, event, dpd FROM telling
QUALIFY event <> coalesce(lag(event) OVER (PARTITION BY loan_id ORDER BY snapshot_date), 'cure')
"""

BORROWER_HISTORY_AT_START = f"""
WITH rows AS (SELECT * FROM ({SILVER_LEDGER_ROWS})
), starts AS (
  SELECT DISTINCT loan_id, Customer_ID, loan_start_date FROM rows
  WHERE loan_id IS NOT NULL AND Customer_ID IS NOT NULL AND loan_start_date IS NOT NULL
), known AS (
  SELECT s.*, r.loan_id AS other, r.snapshot_date, r.dpd, r.balance
  FROM starts s JOIN rows r ON r.Customer_ID = s.Customer_ID AND r.loan_id <> s.loan_id
    AND r.landed_at < CAST(s.loan_start_date AS TIMESTAMP) AT TIME ZONE 'UTC'
  QUALIFY rank() OVER (
    PARTITION BY s.loan_id, s.Customer_ID, s.loan_start_date, r.loan_id, r.snapshot_date ORDER BY r.landed_at DESC) = 1
), others AS (
  SELECT loan_id, Customer_ID, loan_start_date, other, max(dpd) AS worst,
    arg_max(balance, (snapshot_date, balance)) AS balance
  FROM known GROUP BY ALL
)
SELECT loan_id, Customer_ID, loan_start_date, count(other) AS other_loans, count(*) FILTER (worst >= 30) AS defaulted_loans,
  max(worst) AS worst_dpd, coalesce(sum(CAST(balance AS DOUBLE)), 0) AS owed
FROM starts LEFT JOIN others USING (loan_id, Customer_ID, loan_start_date) GROUP BY ALL
"""
