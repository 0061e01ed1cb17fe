"""Reference SQL (DuckDB dialect) for jobs whose result is fully determined.

Each statement restates a job's definition over the raw tables, registered
as views under their names, independently of the Spark code; tests compare
the two.  ``CLEAN_PROFILE_CTE`` is the cleaning stage shared by most of them.
"""

PROFILE_COLS = ("Education, Marital_Status, Income, Kids, Days_is_client, Recency, Expenses, "
                "TotalNumPurchases, TotalAcceptedCmp, Complain, Response, Dt_Customer")

# Cleaning stage: parse dates, derive and recode, dedupe, drop incomplete rows,
# drop rows with |z| > 3 (population std) in any of the seven numerical columns.
CLEAN_PROFILE_CTE = f"""
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(Dt_Customer, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
                 THEN CAST(try_strptime(Dt_Customer, '%d-%m-%Y') AS DATE) END AS dt
  FROM customer_records
),
profile AS (
  SELECT CAST(ID AS BIGINT) AS row_id,
    CASE Education WHEN 'PhD' THEN 'Postgraduate' WHEN 'Master' THEN 'Postgraduate'
      WHEN '2n Cycle' THEN 'Graduate' WHEN 'Graduation' THEN 'Graduate'
      WHEN 'Basic' THEN 'Undergraduate' ELSE Education END AS Education,
    CASE Marital_Status WHEN 'Married' THEN 'Partner' WHEN 'Together' THEN 'Partner'
      WHEN 'Divorced' THEN 'Single' WHEN 'Widow' THEN 'Single' WHEN 'Alone' THEN 'Single'
      WHEN 'YOLO' THEN 'Single' WHEN 'Absurd' THEN 'Single' ELSE Marital_Status END AS Marital_Status,
    CAST(Income AS DOUBLE) AS Income,
    CAST(Kidhome + Teenhome AS BIGINT) AS Kids,
    CAST((SELECT max(dt) FROM parsed) - dt AS BIGINT) AS Days_is_client,
    CAST(Recency AS BIGINT) AS Recency,
    CAST(MntWines + MntFruits + MntMeatProducts + MntFishProducts + MntSweetProducts
         + MntGoldProds AS BIGINT) AS Expenses,
    CAST(NumWebPurchases + NumCatalogPurchases + NumStorePurchases + NumDealsPurchases AS BIGINT)
      AS TotalNumPurchases,
    CAST(AcceptedCmp1 + AcceptedCmp2 + AcceptedCmp3 + AcceptedCmp4 + AcceptedCmp5 AS BIGINT)
      AS TotalAcceptedCmp,
    CAST(Complain AS INTEGER) AS Complain, CAST(Response AS INTEGER) AS Response,
    dt AS Dt_Customer
  FROM parsed
),
dedup AS (
  SELECT min(row_id) AS row_id, {PROFILE_COLS} FROM profile GROUP BY {PROFILE_COLS}
),
complete AS (
  SELECT * FROM dedup WHERE Education IS NOT NULL AND Marital_Status IS NOT NULL
    AND Income IS NOT NULL AND Kids IS NOT NULL AND Days_is_client IS NOT NULL
    AND Recency IS NOT NULL AND Expenses IS NOT NULL AND TotalNumPurchases IS NOT NULL
    AND TotalAcceptedCmp IS NOT NULL AND Complain IS NOT NULL AND Response IS NOT NULL
    AND Dt_Customer IS NOT NULL
),
zs AS (
  SELECT avg(Income) m1, stddev_pop(Income) s1, min(Income) = max(Income) k1,
         avg(Kids) m2, stddev_pop(Kids) s2, min(Kids) = max(Kids) k2,
         avg(Days_is_client) m3, stddev_pop(Days_is_client) s3, min(Days_is_client) = max(Days_is_client) k3,
         avg(Recency) m4, stddev_pop(Recency) s4, min(Recency) = max(Recency) k4,
         avg(Expenses) m5, stddev_pop(Expenses) s5, min(Expenses) = max(Expenses) k5,
         avg(TotalNumPurchases) m6, stddev_pop(TotalNumPurchases) s6,
         min(TotalNumPurchases) = max(TotalNumPurchases) k6,
         avg(TotalAcceptedCmp) m7, stddev_pop(TotalAcceptedCmp) s7,
         min(TotalAcceptedCmp) = max(TotalAcceptedCmp) k7
  FROM complete
),
zscored AS (
  SELECT c.*,
    CASE WHEN NOT k1 THEN (Income - m1) / s1 END AS z_Income,
    CASE WHEN NOT k2 THEN (Kids - m2) / s2 END AS z_Kids,
    CASE WHEN NOT k3 THEN (Days_is_client - m3) / s3 END AS z_Days_is_client,
    CASE WHEN NOT k4 THEN (Recency - m4) / s4 END AS z_Recency,
    CASE WHEN NOT k5 THEN (Expenses - m5) / s5 END AS z_Expenses,
    CASE WHEN NOT k6 THEN (TotalNumPurchases - m6) / s6 END AS z_TotalNumPurchases,
    CASE WHEN NOT k7 THEN (TotalAcceptedCmp - m7) / s7 END AS z_TotalAcceptedCmp
  FROM complete c, zs
),
clean AS (
  SELECT row_id, {PROFILE_COLS} FROM zscored
  WHERE NOT (coalesce(abs(z_Income) > 3 + 1e-9, false) OR coalesce(abs(z_Kids) > 3 + 1e-9, false)
    OR coalesce(abs(z_Days_is_client) > 3 + 1e-9, false) OR coalesce(abs(z_Recency) > 3 + 1e-9, false)
    OR coalesce(abs(z_Expenses) > 3 + 1e-9, false)
    OR coalesce(abs(z_TotalNumPurchases) > 3 + 1e-9, false)
    OR coalesce(abs(z_TotalAcceptedCmp) > 3 + 1e-9, false))
)"""


def with_clean(body: str) -> str:
    """Prefix the cleaning CTEs; ``body`` either adds CTEs (leading comma) or selects."""
    return f"WITH {CLEAN_PROFILE_CTE}\n{body}"


NUMERIC9 = ["Income", "Kids", "Days_is_client", "Recency", "Expenses", "TotalNumPurchases",
            "TotalAcceptedCmp", "Complain", "Response"]
NUMERIC7 = NUMERIC9[:7]

VALIDATE_CUSTOMER_TABLE_SQL = """
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(Dt_Customer, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                 THEN CAST(try_strptime(Dt_Customer, '%d-%m-%Y') AS DATE) END AS dt
  FROM customer_records),
c AS (SELECT count(*) AS n, count(DISTINCT Response) AS classes,
             count(DISTINCT date_trunc('month', dt)) AS months FROM parsed)
SELECT 'columns' AS "check", '' AS observed, true AS ok FROM c
UNION ALL SELECT 'rows', CAST(n AS VARCHAR), n >= 1 FROM c
UNION ALL SELECT 'classes', CAST(classes AS VARCHAR), classes >= 2 FROM c
UNION ALL SELECT 'months', CAST(months AS VARCHAR), months >= 2 FROM c
"""

_PARSED = """
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(Dt_Customer, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                 THEN CAST(try_strptime(Dt_Customer, '%d-%m-%Y') AS DATE) END AS dt
  FROM customer_records)
"""

INVALID_ENROLMENT_DATES_SQL = _PARSED + "SELECT ID, Dt_Customer FROM parsed WHERE dt IS NULL"
PARSE_ENROLMENT_DATE_SQL = _PARSED + "SELECT ID, Dt_Customer, dt AS enrolled_on FROM parsed"
TENURE_DAYS_SQL = _PARSED + """
SELECT ID, CAST((SELECT max(dt) FROM parsed) - dt AS BIGINT) AS Days_is_client FROM parsed"""
RECODE_MARITAL_STATUS_SQL = """
SELECT ID, Marital_Status,
  CASE Marital_Status WHEN 'Married' THEN 'Partner' WHEN 'Together' THEN 'Partner'
    WHEN 'Divorced' THEN 'Single' WHEN 'Widow' THEN 'Single' WHEN 'Alone' THEN 'Single'
    WHEN 'YOLO' THEN 'Single' WHEN 'Absurd' THEN 'Single' ELSE Marital_Status END
    AS Marital_Status_group
FROM customer_records"""
RECODE_EDUCATION_SQL = """
SELECT ID, Education,
  CASE Education WHEN 'PhD' THEN 'Postgraduate' WHEN 'Master' THEN 'Postgraduate'
    WHEN '2n Cycle' THEN 'Graduate' WHEN 'Graduation' THEN 'Graduate'
    WHEN 'Basic' THEN 'Undergraduate' ELSE Education END AS Education_group
FROM customer_records"""
TOTAL_KIDS_SQL = "SELECT ID, CAST(Kidhome + Teenhome AS BIGINT) AS Kids FROM customer_records"
TOTAL_EXPENSES_SQL = """
SELECT ID, CAST(MntWines + MntFruits + MntMeatProducts + MntFishProducts + MntSweetProducts
  + MntGoldProds AS BIGINT) AS Expenses FROM customer_records"""
TOTAL_ACCEPTED_CAMPAIGNS_SQL = """
SELECT ID, CAST(AcceptedCmp1 + AcceptedCmp2 + AcceptedCmp3 + AcceptedCmp4 + AcceptedCmp5
  AS BIGINT) AS TotalAcceptedCmp FROM customer_records"""
TOTAL_PURCHASES_SQL = """
SELECT ID, CAST(NumWebPurchases + NumCatalogPurchases + NumStorePurchases + NumDealsPurchases
  AS BIGINT) AS TotalNumPurchases FROM customer_records"""

SELECT_PROFILE_COLUMNS_SQL = with_clean(f"SELECT row_id, {PROFILE_COLS} FROM profile")
DEDUPE_PROFILES_SQL = with_clean(f"SELECT row_id, {PROFILE_COLS} FROM dedup")
DROP_INCOMPLETE_PROFILES_SQL = with_clean(f"SELECT row_id, {PROFILE_COLS} FROM complete")
ZSCORE_COLUMNS_SQL = with_clean(f"""SELECT row_id, {PROFILE_COLS}, z_Income, z_Kids,
  z_Days_is_client, z_Recency, z_Expenses, z_TotalNumPurchases, z_TotalAcceptedCmp FROM zscored""")
FILTER_OUTLIERS_SQL = with_clean(f"SELECT row_id, {PROFILE_COLS} FROM clean")
PREPARE_CUSTOMERS_SQL = FILTER_OUTLIERS_SQL

_TEXT11 = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in
                    ["Education", "Marital_Status"] + NUMERIC9)
_LONG11 = f"""
long11 AS (
  UNPIVOT (SELECT {_TEXT11} FROM clean)
  ON Education, Marital_Status, {", ".join(NUMERIC9)} INTO NAME "column" VALUE value
),
roles AS (
  SELECT "column", CAST(count(DISTINCT value) AS BIGINT) AS n_distinct FROM long11 GROUP BY "column"
)"""

COLUMN_ROLES_SQL = with_clean(f""", {_LONG11}
SELECT "column", n_distinct,
  CASE WHEN n_distinct = 2 THEN 'binary' WHEN n_distinct BETWEEN 3 AND 9 THEN 'categorical'
       ELSE 'none' END AS role,
  "column" IN ({", ".join(repr(c) for c in NUMERIC7)}) AS is_numerical
FROM roles""")

VALUE_COUNTS_SQL = with_clean(f""", {_LONG11}
SELECT l."column", l.value, count(*) AS count
FROM long11 l JOIN roles r USING ("column")
WHERE l."column" = 'Education' OR r.n_distinct BETWEEN 2 AND 9
GROUP BY l."column", l.value""")

_LONG7 = f"""
long7 AS (
  UNPIVOT (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC7)} FROM clean)
  ON {", ".join(NUMERIC7)} INTO NAME "column" VALUE x
)"""

HISTOGRAMS_SQL = with_clean(f""", {_LONG7},
rng AS (SELECT "column", min(x) AS lo, max(x) AS hi FROM long7 GROUP BY "column"),
binned AS (
  SELECT l."column", CASE WHEN r.hi = r.lo THEN 0
    ELSE least(CAST(floor((l.x - r.lo) / ((r.hi - r.lo) / 20)) AS INTEGER), 19) END AS bin
  FROM long7 l JOIN rng r USING ("column")),
counts AS (SELECT "column", bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT "column", lo, hi, CAST(b AS INTEGER) AS bin FROM rng, range(20) t(b))
SELECT g."column", g.bin,
  CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * ((g.hi - g.lo) / 20) END AS lo,
  CASE WHEN g.hi = g.lo THEN g.lo WHEN g.bin = 19 THEN g.hi
       ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 20) END AS hi,
  CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON c."column" = g."column" AND c.bin = g.bin""")

BOX_STATS_SQL = with_clean(""",
q AS (SELECT quantile_cont(Expenses, 0.25) AS q1, quantile_cont(Expenses, 0.5) AS med,
             quantile_cont(Expenses, 0.75) AS q3 FROM clean),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT 'Expenses' AS "column", q1, med AS median, q3,
  CAST(min(Expenses) FILTER (WHERE Expenses >= lo) AS DOUBLE) AS lower_whisker,
  CAST(max(Expenses) FILTER (WHERE Expenses <= hi) AS DOUBLE) AS upper_whisker,
  CAST(count(*) FILTER (WHERE Expenses < lo OR Expenses > hi) AS BIGINT) AS n_outliers
FROM clean, f GROUP BY q1, med, q3""")

_DESCRIBE_PARTS = []
for _c in NUMERIC9 + ["Dt_Customer"]:
    _x = f"CAST(date_diff('day', DATE '1970-01-01', {_c}) AS DOUBLE)" if _c == "Dt_Customer" \
        else f"CAST({_c} AS DOUBLE)"
    _stats = [("count", f"CAST(count({_x}) AS DOUBLE)"), ("mean", f"avg({_x})")]
    if _c != "Dt_Customer":
        _stats.append(("std", f"stddev_samp({_x})"))
    _stats += [("min", f"min({_x})"), ("25%", f"quantile_cont({_x}, 0.25)"),
               ("50%", f"quantile_cont({_x}, 0.5)"), ("75%", f"quantile_cont({_x}, 0.75)"),
               ("max", f"max({_x})")]
    for _s, _e in _stats:
        _DESCRIBE_PARTS.append(f"SELECT '{_s}' AS statistic, '{_c}' AS \"column\", {_e} AS value FROM clean")
PROFILE_CUSTOMERS_SQL = with_clean("\nUNION ALL ".join(_DESCRIBE_PARTS))

_CORR_PARTS = []
for _a in NUMERIC9:
    for _b in NUMERIC9:
        if _a == _b:
            _e = f"CASE WHEN min({_a}) <> max({_a}) THEN 1.0 END"
        else:
            _e = (f"CASE WHEN min({_a}) <> max({_a}) AND min({_b}) <> max({_b}) THEN "
                  f"covar_pop({_a}, {_b}) / (stddev_pop({_a}) * stddev_pop({_b})) END")
        _CORR_PARTS.append(f"SELECT '{_a}' AS col_a, '{_b}' AS col_b, {_e} AS r FROM clean")
EXPORT_CORRELATION_SQL = with_clean(
    ", pairs AS (" + "\nUNION ALL ".join(_CORR_PARTS) + ")\nSELECT col_a AS \"column\", "
    + ", ".join(f"max(r) FILTER (WHERE col_b = '{_b}') AS {_b}" for _b in NUMERIC9)
    + " FROM pairs GROUP BY col_a")

RESPONSE_RATE_SQL = with_clean("""
SELECT count(*) AS customers, count(*) FILTER (WHERE Response = 1) AS responders,
  (count(*) FILTER (WHERE Response = 1)) / count(*) AS response_rate FROM clean""")
POTENTIAL_CUSTOMERS_SQL = with_clean("""
SELECT count(*) FILTER (WHERE Income > (SELECT avg(Income) FROM clean)
                          AND Expenses > (SELECT avg(Expenses) FROM clean)) AS potential,
  count(*) AS customers,
  (count(*) FILTER (WHERE Income > (SELECT avg(Income) FROM clean)
                      AND Expenses > (SELECT avg(Expenses) FROM clean))) / count(*) AS share
FROM clean""")
SEGMENT_SUMMARY_SQL = with_clean("""
SELECT Education, Marital_Status, count(*) AS customers, CAST(sum(Expenses) AS BIGINT) AS expenses,
  count(*) FILTER (WHERE Response = 1) AS responders
FROM clean GROUP BY Education, Marital_Status""")

MONTHLY_TOTALS_SQL = with_clean("""
SELECT CAST(date_trunc('month', Dt_Customer) AS DATE) AS ds, CAST(sum(Expenses) AS BIGINT) AS y
FROM clean GROUP BY 1""")
MONTHLY_TOTALS_BY_EDUCATION_SQL = with_clean("""
SELECT Education, CAST(date_trunc('month', Dt_Customer) AS DATE) AS ds,
  CAST(sum(Expenses) AS BIGINT) AS y, count(*) AS customers
FROM clean GROUP BY 1, 2""")
_SERIES = """,
series AS (SELECT CAST(date_trunc('month', Dt_Customer) AS DATE) AS ds,
                  CAST(sum(Expenses) AS BIGINT) AS y FROM clean GROUP BY 1),
dates AS (
  SELECT ds, false AS is_future FROM series
  UNION ALL
  SELECT CAST(last_day((SELECT max(ds) FROM series) + to_months(CAST(i AS INTEGER))) AS DATE), true
  FROM range(12) t(i)),
fit AS (
  SELECT regr_slope(y, date_diff('day', DATE '1970-01-01', ds)) AS b,
         regr_intercept(y, date_diff('day', DATE '1970-01-01', ds)) AS a, count(*) AS n FROM series),
sd AS (
  SELECT CASE WHEN max(n) > 2 THEN sqrt(sum(power(y - (a + b * date_diff('day', DATE '1970-01-01', ds)), 2))
                                     / (max(n) - 2)) ELSE 0 END AS s
  FROM series, fit),
lin AS (
  SELECT d.ds, CASE WHEN NOT d.is_future THEN s0.y END AS y,
    a + b * date_diff('day', DATE '1970-01-01', d.ds) AS yhat, s
  FROM dates d CROSS JOIN fit CROSS JOIN sd LEFT JOIN series s0 ON s0.ds = d.ds AND NOT d.is_future)
"""
FUTURE_DATES_SQL = with_clean(_SERIES + "SELECT ds, is_future FROM dates")
LINEAR_SPEND_FORECAST_SQL = with_clean(_SERIES + """
SELECT ds, y, yhat, yhat - 1.2816 * s AS yhat_lower,
  yhat + 1.2816 * s AS yhat_upper FROM lin""")
ACTUAL_VS_FORECAST_SQL = with_clean(_SERIES + """
SELECT ds, y AS actual, yhat, yhat - 1.2816 * s AS yhat_lower,
  yhat + 1.2816 * s AS yhat_upper FROM lin""")
FORECAST_TAIL_SQL = with_clean(_SERIES + """
SELECT ds, yhat, yhat - 1.2816 * s AS yhat_lower,
  yhat + 1.2816 * s AS yhat_upper FROM lin ORDER BY ds DESC LIMIT 12""")
FORECAST_ENDPOINT_SQL = with_clean(_SERIES + """
SELECT ds, yhat, yhat - 1.2816 * s AS yhat_lower,
  yhat + 1.2816 * s AS yhat_upper FROM lin ORDER BY ds DESC LIMIT 1""")

DEDUPE_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"
MONTHLY_CATEGORY_SPEND_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, category, purchased_at, amount FROM purchases)
SELECT CASE WHEN trim(lower(category)) IS NULL OR trim(lower(category)) = '' THEN 'unknown'
            ELSE trim(lower(category)) END AS category,
  CAST(date_trunc('month', purchased_at) AS DATE) AS ds,
  coalesce(sum(amount), 0.0) AS amount, count(*) AS purchases
FROM p GROUP BY 1, 2"""
CUSTOMER_SPEND_ROLLUP_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, customer_id, purchased_at, channel, is_deal, category,
                  amount FROM purchases),
q AS (SELECT *, trim(lower(category)) AS cat, trim(lower(channel)) AS chan FROM p)
SELECT customer_id,
  coalesce(sum(amount) FILTER (WHERE cat = 'wines'), 0.0) AS MntWines,
  coalesce(sum(amount) FILTER (WHERE cat = 'fruits'), 0.0) AS MntFruits,
  coalesce(sum(amount) FILTER (WHERE cat = 'meat'), 0.0) AS MntMeatProducts,
  coalesce(sum(amount) FILTER (WHERE cat = 'fish'), 0.0) AS MntFishProducts,
  coalesce(sum(amount) FILTER (WHERE cat = 'sweets'), 0.0) AS MntSweetProducts,
  coalesce(sum(amount) FILTER (WHERE cat = 'gold'), 0.0) AS MntGoldProds,
  count(*) FILTER (WHERE is_deal) AS NumDealsPurchases,
  count(*) FILTER (WHERE chan = 'web') AS NumWebPurchases,
  count(*) FILTER (WHERE chan = 'catalog') AS NumCatalogPurchases,
  count(*) FILTER (WHERE chan = 'store') AS NumStorePurchases,
  CAST((SELECT max(CAST(purchased_at AS DATE)) FROM p) - max(CAST(purchased_at AS DATE)) AS BIGINT)
    AS Recency
FROM q GROUP BY customer_id"""
_ANSWERS = """
WITH ranked AS (
  SELECT customer_id, campaign_id, accepted,
    row_number() OVER (PARTITION BY customer_id, campaign_id
                       ORDER BY contacted_at DESC, contact_id DESC) AS rn
  FROM campaign_contacts WHERE accepted IS NOT NULL),
answers AS (SELECT customer_id, campaign_id, accepted FROM ranked WHERE rn = 1)
"""
CAMPAIGN_ACCEPTANCE_FLAGS_SQL = _ANSWERS + """,
customers AS (SELECT DISTINCT customer_id FROM campaign_contacts),
coded AS (SELECT a.customer_id, c.code, a.accepted FROM answers a JOIN campaigns c USING (campaign_id))
SELECT u.customer_id,
""" + ",\n".join(
    f"  CAST(coalesce(max(accepted) FILTER (WHERE code = '{c}'), 0) AS INTEGER) AS {c}"
    for c in ["AcceptedCmp1", "AcceptedCmp2", "AcceptedCmp3", "AcceptedCmp4", "AcceptedCmp5",
              "Response"]) + """
FROM customers u LEFT JOIN coded d USING (customer_id) GROUP BY u.customer_id"""
CAMPAIGN_RESPONSE_RATES_SQL = _ANSWERS + """,
pairs AS (SELECT DISTINCT customer_id, campaign_id FROM campaign_contacts),
per AS (
  SELECT p.campaign_id, count(*) AS contacted, count(a.accepted) AS answered,
    count(*) FILTER (WHERE a.accepted = 1) AS accepted
  FROM pairs p LEFT JOIN answers a USING (customer_id, campaign_id) GROUP BY p.campaign_id)
SELECT c.campaign_id, c.code, coalesce(contacted, 0) AS contacted,
  coalesce(answered, 0) AS answered, coalesce(accepted, 0) AS accepted,
  CASE WHEN coalesce(answered, 0) > 0 THEN accepted / answered END AS rate
FROM campaigns c LEFT JOIN per USING (campaign_id)"""

CAMPAIGN_SPEND_EFFECT_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, customer_id, CAST(purchased_at AS DATE) AS day, amount FROM purchases),
everyone AS (SELECT customer_id FROM purchases UNION SELECT customer_id FROM campaign_contacts),
members AS (
  SELECT c.*, e.customer_id, k.customer_id IS NOT NULL AS contacted
  FROM campaigns c CROSS JOIN everyone e
  LEFT JOIN (SELECT DISTINCT campaign_id, customer_id FROM campaign_contacts) k
    ON k.campaign_id = c.campaign_id AND k.customer_id = e.customer_id),
sums AS (
  SELECT m.campaign_id, contacted, count(DISTINCT m.customer_id) AS customers,
    coalesce(sum(amount) FILTER (WHERE day < launched_on), 0.0) AS spend_before,
    coalesce(sum(amount) FILTER (WHERE day >= launched_on), 0.0) AS spend_during
  FROM members m LEFT JOIN p ON p.customer_id = m.customer_id
    AND day <= ends_on AND day >= launched_on - CAST(ends_on - launched_on + 1 AS INTEGER)
  GROUP BY ALL)
SELECT *, CASE WHEN spend_before <> 0 THEN spend_during / spend_before END AS ratio FROM sums"""

COHORT_RETENTION_SQL = _PARSED.rstrip() + """,
enrolled AS (SELECT ID, CAST(date_trunc('month', min(dt)) AS DATE) AS cohort FROM parsed
             WHERE dt IS NOT NULL GROUP BY ID),
sizes AS (SELECT cohort, count(*) AS customers FROM enrolled GROUP BY cohort),
span AS (SELECT date_trunc('month', min(purchased_at)) AS lo, date_trunc('month', max(purchased_at)) AS hi
         FROM purchases),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
bought AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month
           FROM purchases WHERE amount IS NULL OR amount >= 0),
active AS (SELECT cohort, month, count(*) AS n FROM enrolled JOIN bought ON customer_id = ID GROUP BY ALL)
SELECT s.cohort, m.month, customers, coalesce(n, 0) AS active, coalesce(n, 0) / customers AS rate
FROM sizes s JOIN months m ON m.month >= s.cohort
LEFT JOIN active a ON a.cohort = s.cohort AND a.month = m.month"""

CAMPAIGN_ROI_SQL = """
WITH r AS (""" + CAMPAIGN_RESPONSE_RATES_SQL.replace("\n", "\n  ") + """),
sums AS (SELECT c.campaign_id, c.name,
    (SELECT count(*) FROM campaign_contacts t WHERE t.campaign_id = c.campaign_id) * c.cost_per_contact AS cost,
    r.accepted * c.revenue_per_accept AS revenue
  FROM r JOIN campaigns c USING (campaign_id))
SELECT r.campaign_id, r.code, s.name, r.contacted, r.accepted, s.cost, s.revenue,
  s.revenue - s.cost AS profit, CASE WHEN s.cost > 0 THEN (s.revenue - s.cost) / s.cost END AS roi
FROM r JOIN sums s USING (campaign_id)"""

REFERENCE_SQL: dict[str, str] = {
    "validate_customer_table": VALIDATE_CUSTOMER_TABLE_SQL,
    "invalid_enrolment_dates": INVALID_ENROLMENT_DATES_SQL,
    "parse_enrolment_date": PARSE_ENROLMENT_DATE_SQL,
    "tenure_days": TENURE_DAYS_SQL,
    "recode_marital_status": RECODE_MARITAL_STATUS_SQL,
    "recode_education": RECODE_EDUCATION_SQL,
    "total_kids": TOTAL_KIDS_SQL,
    "total_expenses": TOTAL_EXPENSES_SQL,
    "total_accepted_campaigns": TOTAL_ACCEPTED_CAMPAIGNS_SQL,
    "total_purchases": TOTAL_PURCHASES_SQL,
    "select_profile_columns": SELECT_PROFILE_COLUMNS_SQL,
    "dedupe_profiles": DEDUPE_PROFILES_SQL,
    "drop_incomplete_profiles": DROP_INCOMPLETE_PROFILES_SQL,
    "zscore_columns": ZSCORE_COLUMNS_SQL,
    "filter_outliers": FILTER_OUTLIERS_SQL,
    "prepare_customers": PREPARE_CUSTOMERS_SQL,
    "column_roles": COLUMN_ROLES_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "histograms": HISTOGRAMS_SQL,
    "box_stats": BOX_STATS_SQL,
    "profile_customers": PROFILE_CUSTOMERS_SQL,
    "export_correlation": EXPORT_CORRELATION_SQL,
    "response_rate": RESPONSE_RATE_SQL,
    "potential_customers": POTENTIAL_CUSTOMERS_SQL,
    "segment_summary": SEGMENT_SUMMARY_SQL,
    "monthly_totals": MONTHLY_TOTALS_SQL,
    "monthly_totals_by_education": MONTHLY_TOTALS_BY_EDUCATION_SQL,
    "future_dates": FUTURE_DATES_SQL,
    "linear_spend_forecast": LINEAR_SPEND_FORECAST_SQL,
    "actual_vs_forecast": ACTUAL_VS_FORECAST_SQL,
    "forecast_tail": FORECAST_TAIL_SQL,
    "forecast_endpoint": FORECAST_ENDPOINT_SQL,
    "dedupe_purchases": DEDUPE_PURCHASES_SQL,
    "monthly_category_spend": MONTHLY_CATEGORY_SPEND_SQL,
    "customer_spend_rollup": CUSTOMER_SPEND_ROLLUP_SQL,
    "stream_purchase_rollup": CUSTOMER_SPEND_ROLLUP_SQL,
    "campaign_acceptance_flags": CAMPAIGN_ACCEPTANCE_FLAGS_SQL,
    "campaign_response_rates": CAMPAIGN_RESPONSE_RATES_SQL,
    "campaign_roi": CAMPAIGN_ROI_SQL,
    "campaign_spend_effect": CAMPAIGN_SPEND_EFFECT_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
}
