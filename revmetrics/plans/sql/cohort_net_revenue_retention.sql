-- Net revenue retention of monthly customer cohorts. A customer's cohort ends
-- at the first closed month end on or after its first ledger day; customers
-- whose first day is on or before the window's first month end are left out.
-- A customer's MRR at a month end with an FX row dated the next day is the
-- sum over currencies of its rounded converted balance (NULL if one cannot be
-- converted); cohort sums are NULL if a member is NULL.
WITH ends AS (
  SELECT CAST(last_day(DATE '{first_month}' + to_months(CAST(i AS INTEGER))) AS DATE) AS d
  FROM range({n_months}) t(i)
),
firsts AS (
  SELECT customer_id, CAST(min(local_event_timestamp) AS DATE) AS first_day
  FROM subscription_item_change_events WHERE customer_id IS NOT NULL GROUP BY customer_id
),
cohort_of AS (
  SELECT f.customer_id, min(e.d) AS cohort_end
  FROM firsts f JOIN ends e ON e.d >= f.first_day
  WHERE f.first_day > (SELECT min(d) FROM ends)
  GROUP BY f.customer_id
),
balances AS (
  SELECT e.d, l.customer_id, l.currency, CAST(SUM(l.mrr_change) AS DOUBLE) AS bal
  FROM ends e
  JOIN subscription_item_change_events l ON CAST(l.local_event_timestamp AS DATE) <= e.d
  WHERE l.customer_id IS NOT NULL
  GROUP BY e.d, l.customer_id, l.currency
),
converted AS (
  SELECT b.d, b.customer_id,
         CASE WHEN rc > 0 AND isfinite(rc) AND rt > 0 AND isfinite(rt)
              THEN round(b.bal / rc * rt) END AS cents
  FROM (
    SELECT b.*,
      TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."' || b.currency || '"') AS DOUBLE) AS rc,
      TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."{target}"') AS DOUBLE) AS rt
    FROM balances b JOIN exchange_rates_from_usd f ON f.date = b.d + 1
  ) b
),
amounts AS (
  SELECT d, customer_id, CASE WHEN count(*) = count(cents) THEN sum(cents) END AS cents
  FROM converted GROUP BY d, customer_id
),
members AS (
  SELECT c.cohort_end, a.d, a.cents, s.cents AS start_cents
  FROM cohort_of c
  JOIN amounts a ON a.customer_id = c.customer_id AND a.d >= c.cohort_end
  LEFT JOIN amounts s ON s.customer_id = c.customer_id AND s.d = c.cohort_end
),
cohorts AS (
  SELECT cohort_end, d, count(*) AS customers,
         CASE WHEN count(*) = count(start_cents) THEN sum(start_cents) END AS start_cents,
         CASE WHEN count(*) = count(cents) THEN sum(cents) END AS cents
  FROM members GROUP BY cohort_end, d
)
SELECT CAST(date_trunc('month', cohort_end) AS DATE) AS cohort_month, d AS month_end,
       CAST((year(d) * 12 + month(d)) - (year(cohort_end) * 12 + month(cohort_end)) AS INTEGER)
         AS months_since_start,
       customers,
       CAST(CAST(start_cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS starting_mrr_in_{target},
       CAST(CAST(cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS mrr_in_{target},
       CASE WHEN start_cents > 0 THEN cents / start_cents END AS net_revenue_retention
FROM cohorts
