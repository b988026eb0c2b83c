-- Month-end total MRR in USD, straight from its definition: for every closed
-- month end E, each currency's balance is the sum of all changes dated on or
-- before E, converted with the FX row dated E + 1 and rounded to whole cents.
WITH ends AS (
  SELECT CAST(last_day(DATE '{first_month}' + to_months(CAST(i AS INTEGER))) AS DATE) AS month_end
  FROM range({n_months}) t(i)
),
balances AS (
  SELECT e.month_end, l.currency, CAST(SUM(l.mrr_change) AS DOUBLE) AS bal
  FROM ends e
  JOIN subscription_item_change_events l
    ON CAST(l.local_event_timestamp AS DATE) <= e.month_end
  GROUP BY e.month_end, l.currency
),
rates AS (
  SELECT b.month_end, b.bal,
         TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."' || b.currency || '"') AS DOUBLE) AS rc,
         TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."{target}"') AS DOUBLE) AS rt
  FROM balances b
  JOIN exchange_rates_from_usd f ON f.date = b.month_end + 1
),
converted AS (
  SELECT month_end,
         CASE WHEN rc > 0 AND isfinite(rc) AND rt > 0 AND isfinite(rt)
              THEN round(bal / rc * rt) END AS cents
  FROM rates
),
totals AS (
  SELECT month_end, CASE WHEN count(*) = count(cents) THEN sum(cents) END AS cents
  FROM converted GROUP BY month_end
)
SELECT e.month_end,
       CAST(CAST(t.cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS total_mrr_in_{target}
FROM ends e
LEFT JOIN exchange_rates_from_usd f ON f.date = e.month_end + 1
LEFT JOIN totals t ON t.month_end = e.month_end AND f.date IS NOT NULL
