-- MRR per customer at each closed month end with an FX row dated the next
-- day, for customers with at least one row on or before that month end.
WITH ends AS (
  SELECT CAST(last_day(DATE '{first_month}' + to_months(CAST(i AS INTEGER))) AS DATE) AS d
  FROM range({n_months}) t(i)
),
balances AS (
  SELECT e.d, l.customer_id, l.currency, CAST(SUM(l.mrr_change) AS DOUBLE) AS bal
  FROM ends e
  JOIN subscription_item_change_events l ON CAST(l.local_event_timestamp AS DATE) <= e.d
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
)
SELECT d AS month_end, customer_id,
       CAST(CAST(CASE WHEN count(*) = count(cents) THEN sum(cents) END AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(21,2)) AS mrr_in_{target}
FROM converted GROUP BY d, customer_id
