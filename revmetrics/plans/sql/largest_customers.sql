-- The 100 customers with the highest MRR on the day before the report, among
-- those whose balances can all be converted.
WITH balances AS (
  SELECT customer_id, currency, CAST(SUM(mrr_change) AS DOUBLE) AS bal
  FROM subscription_item_change_events
  WHERE CAST(local_event_timestamp AS DATE) < DATE '{as_of}' AND customer_id IS NOT NULL
  GROUP BY ALL
),
rates AS (
  SELECT b.*, TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."' || b.currency || '"') AS DOUBLE) AS rc,
         TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."usd"') AS DOUBLE) AS rt
  FROM balances b JOIN exchange_rates_from_usd f ON f.date = DATE '{as_of}'
),
converted AS (
  SELECT customer_id, CASE WHEN rc > 0 AND isfinite(rc) AND rt > 0 AND isfinite(rt) THEN round(bal / rc * rt) END AS cents FROM rates
),
totals AS (
  SELECT customer_id, sum(cents) AS cents FROM converted GROUP BY ALL HAVING count(*) = count(cents)
)
SELECT CAST(row_number() OVER (ORDER BY cents DESC, customer_id) AS INTEGER) AS rank, customer_id,
       CAST(CAST(cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS mrr_in_usd
FROM totals ORDER BY rank LIMIT 100
