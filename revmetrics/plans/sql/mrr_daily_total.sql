-- Daily total MRR: every day of the trailing window that has an FX row dated
-- the next day; balances are all changes dated on or before the day.
WITH days AS (
  SELECT CAST(g AS DATE) AS d
  FROM generate_series(TIMESTAMP '{window_start}', TIMESTAMP '{window_end}', INTERVAL 1 DAY) t(g)
),
balances AS (
  SELECT p.d, l.currency, CAST(SUM(l.mrr_change) AS DOUBLE) AS bal
  FROM days p
  JOIN subscription_item_change_events l ON CAST(l.local_event_timestamp AS DATE) <= p.d
  GROUP BY p.d, l.currency
),
converted AS (
  SELECT b.d,
         CASE WHEN rc > 0 AND isfinite(rc) AND rt > 0 AND isfinite(rt)
              THEN round(b.bal / rc * rt) END AS cents
  FROM (
    SELECT b.*,
      TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."' || b.currency || '"') AS DOUBLE) AS rc,
      TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."{target}"') AS DOUBLE) AS rt
    FROM balances b JOIN exchange_rates_from_usd f ON f.date = b.d + 1
  ) b
),
totals AS (
  SELECT d, CASE WHEN count(*) = count(cents) THEN sum(cents) END AS cents
  FROM converted GROUP BY d
)
SELECT p.d AS date,
       CAST(CAST(t.cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS total_mrr_in_{target}
FROM days p
JOIN exchange_rates_from_usd f ON f.date = p.d + 1
LEFT JOIN totals t ON t.d = p.d
