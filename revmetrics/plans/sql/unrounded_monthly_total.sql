-- Month-end total MRR in USD from converted amounts that are not rounded;
-- NULL without an FX row or if a balance can't be converted.
WITH ends AS (
  SELECT CAST(last_day(DATE '{first_month}' + to_months(CAST(i AS INTEGER))) AS DATE) AS d
  FROM range({n_months}) t(i)
),
balances AS (
  SELECT e.d, l.currency, CAST(SUM(l.mrr_change) AS DOUBLE) AS bal
  FROM ends e
  JOIN subscription_item_change_events l ON CAST(l.local_event_timestamp AS DATE) <= e.d
  GROUP BY ALL
),
rates AS (
  SELECT b.*, TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."' || b.currency || '"') AS DOUBLE) AS rc,
         TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."usd"') AS DOUBLE) AS rt
  FROM balances b JOIN exchange_rates_from_usd f ON f.date = b.d + 1
),
converted AS (
  SELECT d, CASE WHEN rc > 0 AND isfinite(rc) AND rt > 0 AND isfinite(rt) THEN bal / rc * rt END AS cents FROM rates
)
SELECT e.d AS month_end, CASE WHEN count(*) = count(c.cents) THEN sum(c.cents) / 100 END AS total_mrr_in_usd
FROM ends e LEFT JOIN converted c ON c.d = e.d
GROUP BY e.d
