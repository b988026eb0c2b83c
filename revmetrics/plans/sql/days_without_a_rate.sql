-- Days up to the report without an FX row, and FX rows without a usable rate
-- for usd or a ledger currency.
WITH days AS (
  SELECT CAST(g AS DATE) AS date
  FROM generate_series((SELECT min(date) FROM exchange_rates_from_usd)::TIMESTAMP, TIMESTAMP '{as_of}', INTERVAL 1 DAY) t(g)
),
currencies AS (SELECT currency FROM subscription_item_change_events UNION SELECT 'usd'),
rates AS (
  SELECT f.date, c.currency,
         TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."' || c.currency || '"') AS DOUBLE) AS rate
  FROM exchange_rates_from_usd f CROSS JOIN currencies c
)
SELECT date, CAST(NULL AS VARCHAR) AS currency, 'missing_day' AS issue
FROM days WHERE date NOT IN (SELECT date FROM exchange_rates_from_usd)
UNION ALL
SELECT date, currency, 'missing_rate' FROM rates
WHERE date <= DATE '{as_of}' AND COALESCE(NOT (rate > 0 AND isfinite(rate)), true)
