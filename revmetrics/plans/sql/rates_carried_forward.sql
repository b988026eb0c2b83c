-- For every day and ledger currency (and usd), the latest usable rate on or
-- before that day, with the day it is from.
WITH days AS (
  SELECT CAST(g AS DATE) AS date
  FROM generate_series((SELECT min(date) FROM exchange_rates_from_usd)::TIMESTAMP, TIMESTAMP '{as_of}', INTERVAL 1 DAY) t(g)
),
currencies AS (
  SELECT currency FROM subscription_item_change_events UNION SELECT 'usd'
),
usable AS (
  SELECT f.date AS rate_date, c.currency,
         TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."' || c.currency || '"') AS DOUBLE) AS rate
  FROM exchange_rates_from_usd f CROSS JOIN currencies c
)
SELECT d.date, c.currency, u.rate AS rate_per_usd, u.rate_date,
       CAST(d.date - u.rate_date AS INTEGER) AS days_carried
FROM days d CROSS JOIN currencies c
ASOF LEFT JOIN (SELECT * FROM usable WHERE rate > 0 AND isfinite(rate)) u
  ON u.currency = c.currency AND u.rate_date <= d.date
