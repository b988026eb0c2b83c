-- For each day of the variant's window and each ledger currency, the rate in
-- the FX row of the day before.
WITH days AS (
  SELECT CAST(g AS DATE) AS d
  FROM generate_series(TIMESTAMP '{variant_start}', TIMESTAMP '{as_of}', INTERVAL 1 DAY) t(g)
),
currencies AS (SELECT DISTINCT currency FROM subscription_item_change_events)
SELECT p.d AS date, c.currency, f.date IS NOT NULL AS fx_row_present,
       TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."' || c.currency || '"') AS DOUBLE) AS rate_per_usd
FROM days p CROSS JOIN currencies c LEFT JOIN exchange_rates_from_usd f ON f.date = p.d - 1
