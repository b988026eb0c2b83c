-- The variant's daily total in USD cents: USD as is, other balances divided
-- by their rate in the FX row of the day before (0 without that row, NULL
-- when the key is missing); the non-NULL values summed unrounded.
WITH days AS (
  SELECT CAST(g AS DATE) AS d
  FROM generate_series(TIMESTAMP '{variant_start}', TIMESTAMP '{as_of}', INTERVAL 1 DAY) t(g)
),
currencies AS (SELECT DISTINCT currency FROM subscription_item_change_events),
balances AS (
  SELECT p.d, c.currency,
         (SELECT COALESCE(SUM(l.mrr_change), 0) FROM subscription_item_change_events l
          WHERE l.currency = c.currency AND CAST(l.local_event_timestamp AS DATE) <= p.d) AS mrr
  FROM days p CROSS JOIN currencies c
),
valued AS (
  SELECT b.d,
         CASE WHEN b.currency = 'usd' THEN CAST(b.mrr AS DOUBLE)
              WHEN f.date IS NULL THEN 0.0
              ELSE CAST(b.mrr AS DOUBLE) / NULLIF(TRY_CAST(json_extract_string(
                     f.buy_currency_exchange_rates, '$."' || b.currency || '"') AS DOUBLE), 0) END AS v
  FROM balances b LEFT JOIN exchange_rates_from_usd f ON f.date = b.d - 1
)
SELECT p.d AS date, (SELECT SUM(v) FROM valued x WHERE x.d = p.d) AS total_mrr_usd_minor
FROM days p
