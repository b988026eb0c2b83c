-- Native balance per day of the trailing window and ledger currency; NULL
-- before the currency's first row.
WITH days AS (
  SELECT CAST(g AS DATE) AS d
  FROM generate_series(TIMESTAMP '{window_start}', TIMESTAMP '{window_end}', INTERVAL 1 DAY) t(g)
),
currencies AS (SELECT DISTINCT currency FROM subscription_item_change_events),
balances AS (
  SELECT p.d, l.currency, CAST(SUM(l.mrr_change) AS BIGINT) AS mrr
  FROM days p
  JOIN subscription_item_change_events l ON CAST(l.local_event_timestamp AS DATE) <= p.d
  GROUP BY p.d, l.currency
)
SELECT p.d AS date, c.currency, b.mrr
FROM days p CROSS JOIN currencies c
LEFT JOIN balances b ON b.d = p.d AND b.currency = c.currency
