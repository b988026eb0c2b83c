-- Labelled MRR per product and price at each period end with an FX row dated
-- the next day. Series are the ledger's non-null (product_id, price_id)
-- pairs that the catalog matches; a series without rows yet shows NULL.
WITH ends AS (
  {periods}
),
labelled AS (
  SELECT s.product_id, s.price_id, pr.name AS product_name, p.nickname AS price_nickname
  FROM (SELECT DISTINCT product_id, price_id FROM subscription_item_change_events
        WHERE product_id IS NOT NULL AND price_id IS NOT NULL) s
  JOIN prices p ON p.id = s.price_id AND p.product_id = s.product_id
  JOIN products pr ON pr.id = s.product_id
),
balances AS (
  SELECT e.d, l.product_id, l.price_id, l.currency, CAST(SUM(l.mrr_change) AS DOUBLE) AS bal
  FROM ends e
  JOIN subscription_item_change_events l ON CAST(l.local_event_timestamp AS DATE) <= e.d
  WHERE l.product_id IS NOT NULL AND l.price_id IS NOT NULL
  GROUP BY e.d, l.product_id, l.price_id, l.currency
),
converted AS (
  SELECT b.d, b.product_id, b.price_id,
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
  SELECT d, product_id, price_id, CASE WHEN count(*) = count(cents) THEN sum(cents) END AS cents
  FROM converted GROUP BY d, product_id, price_id
)
SELECT s.product_name, s.price_nickname, e.d AS {label}, s.product_id, s.price_id,
       CAST(CAST(t.cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS total_mrr_in_{target}
FROM ends e
JOIN exchange_rates_from_usd f ON f.date = e.d + 1
CROSS JOIN labelled s
LEFT JOIN totals t ON t.d = e.d AND t.product_id = s.product_id AND t.price_id = s.price_id
