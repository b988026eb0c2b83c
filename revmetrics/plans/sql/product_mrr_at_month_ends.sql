-- MRR per catalog product at each closed month end with an FX row dated the
-- next day, rows without a price included; NULL before the product's first row.
WITH ends AS (
  SELECT CAST(last_day(DATE '{first_month}' + to_months(CAST(i AS INTEGER))) AS DATE) AS d
  FROM range({n_months}) t(i)
),
labelled AS (
  SELECT pr.id AS product_id, pr.name AS product_name FROM products pr
  WHERE pr.id IN (SELECT product_id FROM subscription_item_change_events)
),
balances AS (
  SELECT e.d, l.product_id, l.currency, CAST(SUM(l.mrr_change) AS DOUBLE) AS bal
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
  SELECT d, product_id, CASE WHEN rc > 0 AND isfinite(rc) AND rt > 0 AND isfinite(rt) THEN round(bal / rc * rt) END AS cents FROM rates
),
totals AS (
  SELECT d, product_id, CASE WHEN count(*) = count(cents) THEN sum(cents) END AS cents FROM converted GROUP BY ALL
)
SELECT s.product_name, e.d AS month_end, s.product_id,
       CAST(CAST(t.cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS total_mrr_in_usd
FROM ends e
JOIN exchange_rates_from_usd f ON f.date = e.d + 1
CROSS JOIN labelled s
LEFT JOIN totals t ON t.d = e.d AND t.product_id = s.product_id
