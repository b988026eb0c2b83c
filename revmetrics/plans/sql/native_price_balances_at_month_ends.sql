-- Native balance per closed month end, product, price and currency, from the
-- first row of the three on.
WITH ends AS (
  SELECT CAST(last_day(DATE '{first_month}' + to_months(CAST(i AS INTEGER))) AS DATE) AS d
  FROM range({n_months}) t(i)
)
SELECT e.d AS month_end, l.product_id, l.price_id, l.currency, CAST(SUM(l.mrr_change) AS BIGINT) AS mrr
FROM ends e
JOIN subscription_item_change_events l ON CAST(l.local_event_timestamp AS DATE) <= e.d
WHERE l.product_id IS NOT NULL AND l.price_id IS NOT NULL
GROUP BY ALL
