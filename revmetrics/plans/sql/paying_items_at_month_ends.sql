-- Distinct subscription items with a positive balance per closed month end and currency.
WITH ends AS (
  SELECT CAST(last_day(DATE '{first_month}' + to_months(CAST(i AS INTEGER))) AS DATE) AS d
  FROM range({n_months}) t(i)
),
items AS (
  SELECT e.d, l.subscription_item_id, l.currency, SUM(l.mrr_change) AS bal
  FROM ends e
  JOIN subscription_item_change_events l ON CAST(l.local_event_timestamp AS DATE) <= e.d
  GROUP BY 1, 2, 3
)
SELECT d AS month_end, currency, COUNT(*) AS active_items
FROM items WHERE bal > 0 GROUP BY 1, 2
