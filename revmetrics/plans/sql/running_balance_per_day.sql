-- Running balance per currency on each day with a change: all changes up to that day.
WITH days AS (
  SELECT CAST(local_event_timestamp AS DATE) AS date, currency,
         CAST(SUM(mrr_change) AS BIGINT) AS mrr_change_on_day
  FROM subscription_item_change_events GROUP BY 1, 2
)
SELECT d.date, d.currency, d.mrr_change_on_day,
       (SELECT CAST(SUM(l.mrr_change) AS BIGINT) FROM subscription_item_change_events l
        WHERE l.currency = d.currency AND CAST(l.local_event_timestamp AS DATE) <= d.date) AS mrr
FROM days d
