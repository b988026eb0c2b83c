-- Net change per calendar day of the Asia/Tokyo clock (UTC+09:00, no daylight
-- saving) from the UTC event time, and currency.
SELECT CAST(CAST(event_timestamp AS TIMESTAMP) + INTERVAL 9 HOUR AS DATE) AS date, currency,
       CAST(SUM(mrr_change) AS BIGINT) AS mrr_change_on_day
FROM subscription_item_change_events
GROUP BY 1, 2
