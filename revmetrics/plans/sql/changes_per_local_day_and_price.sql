-- Net change per merchant-local day, currency, product and price; NULL ids group together.
SELECT CAST(local_event_timestamp AS DATE) AS date, currency, product_id, price_id,
       CAST(SUM(mrr_change) AS BIGINT) AS mrr_change_on_day
FROM subscription_item_change_events
GROUP BY 1, 2, 3, 4
