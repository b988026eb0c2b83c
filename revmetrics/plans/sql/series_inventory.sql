-- Every observed product, price and currency combination with its span and net change.
SELECT product_id, price_id, currency,
       MIN(CAST(local_event_timestamp AS DATE)) AS first_date,
       MAX(CAST(local_event_timestamp AS DATE)) AS last_date,
       COUNT(*) AS n_rows, CAST(SUM(mrr_change) AS BIGINT) AS net_mrr_change
FROM subscription_item_change_events
GROUP BY 1, 2, 3
