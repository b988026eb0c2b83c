-- Items still paying or owing before the report date, with the customer of
-- their latest row (ties by greatest id) and their latest change time.
SELECT subscription_item_id, currency,
       arg_max(customer_id, (local_event_timestamp, id)) AS customer_id,
       CAST(SUM(mrr_change) AS BIGINT) AS mrr,
       MAX(local_event_timestamp) AS last_change
FROM subscription_item_change_events
WHERE local_event_timestamp < TIMESTAMP '{as_of}'
GROUP BY 1, 2
HAVING SUM(mrr_change) <> 0
