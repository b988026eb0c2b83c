-- Event ids delivered more than once, and whether all their copies are equal.
SELECT id, COUNT(*) AS copies,
       COUNT(DISTINCT (event_timestamp, local_event_timestamp, loaded_at, customer_id,
                       subscription_item_id, product_id, price_id, currency, event_type,
                       quantity_change, mrr_change)) = 1 AS identical
FROM subscription_item_change_events
GROUP BY id HAVING COUNT(*) >= 2
