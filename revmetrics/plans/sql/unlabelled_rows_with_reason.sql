-- Ledger rows the by-price reports cannot label, with the first failing check.
SELECT l.id, l.product_id, l.price_id, l.currency, l.local_event_timestamp, l.mrr_change,
       CASE WHEN l.product_id IS NULL OR l.price_id IS NULL THEN 'null_key'
            WHEN p.id IS NULL THEN 'unknown_price'
            WHEN p.product_id <> l.product_id THEN 'product_mismatch'
            WHEN pr.id IS NULL THEN 'unknown_product' END AS reason
FROM subscription_item_change_events l
LEFT JOIN prices p ON p.id = l.price_id
LEFT JOIN products pr ON pr.id = l.product_id
WHERE l.product_id IS NULL OR l.price_id IS NULL OR p.id IS NULL
   OR p.product_id <> l.product_id OR pr.id IS NULL
