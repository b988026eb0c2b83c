-- Each ledger row with the sum of its item's changes ordered at or before it.
SELECT a.id, a.subscription_item_id, a.currency, a.local_event_timestamp, a.event_type,
       a.mrr_change,
       (SELECT CAST(SUM(b.mrr_change) AS BIGINT) FROM subscription_item_change_events b
        WHERE b.subscription_item_id = a.subscription_item_id AND b.currency = a.currency
          AND (b.local_event_timestamp < a.local_event_timestamp
               OR (b.local_event_timestamp = a.local_event_timestamp AND b.id <= a.id))) AS item_mrr
FROM subscription_item_change_events a
