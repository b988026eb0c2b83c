-- Balance per ledger currency from rows strictly before the variant window start.
SELECT currency,
       CAST(COALESCE(SUM(mrr_change) FILTER (WHERE local_event_timestamp < TIMESTAMP '{variant_start}'), 0) AS BIGINT) AS opening_mrr
FROM subscription_item_change_events
GROUP BY currency
