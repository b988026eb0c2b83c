-- Net change and row count per merchant-local day and currency.
SELECT CAST(local_event_timestamp AS DATE) AS date, currency,
       CAST(SUM(mrr_change) AS BIGINT) AS mrr_change_on_day, COUNT(*) AS n_rows
FROM subscription_item_change_events
GROUP BY 1, 2
