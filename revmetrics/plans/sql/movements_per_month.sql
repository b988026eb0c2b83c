-- New, expansion, contraction, churned and other MRR per month of the window and currency.
SELECT CAST(date_trunc('month', local_event_timestamp) AS DATE) AS month_start, currency,
       CAST(COALESCE(SUM(mrr_change) FILTER (WHERE event_type = 'started'), 0) AS BIGINT) AS new_mrr,
       CAST(COALESCE(SUM(mrr_change) FILTER (WHERE event_type = 'changed' AND mrr_change > 0), 0) AS BIGINT) AS expansion_mrr,
       CAST(COALESCE(SUM(mrr_change) FILTER (WHERE event_type = 'changed' AND mrr_change < 0), 0) AS BIGINT) AS contraction_mrr,
       CAST(COALESCE(SUM(mrr_change) FILTER (WHERE event_type = 'ended'), 0) AS BIGINT) AS churned_mrr,
       CAST(COALESCE(SUM(mrr_change) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('started', 'changed', 'ended')), 0) AS BIGINT) AS other_mrr,
       CAST(SUM(mrr_change) AS BIGINT) AS net_mrr
FROM subscription_item_change_events
WHERE local_event_timestamp >= TIMESTAMP '{window_start}'
  AND local_event_timestamp < TIMESTAMP '{as_of}'
GROUP BY 1, 2
