-- Native balance per closed month end and ledger currency (all currency
-- values of the whole ledger); NULL before the currency's first row.
WITH ends AS (
  SELECT CAST(last_day(DATE '{first_month}' + to_months(CAST(i AS INTEGER))) AS DATE) AS d
  FROM range({n_months}) t(i)
),
currencies AS (SELECT DISTINCT currency FROM subscription_item_change_events)
SELECT e.d AS month_end, c.currency,
       (SELECT CAST(SUM(l.mrr_change) AS BIGINT) FROM subscription_item_change_events l
        WHERE l.currency = c.currency AND CAST(l.local_event_timestamp AS DATE) <= e.d) AS mrr
FROM ends e CROSS JOIN currencies c
