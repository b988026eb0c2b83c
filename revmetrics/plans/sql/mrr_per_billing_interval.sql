-- Month-end MRR per billing interval of the price: for every closed month end
-- with an FX row dated the next day, each interval's balance per currency is
-- the sum of all changes dated on or before it, converted and rounded to
-- whole cents, then added up. Rows whose price is NULL or not in the catalog
-- form the 'unknown' interval; a repeated price id keeps its smallest interval.
WITH ends AS (
  SELECT CAST(last_day(DATE '{first_month}' + to_months(CAST(i AS INTEGER))) AS DATE) AS d
  FROM range({n_months}) t(i)
),
intervals AS (
  SELECT DISTINCT ON (id) id AS price_id, recurring_interval, recurring_interval_count
  FROM prices
  ORDER BY id, recurring_interval NULLS FIRST, recurring_interval_count NULLS FIRST
),
ledger AS (
  SELECT l.local_event_timestamp, l.currency, l.mrr_change,
         coalesce(i.recurring_interval, 'unknown') AS ri, i.recurring_interval_count AS ric
  FROM subscription_item_change_events l LEFT JOIN intervals i ON i.price_id = l.price_id
),
balances AS (
  SELECT e.d, l.ri, l.ric, l.currency, CAST(SUM(l.mrr_change) AS DOUBLE) AS bal
  FROM ends e JOIN ledger l ON CAST(l.local_event_timestamp AS DATE) <= e.d
  GROUP BY e.d, l.ri, l.ric, l.currency
),
converted AS (
  SELECT b.d, b.ri, b.ric,
         CASE WHEN rc > 0 AND isfinite(rc) AND rt > 0 AND isfinite(rt)
              THEN round(b.bal / rc * rt) END AS cents
  FROM (
    SELECT b.*,
      TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."' || b.currency || '"') AS DOUBLE) AS rc,
      TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."{target}"') AS DOUBLE) AS rt
    FROM balances b JOIN exchange_rates_from_usd f ON f.date = b.d + 1
  ) b
)
SELECT d AS month_end, ri AS recurring_interval, ric AS recurring_interval_count,
       CAST(CAST(CASE WHEN count(*) = count(cents) THEN sum(cents) END AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(21,2)) AS total_mrr_in_{target}
FROM converted GROUP BY d, ri, ric
