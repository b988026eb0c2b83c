-- Each currency's balance at every closed month end with an FX row dated the
-- next day, and the rounded USD amount that it adds to the total.
WITH ends AS (
  SELECT CAST(last_day(DATE '{first_month}' + to_months(CAST(i AS INTEGER))) AS DATE) AS d
  FROM range({n_months}) t(i)
),
balances AS (
  SELECT e.d, l.currency, CAST(SUM(l.mrr_change) AS BIGINT) AS bal
  FROM ends e
  JOIN subscription_item_change_events l ON CAST(l.local_event_timestamp AS DATE) <= e.d
  GROUP BY ALL
),
rates AS (
  SELECT b.*, TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."' || b.currency || '"') AS DOUBLE) AS rc,
         TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."usd"') AS DOUBLE) AS rt
  FROM balances b JOIN exchange_rates_from_usd f ON f.date = b.d + 1
)
SELECT d AS month_end, currency, bal AS mrr_native,
       CAST(CAST(CASE WHEN rc > 0 AND isfinite(rc) AND rt > 0 AND isfinite(rt)
                 THEN round(CAST(bal AS DOUBLE) / rc * rt) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS mrr_in_usd
FROM rates
