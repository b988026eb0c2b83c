-- Month-end totals by every combination of rate day, event clock, repeated
-- deliveries and rounding, each compared with the usual definition's.
WITH ends AS (
  SELECT CAST(last_day(DATE '{first_month}' + to_months(CAST(i AS INTEGER))) AS DATE) AS d
  FROM range({n_months}) t(i)
),
deliveries AS (
  SELECT 'counted' AS repeats, currency, mrr_change, local_event_timestamp, event_timestamp FROM subscription_item_change_events
  UNION ALL
  SELECT 'once', currency, mrr_change, local_event_timestamp, event_timestamp
  FROM (SELECT DISTINCT ON (id) * FROM subscription_item_change_events)
),
events AS (
  SELECT repeats, 'local' AS event_day, CAST(local_event_timestamp AS DATE) AS d, currency, mrr_change FROM deliveries
  UNION ALL
  SELECT repeats, 'utc', CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE), currency, mrr_change FROM deliveries
),
balances AS (
  SELECT e.d, v.event_day, v.repeats, v.currency, CAST(SUM(v.mrr_change) AS DOUBLE) AS bal
  FROM ends e JOIN events v ON v.d <= e.d
  GROUP BY ALL
),
converted AS (
  SELECT b.d, o.fx_offset, b.event_day, b.repeats,
         CASE WHEN b.rc > 0 AND isfinite(b.rc) AND b.rt > 0 AND isfinite(b.rt) THEN b.bal / b.rc * b.rt END AS cents
  FROM (SELECT unnest([-1, 0, 1]) AS fx_offset) o
  CROSS JOIN LATERAL (
    SELECT x.*,
      TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."' || x.currency || '"') AS DOUBLE) AS rc,
      TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."{target}"') AS DOUBLE) AS rt
    FROM balances x LEFT JOIN exchange_rates_from_usd f ON f.date = x.d + o.fx_offset
  ) b
),
totals AS (
  SELECT d, fx_offset, event_day, repeats, 'each' AS rounding,
         CASE WHEN count(*) = count(cents) THEN sum(round(cents)) END AS cents
  FROM converted GROUP BY ALL
  UNION ALL
  SELECT d, fx_offset, event_day, repeats, 'total', CASE WHEN count(*) = count(cents) THEN round(sum(cents)) END
  FROM converted GROUP BY ALL
),
expected AS (
  SELECT d, cents AS wanted FROM totals
  WHERE fx_offset = 1 AND event_day = 'local' AND repeats = 'counted' AND rounding = 'each'
),
candidates AS (
  SELECT * FROM ends, (SELECT unnest([-1, 0, 1]) AS fx_offset), (SELECT unnest(['local', 'utc']) AS event_day),
         (SELECT unnest(['counted', 'once']) AS repeats), (SELECT unnest(['each', 'total']) AS rounding)
)
SELECT CAST(fx_offset AS INTEGER) AS fx_offset, event_day, repeats, rounding,
       count(*) FILTER (cents IS NOT DISTINCT FROM wanted) AS n_equal,
       CAST(CAST(max(abs(cents - wanted)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS largest_gap,
       count(*) FILTER (cents IS NOT DISTINCT FROM wanted) = {n_months} AS matches
FROM candidates LEFT JOIN totals USING (d, fx_offset, event_day, repeats, rounding) LEFT JOIN expected USING (d)
GROUP BY ALL
