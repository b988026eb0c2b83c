-- Opening to closing MRR per month: every customer valued at the month end
-- before (a0), the same balances at this month end's rates (a), and now (b).
WITH ends AS (
  SELECT CAST(last_day(DATE '{first_month}' + to_months(CAST(i AS INTEGER))) AS DATE) AS d
  FROM range({n_months}) t(i)
),
steps AS (
  SELECT d AS e, lag(d) OVER (ORDER BY d) AS p FROM ends
),
points AS (
  SELECT e, p AS upto, p AS rated, 'a0' AS point FROM steps WHERE p IS NOT NULL
  UNION ALL SELECT e, p, e, 'a' FROM steps WHERE p IS NOT NULL
  UNION ALL SELECT e, e, e, 'b' FROM steps WHERE p IS NOT NULL
  UNION ALL SELECT e, e, p, 'check' FROM steps WHERE p IS NOT NULL
),
balances AS (
  SELECT s.e, s.point, s.rated, l.customer_id, l.currency, CAST(sum(l.mrr_change) AS DOUBLE) AS bal
  FROM points s JOIN subscription_item_change_events l ON CAST(l.local_event_timestamp AS DATE) <= s.upto
  GROUP BY ALL
),
converted AS (
  SELECT e, point, customer_id,
         CASE WHEN rc > 0 AND isfinite(rc) AND rt > 0 AND isfinite(rt) THEN round(bal / rc * rt) END AS cents
  FROM (
    SELECT b.*,
      TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."' || b.currency || '"') AS DOUBLE) AS rc,
      TRY_CAST(json_extract_string(f.buy_currency_exchange_rates, '$."{target}"') AS DOUBLE) AS rt
    FROM balances b LEFT JOIN exchange_rates_from_usd f ON f.date = b.rated + 1
  )
),
customers AS (
  SELECT e, customer_id, coalesce(sum(cents) FILTER (point = 'a0'), 0) AS a0, coalesce(sum(cents) FILTER (point = 'a'), 0) AS a,
         coalesce(sum(cents) FILTER (point = 'b'), 0) AS b, count(*) FILTER (point = 'a') = 0 AS is_new,
         count(*) - count(cents) AS missing
  FROM converted GROUP BY ALL
),
known AS (
  SELECT s.e FROM steps s
  JOIN exchange_rates_from_usd x ON x.date = s.e + 1
  JOIN exchange_rates_from_usd y ON y.date = s.p + 1
  WHERE TRY_CAST(json_extract_string(x.buy_currency_exchange_rates, '$."{target}"') AS DOUBLE) > 0
    AND TRY_CAST(json_extract_string(y.buy_currency_exchange_rates, '$."{target}"') AS DOUBLE) > 0
),
months AS (
  SELECT k.e, coalesce(sum(a0), 0) AS opening, coalesce(sum(a - a0), 0) AS fx,
         coalesce(sum(b - a) FILTER (is_new), 0) AS new_,
         coalesce(sum(b - a) FILTER (NOT is_new AND a <= 0 AND b > 0), 0) AS returned,
         coalesce(sum(b - a) FILTER (NOT is_new AND a > 0 AND b > a), 0)
           + coalesce(sum(b - a) FILTER (NOT is_new AND a <= 0 AND b <= 0 AND b > a), 0) AS expansion,
         coalesce(sum(b - a) FILTER (NOT is_new AND b > 0 AND b < a), 0)
           + coalesce(sum(b - a) FILTER (NOT is_new AND a <= 0 AND b < a), 0) AS contraction,
         coalesce(sum(b - a) FILTER (NOT is_new AND a > 0 AND b <= 0), 0) AS lost,
         coalesce(sum(b), 0) AS closing
  FROM known k LEFT JOIN customers c ON c.e = k.e
  GROUP BY k.e HAVING coalesce(sum(missing), 0) = 0
)
SELECT s.e AS month_end,
       CAST(CAST(opening AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS opening_mrr,
       CAST(CAST(fx AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS fx_effect,
       CAST(CAST(new_ AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS new_mrr,
       CAST(CAST(returned AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS returned_mrr,
       CAST(CAST(expansion AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS expansion_mrr,
       CAST(CAST(contraction AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS contraction_mrr,
       CAST(CAST(lost AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS lost_mrr,
       CAST(CAST(closing AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS closing_mrr
FROM steps s LEFT JOIN months m ON m.e = s.e WHERE s.p IS NOT NULL
