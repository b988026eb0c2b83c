-- One row per FX row and key whose value is a number or a numeric string.
WITH kv AS (
  SELECT f.date, k AS currency,
         json_extract(f.buy_currency_exchange_rates, '$."' || k || '"') AS v
  FROM exchange_rates_from_usd f, unnest(json_keys(f.buy_currency_exchange_rates)) t(k)
)
SELECT date, currency, TRY_CAST(json_extract_string(v, '$') AS DOUBLE) AS rate_per_usd
FROM kv
WHERE json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
  AND TRY_CAST(json_extract_string(v, '$') AS DOUBLE) IS NOT NULL
  AND NOT isnan(TRY_CAST(json_extract_string(v, '$') AS DOUBLE))
