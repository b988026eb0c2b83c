-- Row counts of each ledger data check.
WITH l AS (
  SELECT l.*, p.product_id AS catalog_product_id, pr.id AS known_product
  FROM subscription_item_change_events l
  LEFT JOIN prices p ON p.id = l.price_id
  LEFT JOIN products pr ON pr.id = l.product_id
),
c AS (
  SELECT COUNT(*) AS rows,
         COUNT(*) - COUNT(DISTINCT id) AS repeated_rows,
         COUNT(*) FILTER (WHERE price_id IS NULL) AS null_price_id,
         COUNT(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
         COUNT(*) FILTER (WHERE price_id IS NOT NULL AND catalog_product_id IS NULL) AS unknown_price,
         COUNT(*) FILTER (WHERE catalog_product_id IS NOT NULL AND product_id IS NOT NULL
                          AND catalog_product_id <> product_id) AS product_mismatch,
         COUNT(*) FILTER (WHERE product_id IS NOT NULL AND known_product IS NULL) AS unknown_product,
         COUNT(*) FILTER (WHERE mrr_change = 0) AS zero_change,
         COUNT(*) FILTER (WHERE loaded_at > event_timestamp + INTERVAL 24 HOUR) AS late,
         COUNT(*) FILTER (WHERE local_event_timestamp >= TIMESTAMP '{as_of}') AS after_as_of
  FROM l
)
SELECT "check", CAST(n AS BIGINT) AS n FROM c
UNPIVOT (n FOR "check" IN (rows, repeated_rows, null_price_id, null_product_id, unknown_price,
                           product_mismatch, unknown_product, zero_change, late, after_as_of))
