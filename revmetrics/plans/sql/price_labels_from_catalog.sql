-- Prices whose product exists, with both labels as stored.
SELECT p.id AS price_id, p.product_id, pr.name AS product_name, p.nickname AS price_nickname
FROM prices p JOIN products pr ON pr.id = p.product_id
