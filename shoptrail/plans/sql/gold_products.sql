SELECT DISTINCT product_id FROM typed WHERE product_id IS NOT NULL
