SELECT product_id, 'kept' AS merge_action FROM prior_products
UNION ALL
SELECT DISTINCT product_id, 'inserted'
FROM typed ANTI JOIN prior_products USING (product_id)
WHERE product_id IS NOT NULL
