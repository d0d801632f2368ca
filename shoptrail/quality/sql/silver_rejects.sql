SELECT * EXCLUDE (is_valid, ts, parsed_amount),
    concat_ws(',',
        CASE WHEN user_id IS NULL THEN 'missing_user' END,
        CASE WHEN event_type IS NULL THEN 'missing_type' END,
        CASE WHEN event_type IN ('product_view', 'add_to_cart', 'purchase') AND product_id IS NULL
            THEN 'missing_product' END,
        CASE WHEN event_type = 'purchase' AND amount IS NULL THEN 'missing_amount' END
    ) AS reasons
FROM judged
WHERE NOT is_valid
