SELECT user_id, recency_days, idle_days, monetary
FROM buyers
QUALIFY 100 * (rank() OVER (ORDER BY monetary) - 1) >= 60 * count(*) OVER ()
    AND 100 * (rank() OVER (ORDER BY recency_days DESC) - 1) < 40 * count(*) OVER ()
