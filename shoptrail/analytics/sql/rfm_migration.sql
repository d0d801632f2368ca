WITH earlier_events AS (
    SELECT * FROM timed WHERE ingestion_date < DATE '2025-03-01'
),
earlier AS (
    SELECT user_id,
        (SELECT max(event_date) FROM earlier_events) - max(event_date) AS recency_days,
        count(*) AS frequency, sum(amount) AS monetary
    FROM earlier_events
    WHERE is_order
    GROUP BY user_id
),
cuts AS (
    SELECT r[place] AS r_cut, f[place] AS f_cut, m[place] AS m_cut
    FROM (
        SELECT list(recency_days ORDER BY recency_days DESC) AS r,
            list(frequency ORDER BY frequency) AS f, list(monetary ORDER BY monetary) AS m,
            (unnest([1, 2, 3, 4]) * count(*) + 4) // 5 AS place
        FROM earlier
    )
    WHERE place > 0
),
segments AS (
    SELECT user_id, is_current,
        concat(1 + count(*) FILTER (recency_days < r_cut), 1 + count(*) FILTER (frequency > f_cut),
            1 + count(*) FILTER (monetary > m_cut)) AS segment
    FROM (
        SELECT *, false AS is_current FROM earlier
        UNION ALL BY NAME SELECT *, true AS is_current FROM buyers
    ), cuts
    GROUP BY user_id, is_current
)
SELECT user_id, recency_days, frequency, monetary,
    max(segment) FILTER (NOT is_current) AS segment_before,
    max(segment) FILTER (is_current) AS segment_now
FROM buyers LEFT JOIN segments USING (user_id)
GROUP BY ALL
