-- The relations that the other statements build on. Times are UTC and carry no zone.
WITH csv_lines AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1) AS fields
    FROM landing_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),
csv_rows AS (
    SELECT f[1] AS user_id, f[2] AS session_id, f[3] AS event_time, f[4] AS event_type,
        f[5] AS product_id, f[6] AS amount, f[7] AS outcome,
        TIMESTAMP '2025-04-03 02:00:00' AS ingestion_timestamp, source_file,
        DATE '2025-04-03' AS ingestion_date
    FROM (
        SELECT source_file, list_transform(fields, lambda x: nullif(trim(x, '"'), '')) AS f
        FROM csv_lines
    )
),
app_rows AS (
    SELECT message_id, p ->> 'UserID' AS user_id, p ->> 'SessionID' AS session_id,
        p ->> 'Timestamp' AS event_time, p ->> 'EventType' AS event_type,
        p ->> 'ProductID' AS product_id, p ->> 'Amount' AS amount, p ->> 'Outcome' AS outcome,
        received AS ingestion_timestamp, received::DATE AS ingestion_date
    FROM (
        SELECT DISTINCT message_id, make_timestamp(epoch_us(received_at)) AS received,
            CASE WHEN json_valid(payload) THEN payload END AS p
        FROM tracker_messages
    )
    WHERE json_type(p) = 'OBJECT'
),
bronze AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ingestion_timestamp)) AS ingestion_timestamp)
    FROM bronze_events
),
raw_fields AS (
    SELECT unnest([
        'user_id', 'session_id', 'event_time', 'event_type', 'product_id', 'amount', 'outcome'
    ]) AS field_name
),
cells AS (
    SELECT *
    FROM (SELECT *, event_type AS row_type FROM bronze)
    UNPIVOT INCLUDE NULLS (v FOR field_name IN (
        user_id, session_id, event_time, event_type, product_id, amount, outcome
    ))
),
all_sources AS (
    SELECT *,
        user_id IS NOT NULL AND event_type IS NOT NULL
            AND (product_id IS NOT NULL
                OR event_type NOT IN ('product_view', 'add_to_cart', 'purchase'))
            AND (amount IS NOT NULL OR event_type <> 'purchase') AS is_valid,
        CASE
            WHEN NOT regexp_full_match(event_time, ' *\d{4}-\d\d-\d\d'
                || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)? *')
                THEN NULL
            WHEN regexp_matches(event_time, '(Z|[+-]\d\d:\d\d) *$')
                THEN make_timestamp(epoch_us(try_cast(trim(event_time, ' ') AS TIMESTAMPTZ)))
            ELSE try_cast(trim(event_time, ' ') AS TIMESTAMP)
        END AS ts,
        CASE WHEN regexp_full_match(amount, ' *[+-]?\d+(\.\d+)? *')
            THEN try_cast(trim(amount, ' ') AS DECIMAL(18, 2))
        END AS parsed_amount
    FROM (
        SELECT *, 'bronze' AS origin FROM bronze
        UNION ALL BY NAME SELECT *, 'csv' AS origin FROM csv_rows
        UNION ALL BY NAME SELECT * EXCLUDE (message_id), 'app' AS origin FROM app_rows
    )
),
judged AS (
    SELECT * EXCLUDE (origin) FROM all_sources WHERE origin = 'bronze'
),
silver AS (
    SELECT * EXCLUDE (is_valid, ts, parsed_amount) FROM judged WHERE is_valid
),
typed AS (
    SELECT user_id, session_id, product_id, event_type, parsed_amount AS amount, outcome, ts,
        ts::DATE AS event_date, ingestion_timestamp, source_file, ingestion_date,
        event_type = 'product_view' AS is_view,
        event_type = 'add_to_cart' AS is_cart,
        event_type = 'purchase' AS is_purchase,
        event_type = 'purchase' AND parsed_amount > 0 AS is_order
    FROM judged
    WHERE is_valid
),
timed AS (
    SELECT * FROM typed WHERE ts IS NOT NULL
),
session_steps AS (
    SELECT *, row_number() OVER (PARTITION BY session_id, user_id ORDER BY ts, event_type) AS step
    FROM timed
    WHERE session_id IS NOT NULL
),
facts AS (
    SELECT
        row_number() OVER (
            ORDER BY ts NULLS FIRST, user_id, session_id NULLS FIRST, product_id NULLS FIRST,
                event_type, amount NULLS FIRST, outcome NULLS FIRST
        ) AS event_id,
        user_id, session_id, product_id, event_type, amount, outcome, ts AS "timestamp"
    FROM typed
),
buyers AS (
    SELECT user_id,
        ((SELECT max(event_date) FROM timed) - max(event_date) FILTER (is_order))::INT
            AS recency_days,
        ((SELECT max(event_date) FROM timed) - max(event_date))::INT AS idle_days,
        count(*) FILTER (is_order) AS frequency,
        (sum(amount) FILTER (is_order))::DECIMAL(28, 2) AS monetary
    FROM timed
    GROUP BY user_id
    HAVING count(*) FILTER (is_order) > 0
)
