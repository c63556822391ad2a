-- uses: build_carts, build_users, build_refunds
WITH labelled_users AS (
    SELECT * EXCLUDE (city, purchase, add_to_cart), (purchase OR add_to_cart)::INTEGER AS conversion FROM build_users
), refund_events AS (
    SELECT user_pseudo_id, event_name, event_date, items, 0::DOUBLE AS seconds_since_first_touch
    FROM web_events
    WHERE event_name = 'refund' AND user_pseudo_id IS NOT NULL
), figures AS (
    SELECT 'carts' AS table_name, * FROM (UNPIVOT (
        SELECT {'kind': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} FROM build_carts
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'labelled_users', * FROM (UNPIVOT (
        SELECT {'kind': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} FROM labelled_users
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'refunds', * FROM (UNPIVOT (
        SELECT {'kind': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} FROM refund_events
    ) ON COLUMNS(*))
)
SELECT table_name, name AS column_name,
    replace(replace(lower(value.kind), 'varchar', 'string'), 'integer', 'int') AS data_type,
    value.total AS row_count, value.filled AS non_null_count
FROM figures
UNION ALL
SELECT 'refunds', param_key, 'array<string>', (SELECT count(*) FROM refund_events), count(param_text)
FROM build_refunds
WHERE param_key IS NOT NULL
GROUP BY param_key
