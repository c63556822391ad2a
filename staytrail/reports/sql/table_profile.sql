-- uses: enrich_events, build_users
WITH figures AS (
    SELECT 'web_events' AS table_name, * FROM (UNPIVOT (
        SELECT {'kind': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} FROM web_events
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'enrich_events', * FROM (UNPIVOT (
        SELECT {'kind': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} FROM enrich_events
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'build_users', * FROM (UNPIVOT (
        SELECT {'kind': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} FROM build_users
    ) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, replace(lower(value.kind), 'varchar', 'string') AS data_type,
    value.total AS row_count, value.filled AS non_null_count
FROM figures
