WITH cells AS (
    SELECT 'community_events' AS table_name, 'paymentmethods' AS column_name, paymentmethods AS cell
    FROM community_events
    UNION ALL SELECT 'community_events', 'countrywiseprice', countrywiseprice FROM community_events
    UNION ALL SELECT 'folder', 'countrywiseprice', countrywiseprice FROM folder
), described AS (
    SELECT table_name, column_name,
        CASE
            WHEN cell IS NULL THEN 'MISSING'
            WHEN regexp_matches(cell, '^\[[^\r\n]*\]') THEN 'ARRAY'
            WHEN regexp_full_match(cell, '\{[^\r\n]*\}') THEN 'OBJECT'
            ELSE 'OTHER'
        END AS shape,
        [
            list_count(if(
                column_name = 'paymentmethods',
                [e ->> 'value', e ->> 'label', e ->> 'icon'],
                [e ->> 'country', e ->> 'currency', if(json_type(e, 'localiseBasePrice') = 'BOOLEAN', 'set', NULL)]
            ))
            FOR e IN read_entries(cell)
        ] AS filled_fields
    FROM cells
)
SELECT table_name, column_name, shape, count(*) AS row_count, count(filled_fields) AS readable_count,
    coalesce(sum(len(filled_fields)), 0)::BIGINT AS entry_count,
    count(*) FILTER (list_has_any(filled_fields, [1, 2])) AS misaligned_count
FROM described
GROUP BY table_name, column_name, shape
