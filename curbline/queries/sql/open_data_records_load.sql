WITH bodies AS (
    SELECT response_id, CASE WHEN json_valid(json_text) THEN json_text::JSON END AS body,
        status_code = 200 AND json_type(body, '$.result.records') IS NOT DISTINCT FROM 'ARRAY' AS ok
    FROM portal_responses
), records AS (
    SELECT response_id, unnest(json_extract(body, '$.result.records[*]')) AS record,
        generate_subscripts(json_extract(body, '$.result.records[*]'), 1) AS place
    FROM bodies
    WHERE ok
), typed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(value::VARCHAR, '-?[0-9]+|"[0-9]+"') THEN value ->> '$' END
        FOR value IN json_extract(record, ['$._id', '$.ID_TRC', '$.DUREE_MAX'])
    ] AS numbers
    FROM records
)
SELECT response_id, place::INTEGER AS record_no, try_cast(numbers[1] AS BIGINT) AS record_id,
    try_cast(numbers[2] AS BIGINT) AS segment, try_cast(numbers[3] AS INTEGER) AS limit_minutes,
    CASE WHEN json_type(record, '$.PANNEAU') = 'VARCHAR' THEN record ->> '$.PANNEAU' END
        AS sign_text,
    NULL::VARCHAR AS error_message
FROM typed
UNION ALL
SELECT response_id, 0, NULL, NULL, NULL, NULL,
    CASE WHEN json_type(body, '$.error.message') = 'VARCHAR' THEN body ->> '$.error.message' END
FROM bodies
WHERE NOT ok
