WITH answers AS (
    SELECT url, fetched_at, response_id, CASE WHEN status = 200 THEN coalesce(body, ''::BLOB) END AS body
    FROM web_responses
    WHERE ends_with(url, 'geojson') AND status IN (200, 404, 410)
), earlier AS (
    SELECT url, body AS old_body
    FROM answers
    WHERE epoch(fetched_at) < epoch(TIMESTAMP '2024-01-01')
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1 AND body IS NOT NULL
), held AS (
    SELECT url, response_id, body
    FROM answers
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1 AND body IS NOT NULL
)
SELECT url,
       CASE WHEN old_body IS NULL THEN 'added' WHEN body IS NULL THEN 'removed'
            WHEN old_body <> body THEN 'changed' ELSE 'unchanged' END AS change,
       response_id, octet_length(body) AS n_bytes
FROM earlier FULL JOIN held USING (url)
