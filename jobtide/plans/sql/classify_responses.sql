SELECT DISTINCT
    page_seq,
    feed_name,
    status_code,
    CASE
        WHEN status_code // 100 = 2 THEN 'success'
        WHEN status_code = 304 THEN 'not_modified'
        WHEN status_code IN (401, 403) THEN 'authentication_error'
        ELSE 'request_error'
    END AS response_class
FROM feed_pages
