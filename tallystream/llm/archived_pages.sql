WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), held AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS holder
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(holder IS NULL, 'response', 'revisit') AS record_type, holder AS refers_to
FROM held
