-- What an archive of the pages must give back. Of equal payloads of 1,000 bytes or more, the greatest id is stored.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS stored_id
    FROM pages
), typed AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM stored_id AS revisits FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, stored_id, NULL) AS refers_to
FROM typed
