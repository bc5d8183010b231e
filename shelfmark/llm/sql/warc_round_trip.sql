WITH payloads AS (
  SELECT page_id, coalesce(html, '') AS payload,
         max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
  FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       -- Every five hex digits of the SHA-1 are four letters of base 32.
       array_to_string([
         'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + (CAST('0x' || substr(sha1(payload), 1 + 5 * (i // 4), 5) AS INTEGER) >> (15 - 5 * (i % 4))) % 32]
         FOR i IN range(32)], '') AS payload_digest,
       if(page_id IS NOT DISTINCT FROM original, 'response', 'revisit') AS record_type,
       if(page_id IS NOT DISTINCT FROM original, NULL, original) AS refers_to
FROM payloads
