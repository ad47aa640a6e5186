"""DuckDB SQL equivalents of selected queries, over the `documents` and `pages` views."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
  SELECT *, CASE WHEN strlen(payload) >= 1000
                 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
  FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
  CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to,
  NULL::VARCHAR AS problem
FROM originals
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
  FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
  doc_id = min(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW equal AS (PARTITION BY content)
"""
