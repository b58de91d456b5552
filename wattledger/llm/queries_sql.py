"""DuckDB reference queries for the corpus query results that can be expressed in SQL."""

PAGE_RECORDS = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
    CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response, page_id) AS refers_to
FROM (SELECT *, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response FROM pages)"""
