"""Reference SQL (DuckDB dialect) for jobs of :mod:`matchlake.plans.responses`."""

FETCH_AUDIT_LOG = """
SELECT response_id, window_id, status_code,
  status_code = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY' AS accepted,
  CASE WHEN status_code <> 200 THEN 'http_status'
       WHEN NOT json_valid(body) THEN 'malformed'
       WHEN json_type(CASE WHEN json_valid(body) THEN body END) <> 'ARRAY' THEN 'not_array'
       ELSE 'ok' END AS reason,
  CASE WHEN status_code = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
       THEN CAST(json_array_length(CASE WHEN json_valid(body) THEN body END) AS INTEGER) END AS record_count,
  CAST(octet_length(encode(body)) AS BIGINT) AS body_bytes
FROM api_responses
"""
