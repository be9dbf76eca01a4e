-- Per source, a clock advancing by a stand-in gap per line, in line order.
SELECT line_id, source, CAST(100 + line_id % 401 AS BIGINT) AS gap_ms,
  TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_milliseconds(
    CAST(sum(100 + line_id % 401) OVER (PARTITION BY source ORDER BY line_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)) AS clock
FROM log_lines
