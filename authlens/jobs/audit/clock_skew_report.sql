WITH attempts AS (
    SELECT DISTINCT attempt_id, ingest_time::DATE AS day,
           date_trunc('second', event_time + INTERVAL 500 MILLISECOND) AS rounded,
           date_diff('second', rounded, ingest_time) AS behind
    FROM login_feed
    WHERE event_time IS NOT NULL
)
SELECT day, count(*) AS attempts, count(*) FILTER (behind > 600) AS stale,
       count(*) FILTER (behind < -1) AS ahead, count(*) FILTER (rounded::DATE <> day) AS other_day,
       min(behind) AS min_lag, list(behind ORDER BY behind)[(99 * count(*) + 99) // 100] AS p99_lag,
       max(behind) AS max_lag
FROM attempts
GROUP BY day
