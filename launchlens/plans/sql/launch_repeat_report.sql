SELECT CAST(year(received_at AT TIME ZONE 'UTC') AS INTEGER) AS year, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n - 1) AS BIGINT) AS repeats, count(DISTINCT id) AS distinct_ids
FROM (SELECT *, count(*) AS n FROM launch_records GROUP BY ALL)
GROUP BY 1
