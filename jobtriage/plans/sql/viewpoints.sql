-- The ways in which the logs are read: by the flag, by the highest revision, or as known on a date.
SELECT 'current' AS viewpoint, TIMESTAMP '2026-03-23' AS as_of, true AS needs_flag,
       TIMESTAMP 'infinity' AS loaded_before
UNION ALL
SELECT 'highest', TIMESTAMP '2026-03-23', false, TIMESTAMP 'infinity'
UNION ALL
SELECT day, day::TIMESTAMP, false, day::TIMESTAMP
FROM unnest(['2026-02-21', '2026-03-02', '2026-03-09', '2026-03-16', '2026-03-22', '2026-03-23'])
  AS days(day)
