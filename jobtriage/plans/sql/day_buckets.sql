-- The staleness buckets with their first and last day.
SELECT * FROM (VALUES
  (1, '0-3d', 1, 3), (2, '4-7d', 4, 7), (3, '8-14d', 8, 14), (4, '15-30d', 15, 30),
  (5, '31-60d', 31, 60), (6, '61-90d', 61, 90), (7, '91-180d', 91, 180), (8, '181-365d', 181, 365),
  (9, '365d+', 366, 2147483647)
) AS buckets(bucket_number, bucket, first_day, last_day)
