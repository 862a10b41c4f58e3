WITH RECURSIVE integers AS (
  SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
  FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS (
  SELECT vec_id, place, (place - 1) // (len(vector) // 16) AS part, vector[place] AS x
  FROM integers, generate_series(1, len(vector)) AS places(place)
), seeds AS (
  SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM integers QUALIFY entry < 64
), books(step, part, entry, place, centre) AS (
  SELECT 0, part, entry, place, x FROM components JOIN seeds USING (vec_id)
  UNION ALL (
    WITH distances AS (
      SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
      FROM components JOIN books USING (part, place) WHERE step < 2 GROUP BY ALL
    ), nearest AS (
      SELECT vec_id, part, arg_min(entry, distance * 64 + entry) AS entry FROM distances GROUP BY vec_id, part
    ), means AS (
      SELECT entry, place, floor(sum(x) / count(*))::BIGINT AS mean
      FROM components JOIN nearest USING (vec_id, part) GROUP BY ALL
    )
    SELECT step + 1, part, entry, place, coalesce(mean, centre)
    FROM books LEFT JOIN means USING (entry, place) WHERE step < 2
  )
), final_distances AS (
  SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
  FROM components JOIN books USING (part, place) WHERE step = 2 GROUP BY ALL
), final_parts AS (
  SELECT vec_id, part, arg_min(entry, distance * 64 + entry) AS entry, min(distance) AS distance
  FROM final_distances GROUP BY vec_id, part
), codes AS (
  SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
  FROM final_parts GROUP BY vec_id
)
SELECT vec_id, code, error, sum(error) OVER (PARTITION BY label)::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, place)) FROM books WHERE step = 2)
         AS codebooks_sha256
FROM codes JOIN integers USING (vec_id)
