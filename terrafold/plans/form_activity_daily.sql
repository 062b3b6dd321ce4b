WITH r AS (SELECT DISTINCT * FROM submissions WHERE submitted_at IS NOT NULL),
s AS (
  SELECT form_uid, CAST(submitted_at AS DATE) AS day, sub_id, count(*) AS n,
         min(fetched_at) > min(submitted_at) + INTERVAL 30 DAY AS late
  FROM r GROUP BY ALL
)
SELECT s.form_uid, s.day, f.source, count(*) AS submissions, sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS resends,
       count(*) FILTER (WHERE late) AS late
FROM s LEFT JOIN forms f USING (form_uid)
GROUP BY ALL
