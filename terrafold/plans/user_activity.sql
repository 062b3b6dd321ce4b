WITH users AS (
  SELECT count(*) AS users,
         count(*) FILTER (WHERE last_login >= TIMESTAMPTZ '2024-12-31 00:00:00+00' - INTERVAL 30 DAY
                          AND last_login <= TIMESTAMPTZ '2024-12-31 00:00:00+00') AS users_signed_in_past_30_days,
         coalesce(sum(coalesce(logins_count, 0)), 0)::BIGINT AS logins
  FROM portal_users
)
SELECT * FROM users
