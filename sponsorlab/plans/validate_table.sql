SELECT 'reviews' AS table_name, column_name, "check", CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'review_id' AS column_name, 'null' AS "check", count(*) FILTER (WHERE review_id IS NULL) AS violations FROM reviews
  UNION ALL SELECT 'user_id', 'null', count(*) FILTER (WHERE user_id IS NULL) FROM reviews
  UNION ALL SELECT 'business_id', 'null', count(*) FILTER (WHERE business_id IS NULL) FROM reviews
  UNION ALL SELECT 'stars', 'null', count(*) FILTER (WHERE stars IS NULL) FROM reviews
  UNION ALL SELECT 'date', 'null', count(*) FILTER (WHERE "date" IS NULL) FROM reviews
  UNION ALL SELECT 'date', 'bad_date', count(*) FILTER (WHERE "date" IS NOT NULL
        AND try_strptime("date", '%Y-%m-%d %H:%M:%S') IS NULL AND try_strptime("date", '%Y-%m-%d') IS NULL) FROM reviews)
UNION ALL
SELECT 'users', column_name, "check", CAST(violations AS BIGINT) FROM (
  SELECT 'user_id' AS column_name, 'null' AS "check", count(*) FILTER (WHERE user_id IS NULL) AS violations FROM users
  UNION ALL SELECT 'member_since', 'null', count(*) FILTER (WHERE member_since IS NULL) FROM users
  UNION ALL SELECT 'member_since', 'bad_date', count(*) FILTER (WHERE member_since IS NOT NULL
        AND try_strptime(member_since, '%Y-%m-%d %H:%M:%S') IS NULL AND try_strptime(member_since, '%Y-%m-%d') IS NULL) FROM users)
