SELECT role, user_count,
       CAST((user_count * 2000 + total) // (2 * total) // 10 AS VARCHAR) || '.' ||
       CAST((user_count * 2000 + total) // (2 * total) % 10 AS VARCHAR) || '%' AS share
FROM (SELECT role, CAST(count(*) AS BIGINT) AS user_count, (SELECT count(*) FROM users) AS total
      FROM users GROUP BY role)
