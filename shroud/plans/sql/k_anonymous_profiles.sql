-- Salaries by country and birth year, decade or no date at all, whichever is first shared by five profiles.
WITH p AS (
  SELECT upper(trim(country)) AS country, CAST(year(birth_date) AS VARCHAR) AS y,
         CAST(year(birth_date) // 10 * 10 AS VARCHAR) || 's' AS d, salary
  FROM profiles
), a AS (SELECT *, count(*) OVER (PARTITION BY country, y) AS n FROM p),
b AS (SELECT *, count(*) OVER (PARTITION BY country, d) AS m FROM a WHERE n < 5),
c AS (SELECT *, count(*) OVER (PARTITION BY country) AS k FROM b WHERE m < 5)
SELECT country, y AS birth_period, salary FROM a WHERE n >= 5
UNION ALL SELECT country, d, salary FROM b WHERE m >= 5
UNION ALL SELECT country, '*', salary FROM c WHERE k >= 5
