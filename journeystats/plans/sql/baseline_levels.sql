-- Most frequent level of each factor.
WITH t AS (SELECT * FROM shop_transactions QUALIFY row_number() OVER (PARTITION BY ID_Transaction) = 1),
c AS (
  SELECT 'deviceCategory' AS factor, deviceCategory AS level, CAST(count(*) AS BIGINT) AS n FROM t
  WHERE deviceCategory IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'continent', continent, CAST(count(*) AS BIGINT) FROM t WHERE continent IS NOT NULL GROUP BY 2
)
SELECT factor, level, n FROM c QUALIFY row_number() OVER (PARTITION BY factor ORDER BY n DESC, level) = 1
