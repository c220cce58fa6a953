-- Treatment-coded indicators per transaction and term.
WITH t AS (SELECT * FROM shop_transactions QUALIFY row_number() OVER (PARTITION BY ID_Transaction) = 1),
terms AS (
  SELECT DISTINCT 'deviceCategory' AS factor, deviceCategory AS level FROM t
  WHERE deviceCategory IS NOT NULL AND deviceCategory <> 'desktop'
  UNION ALL
  SELECT DISTINCT 'continent', continent FROM t WHERE continent IS NOT NULL AND continent <> 'Americas'
)
SELECT t.ID_Transaction, terms.factor || '=' || terms.level AS term,
       CASE WHEN (CASE terms.factor WHEN 'deviceCategory' THEN t.deviceCategory ELSE t.continent END) IS NULL THEN NULL
            WHEN (CASE terms.factor WHEN 'deviceCategory' THEN t.deviceCategory ELSE t.continent END) = terms.level THEN 1.0
            ELSE 0.0 END AS value
FROM t CROSS JOIN terms
