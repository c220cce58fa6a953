-- Conversion labels numbered in code-point order, null as -1.
WITH e AS (SELECT * FROM ab_exposures QUALIFY row_number() OVER (PARTITION BY exposure_id) = 1),
levels AS (SELECT Conversions, CAST(row_number() OVER (ORDER BY Conversions) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT Conversions FROM e WHERE Conversions IS NOT NULL))
SELECT e.exposure_id, e.Conversions, coalesce(l.code, -1) AS code FROM e LEFT JOIN levels l ON e.Conversions = l.Conversions
