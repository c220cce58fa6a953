-- Box-plot data per measure and device.
WITH t AS (SELECT * FROM shop_transactions QUALIFY row_number() OVER (PARTITION BY ID_Transaction) = 1),
long AS (
  SELECT 'Products' AS measure, deviceCategory, CAST(Products AS DOUBLE) AS v FROM t
  UNION ALL SELECT 'CA', deviceCategory, CA FROM t
),
k AS (SELECT * FROM long WHERE deviceCategory IS NOT NULL AND v IS NOT NULL AND NOT isnan(v)),
q AS (
  SELECT measure, deviceCategory, CAST(count(*) AS BIGINT) AS n, quantile_cont(v, 0.25) AS q1,
         quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM k GROUP BY 1, 2
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.measure, f.deviceCategory, f.n, f.q1, f.median, f.q3,
       min(k.v) FILTER (WHERE k.v >= f.lo AND k.v <= f.hi) AS whisker_low,
       max(k.v) FILTER (WHERE k.v >= f.lo AND k.v <= f.hi) AS whisker_high,
       coalesce(list_sort(list(k.v) FILTER (WHERE k.v < f.lo OR k.v > f.hi)), []::DOUBLE[]) AS outliers
FROM f JOIN k ON f.measure = k.measure AND f.deviceCategory = k.deviceCategory
GROUP BY f.measure, f.deviceCategory, f.n, f.q1, f.median, f.q3
