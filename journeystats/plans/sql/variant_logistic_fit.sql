-- Fit statistics of the one-factor logit.
WITH e AS (SELECT * FROM ab_exposures QUALIFY row_number() OVER (PARTITION BY exposure_id) = 1),
cells AS (
  SELECT Views, CAST(sum(CASE WHEN Conversions = 'oui' THEN 1 ELSE 0 END) AS DOUBLE) AS a,
         CAST(sum(CASE WHEN Conversions = 'non' THEN 1 ELSE 0 END) AS DOUBLE) AS b
  FROM e WHERE Views IN ('original', 'page_a', 'page_b') AND Conversions IN ('oui', 'non') GROUP BY Views
),
base AS (SELECT a AS a0, b AS b0 FROM cells WHERE Views = 'original'),
terms AS (
  SELECT CASE WHEN Views = 'original' THEN 'intercept' ELSE Views END AS term,
         CASE WHEN Views = 'original' THEN CASE WHEN a0 > 0 AND b0 > 0 THEN ln(a0 / b0) END
              WHEN a0 > 0 AND b0 > 0 AND a > 0 AND b > 0 THEN ln(a / b) - ln(a0 / b0) END AS estimate,
         CASE WHEN Views = 'original' THEN CASE WHEN a0 > 0 AND b0 > 0 THEN sqrt(1 / a0 + 1 / b0) END
              WHEN a0 > 0 AND b0 > 0 AND a > 0 AND b > 0 THEN sqrt(1 / a0 + 1 / b0 + 1 / a + 1 / b) END AS std_error
  FROM cells, base
),
s AS (SELECT sum(a + b) AS n, count(*) AS k, sum(a) AS A,
             sum(CASE WHEN a > 0 THEN a * ln(a / (a + b)) ELSE 0 END + CASE WHEN b > 0 THEN b * ln(b / (a + b)) ELSE 0 END) AS ll,
             sum(CASE WHEN a > 0 AND b > 0 THEN a + b ELSE 0 END) AS pearson
      FROM cells WHERE a + b > 0)
SELECT CAST(n AS BIGINT) AS n_obs, CAST(k - 1 AS BIGINT) AS df_model, CAST(n - k AS BIGINT) AS df_resid,
       ll AS log_likelihood, -2 * ll AS deviance,
       -2 * (CASE WHEN A > 0 THEN A * ln(A / n) ELSE 0 END + CASE WHEN n - A > 0 THEN (n - A) * ln((n - A) / n) ELSE 0 END)
         AS null_deviance,
       pearson AS pearson_chi2
FROM s WHERE n > 0
