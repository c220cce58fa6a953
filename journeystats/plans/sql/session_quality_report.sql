-- One-row validation report on the session export.
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM ga_sessions) AS n_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM ga_sessions)) AS n_distinct,
  (SELECT CAST(count(*) AS BIGINT) FROM ga_sessions WHERE NOT coalesce(regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL, false)) AS n_malformed_dates,
  (SELECT CAST(count(*) AS BIGINT) FROM ga_sessions WHERE coalesce(regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL, false) AND table_suffix > date) AS n_late,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT fullvisitorid, visitId FROM ga_sessions GROUP BY ALL
     HAVING count(DISTINCT table_suffix) > 1)) AS n_restated,
  (SELECT CAST(count(*) AS BIGINT) FROM ga_sessions WHERE hits IS NULL) AS n_null_hits,
  (SELECT CAST(count(*) AS BIGINT) FROM ga_sessions WHERE len(hits) = 0) AS n_empty_hits,
  (SELECT CAST(count(*) AS BIGINT) FROM ga_sessions WHERE totals.visits IS NULL) AS n_null_visits
