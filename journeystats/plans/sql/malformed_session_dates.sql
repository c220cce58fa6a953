-- Session rows whose date is not a real yyyyMMdd date.
SELECT fullvisitorid, visitId, date, table_suffix FROM ga_sessions
WHERE NOT coalesce(regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL, false)
