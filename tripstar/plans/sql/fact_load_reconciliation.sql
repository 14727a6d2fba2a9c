SELECT count(*) AS raw_cnt,
       count(*) FILTER (WHERE reject_reason = 'outside_calendar') AS outside_calendar_cnt,
       count(*) FILTER (WHERE reject_reason = 'rate_code_99') AS sentinel_rate_cnt,
       count(*) FILTER (WHERE reject_reason IS NULL) AS fact_cnt
FROM classified_trips
