-- Rows per landing day arriving more than a day after their match.
WITH d AS (
  SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS landing_day,
         CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS match_day
  FROM match_stats)
SELECT landing_day, count(*) AS n_rows, count_if(landing_day - match_day > 1) AS n_late,
       count_if(match_day IS NULL) AS n_no_date, CAST(max(landing_day - match_day) AS INTEGER) AS max_delay_days
FROM d GROUP BY landing_day
