-- uses: visitor_days, valid_days
WITH visits AS (
  SELECT fullvisitorid, day, search_flg, date_trunc('week', day)::DATE AS week
  FROM visitor_days JOIN valid_days USING (date)
  WHERE fullvisitorid IS NOT NULL
),
firsts AS (
  SELECT fullvisitorid, week AS cohort_week, search_flg IS NOT NULL AS searched_first
  FROM visits
  QUALIFY day = min(day) OVER (PARTITION BY fullvisitorid)
),
members AS (SELECT *, count(*) OVER (PARTITION BY cohort_week, searched_first) AS size FROM firsts)
SELECT cohort_week, searched_first, (week - cohort_week) // 7 AS weeks_later,
  count(DISTINCT fullvisitorid) AS active_visitors, max(size) AS cohort_size,
  active_visitors / cohort_size AS retention
FROM members JOIN visits USING (fullvisitorid)
GROUP BY cohort_week, searched_first, weeks_later
