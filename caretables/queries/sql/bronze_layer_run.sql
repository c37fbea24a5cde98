-- uses: daily_merges
SELECT resource, run_day AS load_date,
       (SELECT count(*) FROM flat_records r WHERE r.resource = m.resource AND r.load_date <= m.run_day)
           AS source_records,
       count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action = 'updated') AS updated,
       count(*) FILTER (action = 'unchanged') AS unchanged,
       count(*) AS total_rows
FROM daily_merges m
GROUP BY resource, run_day
