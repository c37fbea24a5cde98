-- uses: own_records=raw_records
-- Every raw record with its delivery: a day's own folders land first, then its redeliveries.
SELECT *, (try_cast(load_date AS DATE), 1)::STRUCT(day DATE, turn INT) AS delivery FROM own_records
UNION ALL BY NAME
SELECT * EXCLUDE (landed_on), (landed_on, 2)::STRUCT(day DATE, turn INT) AS delivery FROM raw_redeliveries
WHERE resource IN ('Patient', 'Encounter', 'Observation', 'Condition')
