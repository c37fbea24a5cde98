-- uses: readable_pages
WITH linked AS (
    SELECT *, [link ->> '$.url' FOR link IN json_extract(body, '$.link[*]') IF (link ->> '$.relation') = 'next'][1]
               AS next_url
    FROM readable_pages
), judged AS (
    SELECT *, is_last_landing AND next_url IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM readable_pages n
        WHERE n.resource_type = p.resource_type AND n.load_date = p.load_date
            AND n.extraction_timestamp = p.extraction_timestamp
          AND n.api_url_or_params = p.next_url AND n.is_last_landing AND n.body IS NOT NULL) AS unfollowed
    FROM linked p
)
SELECT resource_type, load_date, extraction_timestamp, count(*) AS landings, count(DISTINCT api_url_or_params) AS pages,
       count(*) FILTER (is_last_landing AND body IS NULL) AS unreadable_pages,
       count(*) FILTER (is_last_landing AND body IS NOT NULL AND len(entry_list) = 0) AS empty_pages,
       (sum(len(entry_list)) FILTER (is_last_landing))::BIGINT AS entries,
       count(*) FILTER (unfollowed AND page_number >= 5) AS capped_searches,
       count(*) FILTER (unfollowed AND page_number < 5) AS broken_links,
       superseded
FROM judged
GROUP BY ALL
