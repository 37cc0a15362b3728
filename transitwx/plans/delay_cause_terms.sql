-- Per line and term of the tag-free delay notices: occurrences and rows containing it.
SELECT line, term, sum(n) :: BIGINT AS occurrences, count(*) AS rows
FROM (
    SELECT line, timestamp_unix_mta, term, count(*) AS n
    FROM (
        SELECT line, timestamp_unix_mta,
               lower(unnest(regexp_extract_all(regexp_replace(delay_text, '<[^>]*>', '', 'g'), '\pL+'))) AS term
        FROM enriched WHERE delay_text IS NOT NULL
    ) GROUP BY line, timestamp_unix_mta, term
) GROUP BY line, term
