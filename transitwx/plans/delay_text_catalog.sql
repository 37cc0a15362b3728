-- Distinct normalised delay notices with counts, lines and first and last times.
SELECT text_norm, count(*) AS occurrences, count(DISTINCT line) AS lines, min(timestamp_unix_mta) AS first_seen,
       max(timestamp_unix_mta) AS last_seen
FROM (
    SELECT *, trim(lower(regexp_replace(delay_text, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), ' ') AS text_norm
    FROM enriched WHERE delay_text IS NOT NULL
) GROUP BY text_norm
