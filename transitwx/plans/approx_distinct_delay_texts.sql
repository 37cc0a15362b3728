-- Per line, the exact number of distinct normalised delay notices (estimates must be within 10%).
SELECT line, CAST(count(DISTINCT trim(lower(regexp_replace(delay_text, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), ' ')) AS DOUBLE) AS approx_distinct
FROM enriched WHERE delay_text IS NOT NULL GROUP BY line
