-- Each landed record as a list of fields, and whether its field count and typed fields are in order.
WITH split AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM (SELECT DISTINCT * FROM landing_lines)
    WHERE line_no <> 1 AND line_text <> '' AND feed IN ('intake', 'vip', 'outcomes')
)
SELECT *, (f[2] IS NULL OR try_cast(f[2] AS TIMESTAMPTZ) IS NOT NULL) AND CASE feed
    WHEN 'vip' THEN len(f) = 5
    WHEN 'outcomes' THEN len(f) = 9 AND (f[9] IS NULL OR try_cast(f[9] AS TIMESTAMPTZ) IS NOT NULL)
    ELSE len(f) = 13
        AND (f[6] IS NULL OR try_cast(f[6] AS DOUBLE) IS NOT NULL)
        AND coalesce(f[7] IN ('true', 'false'), true) AND coalesce(f[8] IN ('true', 'false'), true)
        AND (f[10] IS NULL OR try_cast(f[10] AS DATE) IS NOT NULL)
        AND coalesce(f[11] SIMILAR TO '-?\d+', true) AND coalesce(f[12] SIMILAR TO '-?\d+', true)
    END AS is_readable
FROM split
