WITH layout AS (
    SELECT (row_number() OVER ())::INT AS position, column_name AS name, column_type
    FROM (DESCRIBE stored_fact)
),
cells AS (
    FROM (SELECT date_trunc('month', row_date)::DATE AS month, COLUMNS(*)::VARCHAR FROM stored_fact)
    UNPIVOT INCLUDE NULLS (content FOR name IN (COLUMNS(* EXCLUDE (month))))
)
SELECT
    month,
    position,
    regexp_replace(name, '^ans_within_(\d+)sec', '\1Sec') AS column_name,
    count(*) AS fact_rows,
    count(content) AS filled_rows,
    sum(
        CASE column_type
            WHEN 'VARCHAR' THEN length(content)
            WHEN 'DATE' THEN content::DATE - DATE '1970-01-01'
            ELSE content::BIGINT
        END
    )::BIGINT AS total
FROM cells
JOIN layout USING (name)
GROUP BY month, position, name
