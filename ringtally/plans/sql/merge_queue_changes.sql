WITH edits AS (
    FROM queue_changes
    WHERE vq_name IS NOT NULL AND change_date IS NOT NULL AND change_type IN ('set', 'retire')
    QUALIFY change_id = max(change_id) OVER (PARTITION BY vq_name, change_date)
),
versions AS (
    SELECT
        * EXCLUDE (source_sk),
        (SELECT min(change_date) FROM edits WHERE edits.vq_name = version.vq_name) AS first_edit
    FROM queue_attributes AS version
)
SELECT * EXCLUDE (first_edit) REPLACE (
    if(row_expiration_dt >= first_edit, first_edit - 1, row_expiration_dt) AS row_expiration_dt
)
FROM versions
WHERE (row_effective_dt >= first_edit) IS NOT TRUE
UNION
SELECT
    vq_name, level_1, level_2, level_3, level_4,
    change_date,
    coalesce(
        (
            SELECT min(later.change_date) - 1
            FROM edits AS later
            WHERE later.vq_name = edits.vq_name AND later.change_date > edits.change_date
        ),
        DATE '2099-12-31'
    ),
    included_in_executive_reporting
FROM edits
WHERE change_type = 'set'
