-- uses: event_snapshot
WITH candidates AS (
    SELECT *, false AS is_new FROM aggregated_events WHERE snapshot_at IS NOT NULL
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM event_snapshot
)
SELECT event_character, snapshot_at, sum_digits, max_digit, count_all,
       CASE WHEN NOT is_new THEN 'kept'
            WHEN count(*) OVER (PARTITION BY event_character) = 1 THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY event_character
    ORDER BY snapshot_at DESC, is_new, count_all DESC NULLS LAST, sum_digits DESC NULLS LAST, max_digit DESC NULLS LAST
) = 1
