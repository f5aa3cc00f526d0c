WITH kept AS (
    SELECT * FROM aggregated_events
    WHERE snapshot_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_at, event_character ORDER BY count_all DESC NULLS LAST, sum_digits DESC NULLS LAST
    ) = 1
)
SELECT snapshot_at, event_character, sum_digits,
       lag(snapshot_at) OVER series AS previous_at,
       coalesce(count_all < lag(count_all) OVER series, false) AS was_reset,
       coalesce(sum_digits, 0) - if(was_reset, 0, coalesce(lag(sum_digits) OVER series, 0)) AS digits_added
FROM kept
WINDOW series AS (PARTITION BY event_character ORDER BY snapshot_at)
