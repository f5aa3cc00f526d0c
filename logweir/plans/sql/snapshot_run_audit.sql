WITH per_character AS (
    SELECT floor(epoch(snapshot_at) / 300)::BIGINT AS slot, event_character, count(*) AS n, min(snapshot_at) AS first_at
    FROM aggregated_events
    WHERE snapshot_at IS NOT NULL
    GROUP BY ALL
)
SELECT to_timestamp(slot * 300) AS slot_start,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(max(n), 0) AS runs,
       CASE runs WHEN 0 THEN 'missed' WHEN 1 THEN 'ok' ELSE 'repeated' END AS outcome,
       floor(epoch(min(first_at)) - slot * 300)::BIGINT AS delay_seconds
FROM (SELECT unnest(generate_series(min(slot), max(slot))) AS slot FROM per_character)
LEFT JOIN per_character USING (slot)
GROUP BY slot
