-- uses: events_with_totals
SELECT * EXCLUDE (count_all) FROM events_with_totals
