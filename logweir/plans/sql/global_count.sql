-- uses: events_with_totals
SELECT * EXCLUDE (max_digit) FROM events_with_totals
