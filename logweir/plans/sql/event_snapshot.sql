-- uses: sum_by_character
SELECT TIMESTAMPTZ '2024-03-04 00:01:00+00' AS snapshot_at,
       *,
       (SELECT max(random_digit) FROM char_events) AS max_digit,
       (SELECT count(random_digit) FROM char_events) AS count_all
FROM sum_by_character
