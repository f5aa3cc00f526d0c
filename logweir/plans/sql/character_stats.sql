SELECT upper(random_character) AS event_character,
       count(*) AS event_count,
       count(random_digit) AS digit_count,
       sum(random_digit)::BIGINT AS sum_digits,
       max(random_digit) AS max_digit
FROM char_events
GROUP BY ALL
