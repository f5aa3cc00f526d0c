SELECT upper(random_character) AS event_character, sum(random_digit)::BIGINT AS sum_digits
FROM char_events
GROUP BY ALL
