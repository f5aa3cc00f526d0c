SELECT upper(random_character) AS event_character, max(random_digit) AS max_digit
FROM char_events
GROUP BY ALL
