SELECT *,
       (SELECT max(random_digit) FROM char_events) AS max_digit,
       (SELECT count(random_digit) FROM char_events) AS count_all
FROM char_events
