SELECT random_character, random_digit FROM char_events
