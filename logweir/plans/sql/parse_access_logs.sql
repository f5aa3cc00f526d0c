-- uses: parse_attempts
SELECT * EXCLUDE (is_lenient) FROM parse_attempts WHERE NOT is_lenient
