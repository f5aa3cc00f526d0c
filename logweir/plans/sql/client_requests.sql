-- uses: dated_requests
-- The requests that have both an address and a time.
SELECT * FROM dated_requests WHERE remote_addr IS NOT NULL AND time_local IS NOT NULL
