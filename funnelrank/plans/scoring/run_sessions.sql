-- Every session once for each run whose window holds it, with the run date as the segment.
SELECT web_sessions.*, as_of AS segment
FROM web_sessions JOIN (${run_dates}) ON session_date BETWEEN as_of - 31 AND as_of - 2
