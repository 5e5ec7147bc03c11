-- All sessions, with their calendar month as the segment.
SELECT *, date_trunc('month', session_date)::DATE AS segment FROM web_sessions
