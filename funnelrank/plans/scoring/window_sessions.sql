-- The sessions of the default window, as one segment.
SELECT *, 0 AS segment FROM web_sessions WHERE session_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-30'
