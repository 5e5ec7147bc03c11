-- The run dates of the default schedule.
SELECT unnest(generate_series(DATE '2017-04-01', DATE '2017-06-02', INTERVAL 1 DAY))::DATE AS as_of
