-- An expression: the raw score under `overrides`, a list of signal settings in order of precedence.
list_reduce(
    [
        least(signals[i], coalesce(([o.cap FOR o IN overrides IF o.place = i AND o.cap IS NOT NULL])[1], caps[i]))
        * coalesce(([o.weight FOR o IN overrides IF o.place = i AND o.weight IS NOT NULL])[1], weights[i])
        FOR i IN range(1, 8)
    ],
    lambda a, b: a + b
)
