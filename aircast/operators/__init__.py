"""DataFrame-to-DataFrame operators: aggregates, windows, joins, scaling,
models, evaluation and explanation.  Every operator takes its series keys as
an argument, so one call handles any number of series."""
