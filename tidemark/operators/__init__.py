"""DataFrame-to-DataFrame operators: grid, time-series windows, cross-sectional
ranks, running aggregates and data-quality checks."""
