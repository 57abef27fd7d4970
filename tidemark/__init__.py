"""tidemark: an hourly perpetual-futures panel engine on Spark.

Raw exchange archives (zipped CSV candles, funding rates, mark prices and open
interest) become a dense hourly ``(symbol, timestamp)`` panel with explicit gaps,
quality flags, listing-aware activity and returns.  On top of the panel sit a
symbol dimension, factor and cross-sectional ranking transforms, long-short and
moving-average backtests, data-quality reports and a versioned Parquet store
with incremental refresh and a streaming ingest.

Every transform is a DataFrame-to-DataFrame function, so Catalyst plans the whole
job; the only Python step is decompressing archives on the executors.
"""

__version__ = "1.0.0"
