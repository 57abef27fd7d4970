"""Disagreements between archives that cover the same hours.

Monthly files have redundant daily copies, now and then with a corrected value.
The panel keeps the line of the greatest path; this report shows what it left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.sources.archives import scan_archive_files
from tidemark.sources.feeds import CANDLE, FUNDING, MARK, OPEN_INTEREST, feed_rows, prepare_files

FIELDS = {
    CANDLE: ("open", "high", "low", "close", "volume"),
    FUNDING: ("funding_rate",),
    MARK: ("mark_price",),
    OPEN_INTEREST: ("open_interest",),
}


def archive_conflicts(archives: DataFrame) -> DataFrame:
    """One row per symbol, hour and field for which two paths offer different values.

    A path offers the value on its last line for the hour, NULL included; NULL
    differs from every number.  Copies of a path count once.  ``kept_path`` and
    ``kept_value`` are what the panel uses, ``lowest`` and ``highest`` the range offered.
    """
    fields = [name for names in FIELDS.values() for name in names]
    offers = (feed_rows(prepare_files(scan_archive_files(archives)))
              .groupBy("symbol", "timestamp", "feed", "path")
              .agg(F.max_by(F.struct(*fields), "line_no").alias("offer")))
    hours = offers.groupBy("symbol", "timestamp", "feed").agg(
        F.count("path").alias("files"), F.max("path").alias("kept_path"), F.max_by("offer", "path").alias("kept"),
        *[aggregate(f"offer.{name}").alias(f"{prefix}_{name}") for name in fields
          for prefix, aggregate in (("given", F.count), ("lowest", F.min), ("highest", F.max))])

    def compared(name: str) -> F.Column:
        return F.struct(F.lit(name).alias("field"), F.col(f"kept.{name}").alias("kept_value"),
                        F.col(f"lowest_{name}").alias("lowest"), F.col(f"highest_{name}").alias("highest"),
                        F.col(f"given_{name}").alias("given"))

    # The hour is tested together with the count, so that the test stays above the
    # aggregates instead of repeating the parsing of every line below them.
    several = (F.col("files") > 1) & F.col("timestamp").isNotNull()
    choices = F.lit(None)
    for feed, names in FIELDS.items():
        choices = F.when(several & (F.col("feed") == feed), F.array(*map(compared, names))).otherwise(choices)
    values = hours.select("symbol", "timestamp", "files", "kept_path", F.explode(choices).alias("value"))
    given = F.col("value.given")
    differs = (F.col("value.lowest") != F.col("value.highest")) | ((given > 0) & (given < F.col("files")))
    return values.where(differs).select("symbol", "timestamp", "value.field", "files", "kept_path",
                                        "value.kept_value", "value.lowest", "value.highest")
