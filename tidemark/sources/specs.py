"""Contract specs: stored API responses to one row per symbol.

The latest fetch time is taken as one listing split over pages.  Each page body
is parsed with a fixed schema, so error bodies (``{code, msg}``) and malformed
text simply carry no ``symbols``.  A symbol repeated across pages or within a
page keeps the entry from the greatest ``fetch_id``, then the later position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.schemas import SPEC_BODY_SCHEMA, SPEC_SCHEMA


def _last_filter(filters: Column, kind: str) -> Column:
    """The last ``filters[]`` entry of one ``filterType``; NULL when there is none."""
    return F.try_element_at(F.filter(filters, lambda f: f["filterType"] == F.lit(kind)), F.lit(-1))


def _epoch_ms_or_null(text: Column) -> Column:
    """Epoch milliseconds (JSON number or text) to a timestamp; 0, absent or
    unreadable gives NULL."""
    ms = text.try_cast("bigint")
    inside = ms.between(-62_135_596_800_000, 253_402_300_799_999)
    return F.when(inside, F.timestamp_millis(F.nullif(ms, F.lit(0))))


def latest_responses(exchange_info: DataFrame) -> DataFrame:
    """Rows fetched at the greatest ``fetched_at`` (the pages of the latest listing)."""
    latest = exchange_info.agg(F.max("fetched_at").alias("fetched_at"))
    return exchange_info.join(latest, "fetched_at", "left_semi")


def flatten_contract_specs(exchange_info: DataFrame) -> DataFrame:
    """One row per symbol of the latest listing with trading sizes.

    Sizes come from the last filter entry of each type: ``PRICE_FILTER``
    ``tickSize``; ``LOT_SIZE`` ``stepSize`` and ``minQty``; ``MIN_NOTIONAL``
    ``notional`` (0 when that entry lacks the key).  Delivery contracts stay.
    """
    return _flatten_listings(latest_responses(exchange_info)).drop("fetched_at")


def _flatten_listings(responses: DataFrame) -> DataFrame:
    """``fetched_at`` and the spec columns: one row per listing time and symbol."""
    pages = responses.select("fetched_at", "fetch_id", F.from_json("body", SPEC_BODY_SCHEMA).alias("doc"))
    entries = pages.select("fetched_at", "fetch_id", F.posexplode("doc.symbols").alias("pos", "entry"))
    latest = (entries.where(F.col("entry.symbol").isNotNull())
              .groupBy("fetched_at", F.col("entry.symbol").alias("symbol"))
              .agg(F.max_by("entry", F.struct("fetch_id", "pos")).alias("entry")))
    filters = F.col("entry.filters")
    price = _last_filter(filters, "PRICE_FILTER")
    lot = _last_filter(filters, "LOT_SIZE")
    notional = _last_filter(filters, "MIN_NOTIONAL")
    specs = latest.select(
        "fetched_at", "symbol",
        F.col("entry.baseAsset").alias("base_asset"),
        F.col("entry.quoteAsset").alias("quote_asset"),
        F.col("entry.marginAsset").alias("margin_asset"),
        F.col("entry.contractType").alias("contract_type"),
        _epoch_ms_or_null(F.col("entry.onboardDate")).alias("listing_time"),
        _epoch_ms_or_null(F.col("entry.deliveryDate")).alias("delivery_time"),
        F.col("entry.status").alias("status"),
        price["tickSize"].try_cast("double").alias("tick_size"),
        lot["stepSize"].try_cast("double").alias("lot_size"),
        lot["minQty"].try_cast("double").alias("min_qty"),
        F.when(notional.isNotNull() & notional["notional"].isNull(), F.lit(0.0))
         .otherwise(notional["notional"].try_cast("double")).alias("min_notional"),
    )
    return specs.select("fetched_at", *[F.col(f.name).cast(f.dataType) for f in SPEC_SCHEMA.fields])


def contract_spec_history(exchange_info: DataFrame) -> DataFrame:
    """Periods ``[valid_from, valid_to)`` in which a symbol's specs stayed the same.

    A listing is all responses fetched at one time; times at which no body lists
    symbols are skipped.  A period ends at the first listing in which the symbol
    has changed or is missing, and is open (NULL) when it includes the last one.
    The order of listings comes from one window over their times, a single small
    row each; everything else is windowed by symbol.
    """
    listed = F.from_json("body", SPEC_BODY_SCHEMA)["symbols"].isNotNull()
    times = exchange_info.where(listed).select("fetched_at").distinct()
    in_order = Window.orderBy("fetched_at")
    listings = times.select("fetched_at", F.row_number().over(in_order).alias("listing"),
                            F.lead("fetched_at").over(in_order).alias("next_fetched_at"))
    names = [name for name in SPEC_SCHEMA.fieldNames() if name != "symbol"]
    rows = _flatten_listings(exchange_info).join(listings, "fetched_at").select(
        "symbol", "fetched_at", "listing", "next_fetched_at", F.struct(*names).alias("spec"))
    by_symbol = Window.partitionBy("symbol").orderBy("listing")
    continues = ((F.lag("listing").over(by_symbol) == F.col("listing") - 1)
                 & F.lag("spec").over(by_symbol).eqNullSafe(F.col("spec")))
    starts = rows.select("*", F.when(continues, 0).otherwise(1).alias("starts"))
    periods = starts.select("*", F.sum("starts").over(by_symbol).alias("period"))
    return (periods.groupBy("symbol", "period")
            .agg(F.min("fetched_at").alias("valid_from"),
                 F.max_by("next_fetched_at", "listing").alias("valid_to"),
                 F.max_by("spec", "listing").alias("spec"))
            .select("symbol", "valid_from", "valid_to", "spec.*"))
