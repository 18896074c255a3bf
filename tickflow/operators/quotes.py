"""Polls and vendor quotes to ticks.

The poller asks, at each poll instant, for the spot price of every coin it
lists, quoted in USD, and stamps all resulting ticks with the poll's time
cut to whole seconds.  Over tables this becomes:

* :func:`symbol_pairs`  one ``<coin>-<quote>`` pair per distinct listed coin;
* :func:`spot_snapshot` an as-of join: the latest quote of each pair at or
  before the poll time (ties to the higher ``quote_id``), with no staleness
  limit, so a price carries over midnight;
* :func:`encode_ticks`  UTF-8 JSON payloads ready to publish.

The as-of join never pairs polls with quotes.  Quotes are cut into time
buckets per pair; each bucket's closing quote is found with one partial
aggregate, an earlier bucket's close is carried into each polled bucket by
a running window over the (small) table of closes, and inside a polled
bucket a running ``last`` over quotes and polls sorted by time picks the
latest quote.  A hot pair is thus spread over many buckets, and only
buckets that hold a poll are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.times import truncate_to_second, utc_text

DEFAULT_QUOTE_CURRENCY = "USD"
DEFAULT_BUCKET_SECONDS = 3600


def symbol_pairs(polls: DataFrame, quote_currency: str = DEFAULT_QUOTE_CURRENCY) -> DataFrame:
    """``poll_id, base, pair`` for each poll and distinct non-null listed coin (case kept)."""
    coins = F.array_distinct(F.filter(F.col("coins"), lambda c: c.isNotNull()))
    return polls.select("poll_id", F.explode(coins).alias("base")).withColumn(
        "pair", F.concat(F.col("base"), F.lit("-" + quote_currency))
    )


def stamp_poll_time(polls: DataFrame) -> DataFrame:
    """``poll_id, timestamp_utc``: the poll time in UTC, truncated to seconds, ``yyyy-MM-ddTHH:mm:ssZ``."""
    return polls.select("poll_id", utc_text(F.col("poll_ts")).alias("timestamp_utc"))


def _latest(ts: Column, quote_id: Column, amount: Column) -> Column:
    # struct order = latest time first, then the higher quote id
    return F.struct(ts.alias("quote_ts"), quote_id.alias("quote_id"), amount.alias("amount"))


def latest_spot_prices(quotes: DataFrame, as_of=None) -> DataFrame:
    """Every pair's latest quote with a non-null amount at or before ``as_of`` (default: all)."""
    q = quotes.where(F.col("amount").isNotNull())
    if as_of is not None:
        q = q.where(F.col("quote_ts") <= F.lit(as_of).cast("timestamp"))
    best = q.groupBy("pair").agg(F.max(_latest(F.col("quote_ts"), F.col("quote_id"), F.col("amount"))).alias("q"))
    return best.select("pair", "q.quote_id", "q.quote_ts", "q.amount")


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def spot_snapshot(
    polls: DataFrame,
    quotes: DataFrame,
    quote_currency: str = DEFAULT_QUOTE_CURRENCY,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """For each poll and listed coin, the latest quote of ``<coin>-<quote>`` at or before the poll.

    Columns: ``poll_id, base, pair, quote_id, quote_ts, amount`` (amount text
    unchanged).  A pair with no earlier quote gives no row.
    """
    wanted = (
        symbol_pairs(polls, quote_currency)
        .join(polls.select("poll_id", "poll_ts"), "poll_id")
        .withColumn("bucket", _bucket(F.col("poll_ts"), bucket_seconds))
    )
    q = (
        quotes.where(F.col("amount").isNotNull())
        .select("pair", "quote_id", "quote_ts", "amount")
        .withColumn("bucket", _bucket(F.col("quote_ts"), bucket_seconds))
    )
    quote = _latest(F.col("quote_ts"), F.col("quote_id"), F.col("amount"))

    # 1. closing quote of every (pair, bucket): partial aggregation, small output
    closes = q.groupBy("pair", "bucket").agg(F.max(quote).alias("close"))
    # 2. carry the latest earlier close into every polled bucket
    polled = wanted.select("pair", "bucket").distinct()
    earlier = Window.partitionBy("pair").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        closes.join(polled, ["pair", "bucket"], "full")
        .withColumn("carry", F.last("close", ignorenulls=True).over(earlier))
        .join(polled, ["pair", "bucket"], "left_semi")
        .select("pair", "bucket", "carry")
    )
    # 3. inside polled buckets, the running latest quote up to each poll
    in_bucket = q.join(polled, ["pair", "bucket"], "left_semi").select(
        "pair", "bucket", F.col("quote_ts").alias("ts"), F.lit(0).alias("kind"), "quote_id",
        quote.alias("quote"), F.lit(None).cast("bigint").alias("poll_id"), F.lit(None).cast("string").alias("base"),
    )
    poll_rows = wanted.select(
        "pair", "bucket", F.col("poll_ts").alias("ts"), F.lit(1).alias("kind"),
        F.lit(None).cast("bigint").alias("quote_id"), F.lit(None).cast(in_bucket.schema["quote"].dataType).alias("quote"),
        "poll_id", "base",
    )
    running = Window.partitionBy("pair", "bucket").orderBy("ts", "kind", "quote_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched = (
        in_bucket.unionByName(poll_rows)
        .withColumn("latest", F.last("quote", ignorenulls=True).over(running))
        .where(F.col("kind") == 1)
        .select("pair", "bucket", "poll_id", "base", "latest")
    )
    chosen = matched.join(carry, ["pair", "bucket"], "left").withColumn(
        "q", F.coalesce(F.col("latest"), F.col("carry"))
    )
    return chosen.where(F.col("q").isNotNull()).select(
        "poll_id", "base", "pair", "q.quote_id", "q.quote_ts", "q.amount"
    )


def split_pair(pair: Column) -> tuple[Column, Column]:
    """``(base, currency)`` of ``<base>-<currency>``; no hyphen gives the pair and null."""
    has_hyphen = F.instr(pair, "-") > 0
    base = F.when(has_hyphen, F.substring_index(pair, "-", 1)).otherwise(pair)
    currency = F.when(has_hyphen, F.substr(pair, F.instr(pair, "-") + F.lit(1)))
    return base, currency


def tick_payload(amount: Column, base: Column, currency: Column, timestamp_utc: Column) -> Column:
    """UTF-8 JSON tick ``{amount, base, currency, timestamp_utc}``, nulls written as JSON null."""
    body = F.struct(
        amount.alias("amount"), base.alias("base"), currency.alias("currency"), timestamp_utc.alias("timestamp_utc")
    )
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")


def encode_quotes(quotes: DataFrame) -> DataFrame:
    """``quote_id, data``: each quote as a tick payload stamped with its own time."""
    base, currency = split_pair(F.col("pair"))
    stamp = utc_text(truncate_to_second(F.col("quote_ts")))
    return quotes.select("quote_id", tick_payload(F.col("amount"), base, currency, stamp).alias("data"))


def snapshot_ticks(polls: DataFrame, quotes: DataFrame, quote_currency: str = DEFAULT_QUOTE_CURRENCY) -> DataFrame:
    """Ticks of each poll: ``poll_id, base, poll_ts, amount, data`` with the poll's time stamp."""
    snap = spot_snapshot(polls, quotes, quote_currency)
    stamped = snap.join(polls.select("poll_id", "poll_ts"), "poll_id")
    stamp = utc_text(F.col("poll_ts"))
    return stamped.select(
        "poll_id",
        "base",
        "poll_ts",
        "amount",
        tick_payload(F.col("amount"), F.col("base"), F.lit(quote_currency), stamp).alias("data"),
    )
