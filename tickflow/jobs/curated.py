"""Jobs over the curated tick table (``curated_ticks``) and max-price requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import candles, peaks
from tickflow.operators.curate import PARTITION_COLUMNS
from tickflow.operators.requests import answer_requests, parse_requests, response_bodies
from tickflow.session import run_folder
from tickflow.sources.curated import append_curated, register_table, restored_ticks, run_table
from tickflow.sources.outputs import export_csv, read_csv_answers
from tickflow.sources.tables import read_table

# The question the max-price jobs ask when called without parameters.
DEFAULT_COIN = "BTC"
DEFAULT_START = "2024-03-01"
DEFAULT_END = "2024-03-15"


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "curated_ticks")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_requests")


def coin_date_filter(spark, data_dir, coin=DEFAULT_COIN, start_date=DEFAULT_START, end_date=DEFAULT_END):
    """One coin's curated ticks with ``start_date <= date <= end_date``, all columns unchanged."""
    return peaks.coin_date_filter(_ticks(spark, data_dir), coin, start_date, end_date)


def range_max(spark, data_dir, coin=DEFAULT_COIN, start_date=DEFAULT_START, end_date=DEFAULT_END):
    """Exactly one row: the coin's highest counted price in the range, or null."""
    return peaks.range_max(_ticks(spark, data_dir), coin, start_date, end_date)


def max_price(spark, data_dir, coin=DEFAULT_COIN, start_date=DEFAULT_START, end_date=DEFAULT_END):
    """The coin's highest price in the inclusive range and the earliest time it occurred."""
    return peaks.max_price(_ticks(spark, data_dir), coin, start_date, end_date)


def max_price_all_ties(spark, data_dir, coin=DEFAULT_COIN, start_date=DEFAULT_START, end_date=DEFAULT_END):
    """Every tick of the coin in the range at the range's peak price."""
    return peaks.max_price_all_ties(_ticks(spark, data_dir), coin, start_date, end_date)


def peak_semi_join(spark, data_dir, coin=DEFAULT_COIN, start_date=DEFAULT_START, end_date=DEFAULT_END):
    """Every row of the whole table priced at the coin's range peak."""
    return peaks.peak_semi_join(_ticks(spark, data_dir), coin, start_date, end_date)


def max_price_table_scope(spark, data_dir, coin=DEFAULT_COIN, start_date=DEFAULT_START, end_date=DEFAULT_END):
    """The range peak with the earliest time of any table row at that price."""
    return peaks.max_price_table_scope(_ticks(spark, data_dir), coin, start_date, end_date)


def daily_peaks(spark, data_dir):
    """One peak price per coin and day with its earliest time and the day's tick count."""
    return peaks.daily_peaks(_ticks(spark, data_dir))


def coin_peaks(spark, data_dir, start_date=DEFAULT_START, end_date=DEFAULT_END):
    """The max-price answer for every coin over one inclusive date range."""
    return peaks.coin_peaks(_ticks(spark, data_dir), start_date, end_date)


def hourly_candles(spark, data_dir):
    """Opening, highest, lowest and closing price of every coin and hour."""
    return candles.hourly_candles(_ticks(spark, data_dir))


def feed_gaps(spark, data_dir):
    """Every stretch of minutes in which a coin got no tick."""
    return candles.feed_gaps(_ticks(spark, data_dir))


def curated_rewrite(spark, data_dir, table: str | None = None):
    """Rewrite the curated ticks partitioned by coin and hour, register the table, read it back."""
    table_dir = run_folder(spark, "curated_rewrite")
    append_curated(_ticks(spark, data_dir), table_dir)
    table = table or run_table(table_dir)
    register_table(spark, table, table_dir)
    return restored_ticks(spark.table(table))


def catalog_sync(spark, data_dir, table: str | None = None):
    """Register the curated table's partitions and list each with its row count.

    The counts are read from the table by its name: the catalog knows its
    partitions, while finding them from many thousands of folders takes minutes.
    """
    table_dir = run_folder(spark, "catalog_sync")
    append_curated(_ticks(spark, data_dir), table_dir)
    table = table or run_table(table_dir)
    register_table(spark, table, table_dir)
    return restored_ticks(spark.table(table)).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))


def table_query(
    spark,
    data_dir,
    sql: str = (
        "SELECT base, date, max(amount) AS max_amount, count(*) AS ticks FROM IDENTIFIER(:table) "
        "WHERE base = :coin AND date BETWEEN :start_date AND :end_date GROUP BY base, date"
    ),
    args: dict | None = None,
    view: str = "curated_ticks_input",
):
    """Run ad hoc SQL over the curated ticks by name with bound parameters (never pasted text).

    The input table is registered as the temporary view ``view``, kept apart
    from the catalog table the curation jobs register, and the SQL names it
    through the bound ``:table`` parameter.
    """
    _ticks(spark, data_dir).createOrReplaceTempView(view)
    bound = {"table": view, "coin": DEFAULT_COIN, "start_date": DEFAULT_START, "end_date": DEFAULT_END}
    bound.update(args or {})
    bound["start_date"] = peaks.parse_date_param(bound["start_date"])
    bound["end_date"] = peaks.parse_date_param(bound["end_date"])
    return spark.sql(sql, args=bound)


def request_parse(spark, data_dir):
    """Coin and dates of every max-price request, and whether it can be answered."""
    return parse_requests(_requests(spark, data_dir))


def max_price_requests(spark, data_dir):
    """Every max-price request answered in one job: status, peak price and its earliest time."""
    return answer_requests(_requests(spark, data_dir), _ticks(spark, data_dir))


def max_price_responses(spark, data_dir):
    """JSON response bodies of the answered requests."""
    return response_bodies(max_price_requests(spark, data_dir))


def result_export(spark, data_dir):
    """Store the answers as CSV in a new folder for this run and read them back."""
    folder = f"{run_folder(spark, 'result_export')}/answers"
    export_csv(max_price_requests(spark, data_dir), folder)
    return read_csv_answers(spark, folder)
