"""Loading multi-ticker bar exports whose columns carry two header levels.

What a column means is data: one header line names its ticker, the other its field, and files differ in
which comes first. The headers of each file become one short list of tickers with the places of their
fields, which its lines are then read by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import decimal_text, leading_date, normalize_symbol, ntz_literal, truncate_to_long
from tidewater.operators import maintenance
from tidewater.plans.settings import RUN_TS
from tidewater.sinks import job_store
from tidewater.sinks.monthly_table import job_monthly_table
from tidewater.sources.tables import PRICE_COLUMNS, PRICES_SCHEMA, read_table, table_path

FIELDS = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Adj Close": "adj_close", "Volume": "volume"}


def column_places(lines: DataFrame) -> DataFrame:
    """Per file, ``tickers``: each symbol of its headers with the place of every field, null where it has none."""
    cells = F.split("line", ",")
    headers = lines.where("line_no <= 2").groupBy("file_path").agg(
        F.max(F.when(cells[0] == "Ticker", cells)).alias("tickers"), F.max(F.when(cells[0] == "Price", cells)).alias("fields"))
    places = headers.select("file_path", F.posexplode(F.arrays_zip("tickers", "fields")).alias("place", "head")).where("place > 0")
    return places.groupBy("file_path", normalize_symbol(F.col("head.tickers")).alias("symbol")) \
        .agg(*[F.min(F.when(F.trim("head.fields") == name, F.col("place"))).alias(field) for name, field in FIELDS.items()]) \
        .where("symbol <> ''").groupBy("file_path").agg(F.collect_list(F.struct("symbol", *FIELDS.values())).alias("tickers"))


def _number(place: Column) -> Column:
    value = decimal_text(F.get(F.col("cells"), place))
    return F.when(F.abs(value) < float("inf"), value)


def export_bars(lines: DataFrame) -> DataFrame:
    """The bars of all exports: per symbol and day, the first line of the last file that has a close.

    Lines without a real date drop. A ticker without any adjusted close in its file takes the close. The
    window over a file's ticker holds one row per line of that file.
    """
    dated = lines.where("line_no > 2").withColumn("cells", F.split("line", ",")).withColumn("trade_date", leading_date(F.col("cells")[0]))
    long = dated.where("trade_date is not null").join(column_places(lines), "file_path").withColumn("of", F.explode("tickers")) \
        .select("file_path", "line_no", "trade_date", "of.symbol", *[_number(F.col(f"of.{field}")).alias(field) for field in FIELDS.values()])
    adjusted = F.count("adj_close").over(Window.partitionBy("file_path", "symbol")) > 0
    bars = long.withColumn("adj_close", F.when(adjusted, F.col("adj_close")).otherwise(F.col("close"))).where("close is not null")
    last = F.max_by(F.struct(*FIELDS.values()), F.struct("file_path", -F.col("line_no")))
    return bars.groupBy("symbol", "trade_date").agg(last.alias("bar")).select("symbol", "trade_date", "bar.*") \
        .withColumn("volume", truncate_to_long(F.col("volume")))


def two_header_bars_upsert(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS, tables: str | None = None) -> DataFrame:
    """Upsert the exported bars into the price table, which gets them sorted by symbol and date.

    Files apply in the order of their paths. As each replaces whole rows, the last one with a symbol and
    day decides, so all are applied at once. ``export_report`` keeps the rows loaded and the table's total.
    """
    table = job_monthly_table(spark, "two_header_bars", "prices", "trade_date", PRICES_SCHEMA, table_path(data_dir, "prices"), tables)
    loaded = Observation("loaded")
    batch = export_bars(read_table(spark, data_dir, "header_csv")).withColumn("load_ts", ntz_literal(run_ts)).select(*PRICE_COLUMNS)
    table.upsert(batch.observe(loaded, F.count(F.lit(1)).alias("rows")),
                 lambda current, new: maintenance.upsert_delete_insert(current, new, ["symbol", "trade_date"]), ["symbol", "trade_date"])
    report = [("rows_loaded", loaded.get["rows"]), ("price_rows", table.read().count())]
    job_store(spark, "two_header_bars", tables).replace("export_report", spark.createDataFrame(report, "measure string, value long"))
    return table.read()


# ---------------------------------------------------------------- reference SQL

TWO_HEADER_BARS_SQL = r"""
WITH cells AS (SELECT file_path, line_no, unnest(string_split(line, ',')) AS cell, generate_subscripts(string_split(line, ','), 1) AS place FROM header_csv),
kinds AS (SELECT file_path, line_no, cell AS kind FROM cells WHERE place = 1 AND line_no <= 2),
heads AS (SELECT c.file_path, place, max(CASE WHEN kind = 'Ticker' THEN upper(trim(cell)) END) AS symbol, max(CASE WHEN kind = 'Price' THEN trim(cell) END) AS field
          FROM cells c JOIN kinds USING (file_path, line_no) WHERE place > 1 GROUP BY 1, 2),
dates AS (SELECT file_path, line_no, TRY_CAST(left(trim(cell), 10) AS DATE) AS trade_date FROM cells WHERE place = 1 AND line_no > 2),
long AS (SELECT file_path, line_no, trade_date, symbol, field, TRY_CAST(cell AS DOUBLE) AS v
         FROM cells JOIN heads USING (file_path, place) JOIN dates USING (file_path, line_no) WHERE trade_date IS NOT NULL),
wide AS (SELECT file_path, line_no, trade_date, symbol, max(v) FILTER (WHERE field = 'Open') AS open, max(v) FILTER (WHERE field = 'High') AS high,
                max(v) FILTER (WHERE field = 'Low') AS low, max(v) FILTER (WHERE field = 'Close') AS close,
                max(v) FILTER (WHERE field = 'Adj Close') AS adj, max(v) FILTER (WHERE field = 'Volume') AS volume FROM long GROUP BY ALL),
filled AS (SELECT *, CASE WHEN count(adj) OVER (PARTITION BY file_path, symbol) = 0 THEN close ELSE adj END AS adj_close FROM wide),
batch AS (SELECT * FROM filled WHERE close IS NOT NULL QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY file_path DESC, line_no) = 1)
SELECT p.* FROM prices p WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.symbol = p.symbol AND b.trade_date = p.trade_date)
UNION ALL
SELECT trade_date, symbol, open, high, low, close, adj_close, CAST(trunc(volume) AS BIGINT), TIMESTAMP '2026-07-01 00:00:00' FROM batch
"""
