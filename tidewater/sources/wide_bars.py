"""Wide multi-ticker bar fetches: one column set per ticker, one row per trading day.

Column names carry the ticker as a lower-case prefix with ``.`` written as ``_``
(``xqpb_b_close`` is ``XQPB.B``'s close). The unpivot builds one struct per ticker
and explodes them in a single pass over the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import leading_date, nan_to_null, truncate_to_long
from tidewater.operators.relational import keep_first

MEASURES = ["open", "high", "low", "close", "adj_close", "volume"]


def ticker_prefixes(columns: list[str], required: list[str] = MEASURES) -> list[str]:
    """Prefixes that have a column for every required measure, in column order."""
    present = set(columns)
    found: list[str] = []
    for name in columns:
        for measure in MEASURES:
            suffix = f"_{measure}"
            if name.endswith(suffix):
                prefix = name[: -len(suffix)]
                if prefix and prefix not in found and all(f"{prefix}_{m}" in present for m in required):
                    found.append(prefix)
    return found


def prefix_symbol(prefix: str) -> str:
    """Ticker from a column prefix: upper case, each underscore read as a dot."""
    return prefix.upper().replace("_", ".")


def wide_to_long(wide: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """One row per (fetch_id, row_no, ticker) with the measures; NaN read as null.

    Rows whose ``bar_date`` does not begin with a real calendar date drop; the
    written date is ``trade_date``. Rows whose measures are all null are kept.
    """
    prefixes = ticker_prefixes(wide.columns, measures)
    dated = wide.withColumn("trade_date", leading_date(F.col("bar_date"))).where(F.col("trade_date").isNotNull())
    measure_types = {m: "double" for m in measures}
    if not prefixes:
        return dated.select("fetch_id", "row_no", "trade_date").where(F.lit(False)).withColumns(
            {"symbol": F.lit(None).cast("string"), **{m: F.lit(None).cast(t) for m, t in measure_types.items()}}
        )
    per_ticker = F.array(
        *[
            F.struct(
                F.lit(prefix_symbol(p)).alias("symbol"),
                *[nan_to_null(F.col(f"`{p}_{m}`").cast("double")).alias(m) for m in measures],
            )
            for p in prefixes
        ]
    )
    return dated.select("fetch_id", "row_no", "trade_date", F.inline(per_ticker))


def adj_close_fallback(wide: DataFrame) -> DataFrame:
    """Copy close into adj_close for a ticker whose fetch has no adjusted value at all.

    A fetch with at least one adjusted value keeps its nulls. Adjusted values are counted on the wide
    rows with a real date, into one row per fetch, which is joined back before the tickers become rows;
    a fetch with very many rows is never gathered into one task.
    """
    filled = {p: f"{p}_adj_close" for p in ticker_prefixes(wide.columns, ["close", "adj_close"])}
    if not filled:
        return wide
    counts = wide.where(leading_date(F.col("bar_date")).isNotNull()).groupBy("fetch_id") \
        .agg(*[F.count(nan_to_null(F.col(f"`{c}`").cast("double"))).alias(f"_{p}") for p, c in filled.items()])
    values = {c: F.when(F.col(f"`_{p}`") > 0, F.col(f"`{c}`")).otherwise(F.col(f"`{p}_close`")) for p, c in filled.items()}
    return wide.join(counts, "fetch_id").withColumns(values).select(*[f"`{c}`" for c in wide.columns])


def clean_wide_batch(wide: DataFrame) -> DataFrame:
    """The long bar batch an upsert inserts, per fetch.

    Order matters: the adjusted-close fallback looks at all of the fetch's dated
    rows before null closes drop; then per (fetch_id, symbol, trade_date) the lowest
    ``row_no`` stays and volume is truncated toward zero.
    """
    long_bars = wide_to_long(adj_close_fallback(wide))
    first_rows = keep_first(long_bars.where(F.col("close").isNotNull()), ["fetch_id", "symbol", "trade_date"],
                            F.col("row_no"))
    return (
        first_rows
        .select(
            "fetch_id",
            "row_no",
            "trade_date",
            "symbol",
            "open",
            "high",
            "low",
            "close",
            "adj_close",
            truncate_to_long(F.col("volume")).alias("volume"),
        )
    )


def pick_column(df: DataFrame, candidates: list[str]):
    """The first candidate that exists as a column (even if all null), else null.

    Existence decides, not values: ``coalesce`` would fall through to a later column
    when the preferred one is null, which is not what is wanted.
    """
    present = set(df.columns)
    for name in candidates:
        if name in present:
            return F.col(f"`{name}`").cast("double")
    return F.lit(None).cast("double")


def fetch_window(wide: DataFrame, symbols: list[str], start, end) -> DataFrame:
    """Long bars of the requested tickers with ``start <= trade_date < end``.

    Each ticker's measures come from its prefixed columns; the bare columns
    (``close``, ``adj close`` ...) are a fallback only when a single ticker is
    requested, since with several tickers they cannot say whose values they are.
    ``Adj Close`` beats ``Adj_Close`` as in the feeds' headers. No symbols gives an
    empty frame.
    """
    dated = wide.withColumn("trade_date", leading_date(F.col("bar_date"))).where(
        (F.col("trade_date") >= F.lit(str(start)).cast("date")) & (F.col("trade_date") < F.lit(str(end)).cast("date"))
    )
    bare = {
        "open": ["open"], "high": ["high"], "low": ["low"], "close": ["close"],
        "adj_close": ["adj close", "adj_close"], "volume": ["volume"],
    }
    lower = {c.lower(): c for c in wide.columns}
    structs = []
    for symbol in symbols:
        prefix = symbol.lower().replace(".", "_")
        fields = []
        for m in MEASURES:
            names = [f"{prefix}_{m}"] + ([lower[b] for b in bare[m] if b in lower] if len(symbols) == 1 else [])
            fields.append(nan_to_null(pick_column(wide, names)).alias(m))
        structs.append(F.struct(F.lit(symbol).alias("symbol"), *fields))
    if not structs:
        return dated.select("fetch_id", "row_no", "trade_date").where(F.lit(False)).withColumns(
            {"symbol": F.lit(None).cast("string"), **{m: F.lit(None).cast("double") for m in MEASURES}}
        )
    return dated.select("fetch_id", "row_no", "trade_date", F.inline(F.array(*structs)))


def flatten_headers(df: DataFrame, sep: str = "_") -> DataFrame:
    """Turn two-level headers (a struct column per ticker) into ``TICKER_Field`` columns."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "struct":
            cols += [F.col(f"`{field.name}`").getField(sub.name).alias(f"{field.name}{sep}{sub.name}")
                     for sub in field.dataType.fields]
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case column names with spaces turned into underscores (``Adj Close`` -> ``adj_close``)."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def slice_symbol(df: DataFrame, symbol: str, fields: list[str], keep: list[str] = ["date"]) -> DataFrame:
    """One ticker's measures from field-first headers (a struct column per field whose
    members are tickers), as plain columns named by field."""
    return df.select(*keep, *[F.col(f"`{f}`").getField(symbol).alias(f.lower()) for f in fields])
