"""Command-line interface: ``python -m lotwatch COMMAND``, run locally or with spark-submit.

Each command is a function below whose parameter names select its options from ``OPTIONS``.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.times import as_utc
from lotwatch.operators.items import REFRESH_INTERVAL
from lotwatch.operators.pages import BASE_URL
from lotwatch.operators.signals import BuyRule
from lotwatch.plans import (
    catalog,
    imports,
    page_load,
    plain_refresh,
    quotes,
    refresh,
    setup,
    summaries,
    upkeep,
)
from lotwatch.queries.registry import QUERIES
from lotwatch.session import build_session
from lotwatch.sources.snapshots import FORMATS, read_snapshots
from lotwatch.sources.store import MarketStore
from lotwatch.sources.tables import (
    COLOR_TIERS,
    DEALS,
    ITEM_EXPORT,
    LEGACY_DEALS,
    QUOTE_POLLS,
    SALE_KEY,
    WATCHLIST,
    read_files,
)
from lotwatch.stored_tables import STORED_TABLES
from lotwatch.streaming.deals import BuyoutBursts, HourlyVolume
from lotwatch.streaming.fills import QuoteFills
from lotwatch.streaming.pages import BuySignals, IngestDeals, RegisterItems
from lotwatch.streaming.quotes import (
    BargainAlerts,
    ItemQuotes,
    PriceLog,
    ThrottleQuotes,
)

STREAM_JOBS = {
    job.name: job
    for job in (
        IngestDeals,
        BuySignals,
        RegisterItems,
        ThrottleQuotes,
        ItemQuotes,
        PriceLog,
        BargainAlerts,
        HourlyVolume,
        BuyoutBursts,
        QuoteFills,
    )
}


def _moment(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else as_utc(datetime.fromisoformat(text))


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


OPTIONS = {
    "store": {"required": True, "help": "the store's folder"},
    "source": {"help": "a folder of <table>.parquet to load"},
    "pages": {"required": True, "help": "a file or folder of saved pages"},
    "page_format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "how the pages are saved",
    },
    "rows": {
        "required": True,
        "help": "a Parquet file or folder with the rows to take in",
    },
    "scale": {
        "help": "a Parquet file with the rarity tiers; without it the stored ones, or the standard six"
    },
    "watchlist": {
        "help": "the watched names: Parquet with a name column, or a .txt file with one per line"
    },
    "as_of": {
        "type": _moment,
        "default": "now",
        "help": "the job's clock in ISO form; UTC unless it names a zone",
    },
    "percentile": {
        "type": float,
        "default": BuyRule.percentile,
        "help": "the percentile of recent unit prices",
    },
    "buy_factor": {
        "type": float,
        "default": BuyRule.buy_factor,
        "help": "the share of it below which to buy",
    },
    "zone": {"default": "UTC", "help": "the time zone of the times shown on pages"},
    "wait": {
        "type": _minutes,
        "default": REFRESH_INTERVAL,
        "help": "the minutes between two updates of an item",
    },
    "key": {
        "nargs": "+",
        "choices": list(DEALS.columns),
        "default": SALE_KEY,
        "help": "what copies are equal in",
    },
    "grace": {
        "type": _minutes,
        "default": timedelta(days=1),
        "help": "the minutes that the longest job can last",
    },
    "base_url": {"default": BASE_URL, "help": "the address that item URLs start with"},
    "days": {
        "type": float,
        "default": upkeep.RETENTION_DAYS,
        "help": "how long price observations are kept",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "leave all UTC dates before this one as they are",
    },
    "job": {
        "required": True,
        "choices": list(STREAM_JOBS),
        "help": "the streaming job",
    },
    "feeds": {
        "required": True,
        "nargs": "+",
        "help": "the folder of each feed; quote_fills takes polls, then deals",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute', and don't stop when the feeds are drained"
    },
    "batch_bytes": {"type": int, "help": "the most input that one micro-batch takes"},
    "final": {
        "action": "store_true",
        "help": "the feeds have ended, so also write what was held back",
    },
    "name": {
        "required": True,
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "table": {
        "required": True,
        "choices": list(STORED_TABLES),
        "metavar": "TABLE",
        "help": "one of: %(choices)s",
    },
    "data": {"required": True, "help": "a store, or a folder of <table>.parquet"},
    "item": {"help": "the item name, for item_deal_history"},
    "out": {
        "help": "a new folder for the whole result as Parquet; without it the first rows are shown"
    },
}

COMMANDS: dict[str, Callable[..., None]] = {}


def _command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.strip("_").replace("_", "-")] = function
    return function


def _read_watchlist(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        raise SystemExit("this command needs --watchlist")
    return (
        spark.read.text(path).toDF("name")
        if path.endswith(".txt")
        else read_files(spark, path, WATCHLIST)
    )


def _call_with_supported_kwargs(function: Callable, *args, **kwargs):
    """Call ``function``, passing only the ``kwargs`` that appear in its signature."""
    supported_params = inspect.signature(function).parameters
    return function(
        *args,
        **{name: value for name, value in kwargs.items() if name in supported_params},
    )


def _write_or_show(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.parquet(out)
    else:
        df.show(truncate=False)


def _print_report(store: MarketStore, signals_df: DataFrame) -> None:
    for signal, item_count in (
        signals_df.groupBy("signal").count().orderBy("signal").collect()
    ):
        print(f"{signal}: {item_count}")
    print("report:", *store.current().locations(refresh.BUY_REPORT))


@_command
def _init(store, source):
    """Create missing tables, loading and validating existing data."""
    print("created:", *setup.init_market_store(store, source))


@_command
def _refresh(
    store, pages, page_format, watchlist, as_of, percentile, buy_factor, wait, zone
):
    """Refresh watchlist items from page snapshots, then write the buy-or-wait report."""
    snapshots_df = read_snapshots(store.spark, pages, page_format)
    watchlist_df = _read_watchlist(store.spark, watchlist)
    rule = BuyRule(percentile, buy_factor)
    _print_report(
        store,
        refresh.refresh_and_advise(
            store, snapshots_df, watchlist_df, as_of, rule, wait=wait, zone=zone
        ),
    )


@_command
def _report(store, watchlist, as_of, percentile, buy_factor):
    """Write the buy-or-wait report without refreshing the tables."""
    watchlist_df = _read_watchlist(store.spark, watchlist)
    _print_report(
        store,
        refresh.write_buy_report(
            store, watchlist_df, as_of, BuyRule(percentile, buy_factor)
        ),
    )


@_command
def _load_deals(store, pages, page_format, zone):
    """Append new deals from all item page snapshots."""
    appended = page_load.load_page_deals(
        store, read_snapshots(store.spark, pages, page_format), zone
    )
    print("deals appended:", appended.row_count)


@_command
def _load_plain(store, pages, page_format, zone):
    """Append plain deals from item page snapshots, and update each item's quote and liquidity."""
    plain_refresh.refresh_with_liquidity(
        store, read_snapshots(store.spark, pages, page_format), zone
    )


@_command
def _register_items(store, pages, page_format, base_url):
    """Insert new items from catalog page snapshots."""
    items_df = catalog.register_catalog_items(
        store, read_snapshots(store.spark, pages, page_format), base_url
    )
    print("items inserted:", items_df.filter("inserted").count())


@_command
def _load_links(store, pages, page_format, base_url):
    """Insert new links from catalog page snapshots, and record conflicting item cards."""
    links_df = catalog.load_item_links(
        store, read_snapshots(store.spark, pages, page_format), base_url
    )
    print("links inserted:", links_df.filter("inserted").count())


@_command
def _log_quotes(store, pages, page_format, as_of):
    """Append the cheapest listing in each item page snapshot to the price log."""
    appended = quotes.log_quote_prices(
        store, read_snapshots(store.spark, pages, page_format), as_of
    )
    print("observations appended:", appended.row_count)


@_command
def _import_pages(store, pages):
    """Import page snapshots from a JSON Lines directory, quarantining malformed records."""
    print("pages stored:", imports.import_snapshot_files(store, pages).row_count)


@_command
def _update_quotes(store, rows):
    """Update each item with its latest price from a table of quote polls."""
    items_df = quotes.update_item_quotes(
        store, read_files(store.spark, rows, QUOTE_POLLS)
    )
    print("items updated:", items_df.filter("updated").count())


@_command
def _merge_items(store, rows):
    """Import a text export of another item table and upsert it, keeping each item's latest state."""
    export_df = read_files(store.spark, rows, ITEM_EXPORT)
    imports.import_item_export(store, export_df)
    print(
        "items changed:",
        imports.merge_item_export(store, export_df).filter("action != 'kept'").count(),
    )


@_command
def _migrate(store, rows):
    """Append sales from a deal table with the legacy schema."""
    appended = imports.migrate_legacy_deals(
        store, read_files(store.spark, rows, LEGACY_DEALS)
    )
    print("deals appended:", appended.row_count)


@_command
def _rebuild_tiers(store, scale):
    """Overwrite the rarity tier table."""
    tiers_df = read_files(store.spark, scale, COLOR_TIERS) if scale else None
    print("tiers:", upkeep.rebuild_color_tiers(store, tiers_df).row_count)


@_command
def _upkeep(store, as_of, days, key):
    """Repair colors, deduplicate, backfill names, quarantine items, expire the log and report rare items."""
    for metric, row_count in upkeep.run_store_upkeep(store, as_of, days, key).items():
        print(f"{metric}: {row_count}")


@_command
def _deduplicate(store, since, key):
    """Deduplicate deals, keeping the first stored record of each sale."""
    print("deals removed:", upkeep.deduplicate_deals(store, since, key).removed_rows)


@_command
def _expire(store, as_of, days):
    """Delete price observations older than the retention period."""
    print(
        "observations removed:",
        upkeep.expire_price_log(store, as_of, days).removed_rows,
    )


@_command
def _quarantine_deals(store):
    """Move deals with placeholder values or an unknown item to a quarantine table."""
    print("deals moved:", upkeep.quarantine_bad_deals(store).row_count)


@_command
def _summarize(store, since):
    """Rebuild the daily price bars, the price sketches and the Bloom filter of stored sales."""
    summaries.build_daily_price_bars(store, since)
    summaries.build_price_sketches(store, since)
    summaries.build_sale_filter(store)


@_command
def _compact(store, table):
    """Compact the small directories that frequent appends have left in a table."""
    print("rows:", upkeep.compact_table(store, STORED_TABLES[table]).row_count)


@_command
def _show(store, table, out):
    """Show or export a stored table."""
    _write_or_show(store.read(STORED_TABLES[table]), out)


@_command
def _status(store):
    """List each table's directories, and those no longer in use."""
    version = store.current()
    print("version:", version.number)
    for table, folders in [
        *sorted(version.folders.items()),
        ("unused", store.unused_folders()),
    ]:
        print(f"{table}:", *folders, sep="\n  ")


@_command
def _unused(store, grace):
    """Print the directories that are safe to delete even while jobs are running, one per line."""
    for folder in store.unused_folders(grace):
        print(folder)


@_command
def _stream(
    store,
    job,
    feeds,
    every,
    batch_bytes,
    final,
    watchlist,
    percentile,
    buy_factor,
    wait,
    zone,
    base_url,
    days,
):
    """Run a streaming job on directories of incoming Parquet files."""
    settings = {
        "rule": BuyRule(percentile, buy_factor),
        "wait": wait,
        "zone": zone,
        "base_url": base_url,
        "days": days,
    }
    if job == BuySignals.name:
        settings["watchlist"] = _read_watchlist(store.spark, watchlist)
    stream_job = _call_with_supported_kwargs(STREAM_JOBS[job], store, **settings)
    stream_job.start(
        *stream_job.read_feeds(*feeds, max_batch_bytes=batch_bytes), every=every
    ).awaitTermination()
    if final:
        stream_job.finish()


@_command
def _query(name, data, as_of, percentile, buy_factor, wait, zone, key, item, out):
    """Run a predefined read-only query."""
    settings = {
        "as_of": as_of,
        "percentile": percentile,
        "buy_factor": buy_factor,
        "wait": wait,
        "zone": zone,
    }
    settings |= {"key": key, **({"name": item} if item else {})}
    _write_or_show(
        _call_with_supported_kwargs(
            QUERIES[name], SparkSession.active(), data, **settings
        ),
        out,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotwatch", description="Auction-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for option in inspect.signature(function).parameters:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session()
    if "store" in options:
        options["store"] = MarketStore(spark, options["store"])
    COMMANDS[options.pop("command")](**options)
