"""Approximate queries using sketches whose size is bounded regardless of the number of input deals."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    percentile_approx,
    pmod,
    unix_date,
    xxhash64,
)

from lotwatch.functions.times import utc_date
from lotwatch.operators.deals import genuine_deals, with_unit_prices

# Rank error of at most 1/1000.
PERCENTILE_ACCURACY = 1000
# KLL sketches of about 20 KB at most, with a rank error near 0.35%.
KLL_SIZE = 800
# HyperLogLog sketches of 2^17 registers, with a standard error near 0.3%.
HLL_LOG_SIZE = 17
# A split-block Bloom filter of 512-bit blocks: 13 bits per sale, and about 0.3% false positives.
FILTER_WORDS = [f"word_{index}" for index in range(8)]
SALES_PER_BLOCK = 40


def estimate_percentile_prices(
    deals: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each item's ``deal_count`` and one approximate unit price percentile per entry in ``quantiles``."""
    estimates = percentile_approx(
        "unit_price", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        with_unit_prices(deals)
        .groupBy("item_url")
        .agg(count("*").alias("deal_count"), estimates.alias("estimates"))
        .select("item_url", "deal_count", *_alias_estimates(quantiles))
    )


def daily_price_sketches(deals: DataFrame) -> DataFrame:
    """Build a mergeable KLL ``sketch`` of unit prices from valid deals, per item and UTC date."""
    by_day = genuine_deals(deals).groupBy(
        "item_url", utc_date("deal_ts").alias("deal_date")
    )
    return by_day.agg(
        count("*").alias("deal_count"),
        kll_sketch_agg_double("unit_price", KLL_SIZE).alias("sketch"),
    )


def trailing_sketch_quantiles(
    sketches: DataFrame, quantiles: Mapping[str, float], window_days: int = 7
) -> DataFrame:
    """Estimate ``quantiles`` over a trailing window of ``window_days`` days ending on each daily sketch's date."""
    window = (
        Window.partitionBy("item_url")
        .orderBy(unix_date("deal_date"))
        .rangeBetween(1 - window_days, 0)
    )
    merged_sketch = kll_merge_agg_double("sketch", KLL_SIZE).over(window)
    estimates = kll_sketch_get_quantile_double(
        merged_sketch, lit(list(quantiles.values()))
    )
    trailing_stats = sketches.withColumns(
        {"deal_count": F.sum("deal_count").over(window), "estimates": estimates}
    )
    return trailing_stats.select(
        "item_url", "deal_date", "deal_count", *_alias_estimates(quantiles)
    )


def _alias_estimates(quantiles: Mapping[str, float]) -> list[Column]:
    return [col("estimates")[index].alias(name) for index, name in enumerate(quantiles)]


def _sale_hash(*salts: Column) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so equal prices have the same hash.
    return xxhash64("item_url", "deal_ts", col("price") + 0.0, *salts)


def approx_distinct_deals(deals: DataFrame) -> DataFrame:
    """Count stored rows and estimate distinct sales and items, per UTC date and overall (``all``)."""
    daily_sketches = deals.groupBy(utc_date("deal_ts").alias("day")).agg(
        count("*").alias("rows"),
        hll_sketch_agg(_sale_hash(), HLL_LOG_SIZE).alias("sales"),
        hll_sketch_agg(xxhash64("item_url"), HLL_LOG_SIZE).alias("items"),
    )

    row_count = coalesce(F.sum("rows"), lit(0))
    measures = [
        row_count.alias("stored_rows"),
        least(hll_sketch_estimate(hll_union_agg("sales")), row_count).alias(
            "distinct_deals"
        ),
        least(hll_sketch_estimate(hll_union_agg("items")), row_count).alias(
            "distinct_items"
        ),
    ]
    daily_counts = (
        daily_sketches.groupBy("day")
        .agg(*measures)
        .withColumn("day", col("day").cast("string"))
    )
    return daily_sketches.agg(lit("all").alias("period"), *measures).union(daily_counts)


def bloom_filter_block_count(num_sales: int) -> int:
    """Return the number of Bloom filter blocks needed for ``num_sales`` sales."""
    return num_sales // SALES_PER_BLOCK + 1


def _with_bloom_filter_address(sales: DataFrame, num_blocks: int) -> DataFrame:
    return sales.withColumns(
        {"block": pmod(_sale_hash(), lit(num_blocks)), "_bits": _sale_hash(lit("bits"))}
    )


def _word_masks() -> dict[str, Column]:
    """Return a single-bit mask for each word in a sale's block, using six hash bits per word as the bit position."""
    return {
        word: expr(f"shiftleft(1L, int(shiftright(_bits, {6 * index}) & 63))")
        for index, word in enumerate(FILTER_WORDS)
    }


def build_sale_bloom_filter(deals: DataFrame, num_blocks: int) -> DataFrame:
    """Build a Bloom filter of stored sales as a DataFrame of blocks, so it never has to fit on one machine."""
    hashed_deals = _with_bloom_filter_address(deals, num_blocks)
    return hashed_deals.groupBy("block").agg(
        *(bit_or(mask).alias(word) for word, mask in _word_masks().items())
    )


def probe_sale_bloom_filter(
    incoming: DataFrame, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add the Bloom filter membership flag ``maybe_stored``. False positives are possible; false negatives are not."""
    all_bits_set = reduce(
        and_, (col(word).bitwiseAND(mask) != 0 for word, mask in _word_masks().items())
    )
    joined = _with_bloom_filter_address(incoming, num_blocks).join(
        bloom_filter, "block", "left"
    )
    return joined.select(
        *incoming.columns, coalesce(all_bits_set, lit(False)).alias("maybe_stored")
    )
