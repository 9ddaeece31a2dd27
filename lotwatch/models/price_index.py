"""Daily market price index, estimated as the date effects of a two-way (item and date) fixed-effects model.

Item effects are eliminated by demeaning each item's log prices. This leaves one normal equation
per date, whose coefficients Spark aggregates over all items. The size of the system depends on the
number of dates, not on the number of items or deals.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, log, struct, unix_date

from lotwatch.operators.deals import genuine_deals
from lotwatch.operators.price_history import day_prices

BASE_LEVEL = 100.0


def market_price_index(deals: DataFrame) -> DataFrame:
    """Compute the ``price_index`` for each date, using the date with the most items as the base.

    The index is null for dates not connected to the base date, directly or transitively, by shared items.
    """
    terms = (
        day_prices(genuine_deals(deals), 0.5)
        .groupBy("item_url")
        .agg(
            collect_list(struct(unix_date("deal_date"), log("day_price"))).alias("days")
        )
        .select("days")
        .mapInArrow(
            _compute_equation_terms,
            "day int, other_day int, overlap double, items bigint, excess double",
        )
        .groupBy("day", "other_day")
        .agg(*(F.sum(term).alias(term) for term in ("overlap", "items", "excess")))
    )
    return deals.sparkSession.createDataFrame(_solve_price_index(terms.toArrow()))


def _compute_equation_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial normal-equation terms for each batch, using one product of its item-by-date matrix."""
    for batch in batches:
        item_idx = batch["days"].value_parent_indices().to_numpy()
        day, log_price = (
            field.to_numpy() for field in batch["days"].flatten().flatten()
        )
        days, day_idx = np.unique(day, return_inverse=True)
        incidence = np.zeros((len(batch), len(days)))
        incidence[item_idx, day_idx] = 1
        day_counts = incidence.sum(axis=1)
        overlap = (incidence.T / day_counts) @ incidence
        excess = np.bincount(
            day_idx,
            log_price - (np.bincount(item_idx, log_price) / day_counts)[item_idx],
        )

        row_idx, col_idx = overlap.nonzero()
        is_diagonal = row_idx == col_idx
        yield pa.record_batch(
            {
                "day": days[row_idx],
                "other_day": days[col_idx],
                "overlap": overlap[row_idx, col_idx],
                "items": np.bincount(day_idx)[row_idx] * is_diagonal,
                "excess": excess[row_idx] * is_diagonal,
            }
        )


def _solve_price_index(terms: pa.Table) -> pa.Table:
    days, row_idx = np.unique(terms["day"].to_numpy(), return_inverse=True)
    overlap = np.zeros((len(days), len(days)))
    overlap[row_idx, np.searchsorted(days, terms["other_day"].to_numpy())] = terms[
        "overlap"
    ].to_numpy()
    item_counts, excess = (
        np.bincount(row_idx, terms[name].to_numpy()) for name in ("items", "excess")
    )

    log_levels = np.full(len(days), np.nan)
    if len(days):
        base_idx = item_counts.argmax()
        solve_mask = _find_reachable_dates(overlap > 0, base_idx)
        solve_mask[base_idx], log_levels[base_idx] = False, 0
        log_levels[solve_mask] = np.linalg.solve(
            (np.diag(item_counts) - overlap)[np.ix_(solve_mask, solve_mask)],
            excess[solve_mask],
        )
    return pa.table(
        {
            "deal_date": pa.array(days, pa.date32()),
            "item_count": item_counts.astype(np.int64),
            "price_index": pa.array(
                BASE_LEVEL * np.exp(log_levels), mask=np.isnan(log_levels)
            ),
        }
    )


def _find_reachable_dates(adjacency: np.ndarray, start: int) -> np.ndarray:
    """Return a boolean mask of the dates reachable from ``start``, using breadth-first search."""
    visited = frontier = adjacency[start].copy()
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    return visited
