"""Load catalog cards into the item and link tables. Loads are insert-only: existing rows are never updated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull, lit, when

from lotwatch.operators.items import select_new_cards
from lotwatch.operators.pages import BASE_URL, extract_catalog, is_complete_card
from lotwatch.plans.rejects import REJECTS, rejected
from lotwatch.session import cached
from lotwatch.sources.store import MarketStore
from lotwatch.sources.tables import ITEM_LINKS, ITEMS, Table

# Cards from the latest link load whose item id was already in use.
LINK_CONFLICTS = Table(
    "link_conflicts",
    {"page_id": "bigint", "card_pos": "int", **ITEM_LINKS.columns},
    key=("page_id", "card_pos"),
)


def rejected_cards(cards: DataFrame) -> DataFrame:
    """Return cards with a missing id or name, in the rejects table schema."""
    reason = when(isnull("item_id"), "no_item_id").when(isnull("name"), "no_name")
    return rejected(cards, reason, ["item_id", "name"], "card_pos")


def register_catalog_items(
    store: MarketStore, snapshots: DataFrame, base_url: str = BASE_URL
) -> DataFrame:
    """Insert an unpriced item for each new card URL. Returns the item table with new rows flagged ``inserted``."""
    with store.commit() as commit, cached(
        extract_catalog(snapshots, base_url)
    ) as cards:
        existing = commit.read(ITEMS)
        inserted = commit.append(ITEMS, select_new_cards(cards, existing, "item_url"))
        commit.append_missing(REJECTS, rejected_cards(cards))
    return _union_with_inserted_flag(existing, inserted.rows)


def load_item_links(
    store: MarketStore, snapshots: DataFrame, base_url: str = BASE_URL
) -> DataFrame:
    """Insert a link for each new card id and record the remaining complete cards as conflicts.

    Returns the link table with an ``inserted`` flag and the number of ``conflicts`` per id.
    """
    card_key = list(LINK_CONFLICTS.key)
    with store.commit() as commit, cached(
        extract_catalog(snapshots, base_url).filter(is_complete_card())
    ) as cards:
        existing = commit.read(ITEM_LINKS)
        new_cards = select_new_cards(cards, existing, "item_id")
        inserted = commit.append(ITEM_LINKS, new_cards)
        conflicts = commit.replace(
            LINK_CONFLICTS,
            cards.join(new_cards.select(*card_key), card_key, "left_anti"),
        )
    counts = conflicts.rows.groupBy("item_id").agg(count("*").alias("conflicts"))
    return (
        _union_with_inserted_flag(existing, inserted.rows)
        .join(counts, "item_id", "left")
        .fillna(0, "conflicts")
    )


def _union_with_inserted_flag(existing: DataFrame, inserted: DataFrame) -> DataFrame:
    return existing.withColumn("inserted", lit(False)).unionByName(
        inserted.withColumn("inserted", lit(True))
    )
