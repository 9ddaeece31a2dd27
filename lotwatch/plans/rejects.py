"""The dead-letter table shared by all loaders for rejected pages, rows and cards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, to_json

from lotwatch.sources.tables import Table

WHOLE_PAGE_POSITION = -1

# ``position`` locates the row or card on its page, and ``content`` holds its raw text fields as JSON.
REJECTS = Table(
    "rejects",
    {
        "page_id": "bigint",
        "position": "int",
        "reason": "string",
        "item_url": "string",
        "fetched_at": "timestamp",
        "content": "string",
    },
    key=("page_id", "position", "reason"),
    required=("page_id", "position", "reason"),
)


def rejected(
    df: DataFrame,
    reason: Column,
    content_columns: list[str],
    position_column: str | None = None,
) -> DataFrame:
    """Return the rows with a non-null ``reason``, projected to the rejects table schema."""
    return df.select(
        "page_id",
        (col(position_column) if position_column else lit(WHOLE_PAGE_POSITION)).alias(
            "position"
        ),
        reason.alias("reason"),
        "item_url",
        "fetched_at",
        to_json(struct(*content_columns)).alias("content"),
    ).filter(isnotnull("reason"))
