"""Bounded samples of labelled documents for classifier training."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, xxhash64

from lotwatch.session import reliable_checkpoint


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``doc_id, label`` row per id. Values other than 0 and 1 are ignored; conflicts resolve to 1."""
    cast_df = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_df = cast_df.filter(isnotnull("doc_id") & col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``doc_id, draw, label, class_size, text`` for at most ``max_documents`` documents, up to half per class.

    ``labels`` comes from ``get_binary_labels``. Documents with the lowest ``draw``, a hash of the id,
    are selected, so the sample does not depend on partitioning. ``class_size`` is the total number of
    labelled documents in the row's class. Duplicate ids resolve to the text that sorts first.
    """
    matched_labels_df = reliable_checkpoint(
        labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    hashed_df = matched_labels_df.withColumn("draw", xxhash64("doc_id"))
    class_sizes = dict(matched_labels_df.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        class_sample_df = (
            hashed_df.filter(col("label") == label)
            .orderBy("draw", "doc_id")
            .limit(max_documents // 2)
        )
        return class_sample_df.withColumn("class_size", lit(class_sizes.get(label, 0)))

    sample_df = reduce(DataFrame.union, map(sample_class, (0, 1)))
    texts_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    return texts_df.groupBy("doc_id", "draw", "label", "class_size").agg(
        F.min("text").alias("text")
    )
