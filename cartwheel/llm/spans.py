"""Merge overlapping spans within a document."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, count_if, lit


def merge_spans(
    spans: DataFrame, start_col: str, end_col: str, *extra_aggs: Column
) -> DataFrame:
    """Merge overlapping or adjacent spans per ``document``, computing ``extra_aggs`` for each merged span.

    Rows are deduplicated first, so repeated documents do not inflate the window partition that a task holds.
    """
    window = Window.partitionBy("document").orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("opens", coalesce(col(start_col) > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy("document", "run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *extra_aggs
        )
        .drop("run")
    )


def total_span_length(
    spans: Column | str, start_field: str = "start", end_field: str = "end"
) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span[end_field] - span[start_field],
    )
