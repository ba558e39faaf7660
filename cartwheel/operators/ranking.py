"""Top-N ranking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct


def get_top_n(
    df: DataFrame, n: int, order_by: list[Column], rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order_by`` order, numbered from 1 in ``rank_col``.

    Each task emits only its local top rows, which avoids a global sort.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    sorted_rows = sort_array(
        collect_list(struct(struct(*order_by).alias("order"), struct("*").alias("row")))
    )
    ranked = top_rows.agg(sorted_rows.alias("rows")).select(posexplode("rows"))
    return ranked.select((col("pos") + 1).alias(rank_col), "col.row.*")
