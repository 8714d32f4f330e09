"""Console output for streaming queries."""

from pyspark.sql import DataFrame


def print_batch(batch_df: DataFrame, batch_id: int, num_rows: int = 20) -> None:
    """Print the first rows of a micro-batch. Unlike Spark's console sink, this doesn't collect the whole batch."""
    print(f"Batch {batch_id}")
    batch_df.show(num_rows)
