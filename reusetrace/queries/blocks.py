"""Shared constants and column naming for block traces, whose keys are block addresses."""

from pyspark.sql import DataFrame

# Timeline window size in time steps, and the minimum number of sequential accesses in a scan.
WINDOW = 1000
MIN_SCAN_LENGTH = 32


def rename_key_columns(df: DataFrame) -> DataFrame:
    """Rename ``key`` to ``block_id``, ``n_keys`` to ``n_blocks`` and so on."""
    return df.toDF(
        *[
            "block_id" if name == "key" else name.replace("key", "block")
            for name in df.columns
        ]
    )
