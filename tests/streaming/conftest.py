from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.sources.inputs import stream_input


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Return a helper that appends input rows, restarts a job from its checkpoint and waits for it to finish."""

    def run(
        start: Callable[..., StreamingQuery],
        df: DataFrame | None,
        input_name: str = "txn_events",
    ) -> None:
        if df is not None:
            df.write.mode("append").parquet(f"{tmp_path}/{input_name}.parquet")
        start(lake, stream_input(spark, str(tmp_path), input_name)).awaitTermination()

    return run
