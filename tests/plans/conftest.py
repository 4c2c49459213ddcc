import pandas as pd
import pytest
from pyspark.sql import DataFrame

from ledgerlake.plans.layers import open_layers
from ledgerlake.sources.scratch import materialize
from tests.data_folders import get_sample_folder


@pytest.fixture(scope="session")
def fact(spark) -> DataFrame:
    """Return a fact table large enough to evaluate estimates and models."""
    return materialize(open_layers(spark, get_sample_folder("sf0.01")).fact)
