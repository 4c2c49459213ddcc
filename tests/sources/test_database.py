"""Test the JDBC source against Spark's embedded in-memory Derby database, which needs no server or open port."""

import pytest
from ledgerlake.sources.database import Database
from tests.comparison import collect_values

JDBC_URL = "jdbc:derby:memory:crm"


@pytest.fixture(scope="module", autouse=True)
def accounts(spark):
    updated_at_expr = "IF(id = 9, NULL, TIMESTAMP'2024-01-01 00:00:00Z' + make_dt_interval(0, INT(id))) AS UPDATED_AT"
    spark.range(10, numPartitions=1).selectExpr("id AS ID", updated_at_expr).write.jdbc(
        f"{JDBC_URL};create=true", "accounts"
    )


@pytest.mark.parametrize("column", ["ID", "UPDATED_AT"])
def test_partitioned_read_returns_all_rows(spark, column):
    df = Database(JDBC_URL, split_columns={"accounts": column}, connections=3).read(
        spark, "accounts"
    )
    assert df.rdd.getNumPartitions() == 3
    assert collect_values(df, "ID") == list(range(10))


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="not a table or column name"):
        Database(JDBC_URL).read(spark, "(SELECT * FROM accounts) t")


def test_repr_omits_credentials():
    # The password is a dummy test value.
    assert "sesame" not in repr(
        Database("jdbc:x;password=sesame", {"password": "sesame"})
    )
