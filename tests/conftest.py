import glob
import math
import os
import decimal
import datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

from millrace.config import apply_recommended_conf


def data_dir(scale: str) -> str:
    """Folder of one sample of the test tables; the parent comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("millrace-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(session)
    yield session


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def same_rows(spark_rows, duck_rows) -> bool:
    """Order-insensitive equality of two row lists; floats compare with a tolerance."""
    def key(r):
        return repr(tuple(None if isinstance(x, float) else x for x in r))

    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                if not math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif p != q:
                return False
    return True
