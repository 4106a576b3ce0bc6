"""Test helpers for converting small tables between Python and Spark and inspecting query plans."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from rostermend.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Stop(Exception):
    """Raised to simulate a killed job."""


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, which may omit columns.

    ``schema`` is an input table name or a DDL column list.
    """
    fields = dict(field.split() for field in SCHEMAS.get(schema, schema).split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(fields, row, strict=True))
        for row in rows
    ]
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_multiset(rows):
    """Convert a DataFrame, Arrow table or iterable of rows to a multiset of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in values
    )


def column(df, col_name):
    """Return a column's values in ascending order, nulls first."""
    values = df.select(col_name).toArrow().column(0).to_pylist()
    return sorted(values, key=lambda value: (value is not None, value))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Run ``df`` and return the scanned row count. The plan must have one scan and no shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def capture_write_plans(monkeypatch):
    """Return a list that accumulates the physical plan of every subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
