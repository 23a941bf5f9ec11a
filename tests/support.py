"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from wardcast.definitions import build_sql_definition
from wardcast.ml.models import Boosting
from wardcast.operators.ordered import MIN_SLICE_ROWS_SETTING
from wardcast.session import create_small_dataframe
from wardcast.sources.folders import Location
from wardcast.sources.schemas import SCHEMAS

Rows = Sequence[Mapping[str, Any]]

FAST_BOOSTING_PARAMS = Boosting(rounds=4)

# Force large-scale plans on small tables: slice groups, disable broadcast joins and partition coalescing.
LARGE_SCALE_CONF = {
    MIN_SLICE_ROWS_SETTING: 12,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
}


def day(offset: float) -> datetime:
    """Return the UTC timestamp ``offset`` days after 2020-01-01."""
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(seconds=round(offset * 86_400))


def make_stay(
    stay_id: str,
    patient: str | None,
    start_day: float | None,
    stop_day: float | None,
    **overrides,
) -> dict:
    """Build an inpatient encounter row with start and stop times given as day offsets."""
    return {
        "encounter_id": stay_id,
        "patient_id": patient,
        "start_time": None if start_day is None else day(start_day),
        "stop_time": None if stop_day is None else day(stop_day),
        "encounterclass": "inpatient",
        **overrides,
    }


def table(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    return create_small_dataframe(spark, rows, schema)


def append_to_table(data_dir: Path | str, table_name: str, rows: Rows) -> Path:
    """Append a Parquet part file to an input table. Columns missing from a row are null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    # Spark ignores dot-prefixed files, so a running stream never reads a partially written file.
    temp_file = table_dir / ".draft"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])),
        temp_file,
    )
    return temp_file.rename(part_file)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for name in SCHEMAS:
        append_to_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


@contextmanager
def stopping(after_writes: int) -> Iterator[None]:
    """Simulate a crash: let the enclosed job publish ``after_writes`` versions, then fail before the next."""
    publish, attempts = Location.create_json, count()

    def publish_or_fail(marker: Location, content: Any) -> None:
        if next(attempts) >= after_writes:
            raise OSError("power cut")
        publish(marker, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Location, "create_json", publish_or_fail)
        yield


def pairwise_auc(scores: ArrayLike, labels: ArrayLike) -> float:
    """Compute ROC-AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    return (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result."""
    return run_duckdb_query(build_sql_definition(name), data_dir)


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timestamps in UTC."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def collect_by_key(df: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping the first column to the second, or to a tuple if there are several value columns."""
    rows = collect_tuples(df.select(*columns))
    values_by_key = {
        key: values[0] if len(values) == 1 else tuple(values) for key, *values in rows
    }
    assert len(values_by_key) == len(rows), f"{columns[0]} is not unique"
    return values_by_key


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    is_arrow = isinstance(expected, pa.Table)
    schema = from_arrow_schema(expected.schema) if is_arrow else expected.schema
    assert actual.schema.simpleString() == schema.simpleString()
    actual_rows, expected_rows = (
        sorted(collect_tuples(data), key=_sort_key) for data in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _values_match(left, right)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact_values,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other
