"""Layouts, validation and strict parsing for the source system's five CSV export file types.

Spark's CSV reader is lenient: it accepts stray quotes and parses ``1e3`` as a number. The load
must reject such lines and leave all other text unchanged. Each line is therefore validated
against a single regex for its layout, and only valid lines are split and cast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from wardcast.sources.schemas import CLINICAL_TABLES, SCHEMAS


@dataclass(frozen=True)
class CsvLayout:
    """A table's CSV layout. Fields map to their lowercase names unless listed in ``renamed``."""

    table: str
    header: str
    renamed: dict[str, str] = field(default_factory=dict)

    @property
    def fields(self) -> list[str]:
        return self.header.split(",")

    @property
    def positions(self) -> dict[str, int]:
        """The source field index of each table column. Unmapped fields are dropped."""
        column_names = [self.renamed.get(name, name.lower()) for name in self.fields]
        return {
            column: column_names.index(column) for column in SCHEMAS[self.table].names
        }

    @property
    def types(self) -> list[DataType]:
        """The data type of each field. Unmapped fields are treated as strings."""
        type_map = {
            self.positions[column.name]: column.dataType
            for column in SCHEMAS[self.table]
        }
        return [
            type_map.get(position, StringType()) for position in range(len(self.fields))
        ]


_FOREIGN_KEY_RENAMES = {"PATIENT": "patient_id", "ENCOUNTER": "encounter_id"}
_PERIOD_RENAMES = {"START": "start_date", "STOP": "stop_date"}

# Export file layouts, keyed by target table.
LAYOUTS = {
    layout.table: layout
    for layout in (
        CsvLayout(
            "patients",
            "Id,BIRTHDATE,DEATHDATE,RECORD_NO,RACE,ETHNICITY,GENDER,CITY,COUNTY,"
            "HEALTHCARE_EXPENSES,HEALTHCARE_COVERAGE",
            {"Id": "patient_id"},
        ),
        CsvLayout(
            "encounters",
            "Id,START,STOP,PATIENT,ORGANIZATION,PROVIDER,PAYER,ENCOUNTERCLASS,CODE,DESCRIPTION,"
            "BASE_ENCOUNTER_COST,TOTAL_CLAIM_COST,PAYER_COVERAGE,REASONCODE,REASONDESCRIPTION",
            {
                "Id": "encounter_id",
                "START": "start_time",
                "STOP": "stop_time",
                **_FOREIGN_KEY_RENAMES,
            },
        ),
        CsvLayout(
            "conditions",
            "START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION",
            _PERIOD_RENAMES | _FOREIGN_KEY_RENAMES,
        ),
        CsvLayout(
            "observations",
            "DATE,PATIENT,ENCOUNTER,CATEGORY,CODE,DESCRIPTION,VALUE,UNITS,TYPE",
            {
                "DATE": "observed_at",
                "VALUE": "value_text",
                "TYPE": "value_type",
                **_FOREIGN_KEY_RENAMES,
            },
        ),
        CsvLayout(
            "medications",
            "START,STOP,PATIENT,PAYER,ENCOUNTER,CODE,DESCRIPTION,BASE_COST,PAYER_COVERAGE,"
            "DISPENSES,TOTALCOST,REASONCODE,REASONDESCRIPTION",
            _PERIOD_RENAMES | _FOREIGN_KEY_RENAMES,
        ),
    )
}

# Strings treated as null, and the regex that fields of each data type must match.
NULL_MARKERS = ("", "NaN")
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_DAY_OF_ANY_YEAR = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_DAY = rf"(?!0000)(?:\d{{4}}-(?:{_DAY_OF_ANY_YEAR})|(?:{_LEAP_YEAR})-02-29)"
_TYPE_PATTERNS: dict[DataType, str] = {
    DateType(): _DAY,
    TimestampType(): _DAY + r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ",
    LongType(): r"-?\d++",
    DoubleType(): r"-?\d++(?:\.\d++)?",
}

# Patterns for quoted and unquoted fields. Possessive quantifiers keep matching linear-time and
# prevent stack overflows on long notes.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_BARE_TEXT = r'[^",]*+'
_ANY_FIELD = f'(?>"{_QUOTED_TEXT}"|{_BARE_TEXT})'
_CAPTURED_FIELD = f'"?+((?<="){_QUOTED_TEXT}|{_BARE_TEXT})"?+'


def records(lines_df: DataFrame, tables: Sequence[str] = CLINICAL_TABLES) -> DataFrame:
    """Filter batch or streaming lines to ``tables``, dropping null, empty and header lines.

    Adds a ``well_formed`` column, which is false if a line has the wrong field count, invalid
    quoting, or a mapped field that is not valid for its data type.
    """
    header = _dispatch_by_layout(tables, lambda layout: repr(layout.header))
    records_df = lines_df.filter(
        F.col("target_table").isin(*tables) & ~F.col("line_text").isin("", header)
    )
    return records_df.withColumn(
        "well_formed", _dispatch_by_layout(tables, _is_well_formed)
    )


def extract_column_text(column: str, tables: Sequence[str] = CLINICAL_TABLES) -> Column:
    """Extract a column's text from a well-formed line, or null if its table lacks the column."""
    matching_tables = [table for table in tables if column in SCHEMAS[table].names]
    return _dispatch_by_layout(
        matching_tables, lambda layout: _extract_field_sql(layout.positions[column])
    )


def parse_typed_rows(
    lines_df: DataFrame, table: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse well-formed lines into ``table`` rows, prepending the input columns in ``keep``."""
    line = F.col("line_text")
    positions = LAYOUTS[table].positions
    unquoted = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CAPTURED_FIELD + ","), 1
    )
    fields = F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))
    column_exprs = [
        f"{_value(f'get(fields, {positions[column.name]})', column.dataType)} as {column.name}"
        for column in SCHEMAS[table]
    ]
    table_lines_df = lines_df.filter(F.col("target_table") == table)
    return table_lines_df.withColumn("fields", fields).selectExpr(*keep, *column_exprs)


def _dispatch_by_layout(
    tables: Sequence[str], build_sql: Callable[[CsvLayout], str]
) -> Column:
    """Build a CASE expression on ``target_table`` with one branch per layout."""
    cases = " ".join(
        f"when '{table}' then {build_sql(LAYOUTS[table])}" for table in tables
    )
    return F.expr(f"case target_table {cases} end")


def _is_well_formed(layout: CsvLayout) -> str:
    pattern = ",".join(map(_field_pattern, layout.types))
    checks = [rf"line_text rlike r'\A{pattern}\z'"]
    for position, data_type in enumerate(layout.types):
        if data_type == LongType():
            checks.append(
                f"try_cast(nvl({_extract_field_sql(position)}, '0') as bigint) is not null"
            )
    return " and ".join(checks)


def _field_pattern(data_type: DataType) -> str:
    if data_type not in _TYPE_PATTERNS:
        return _ANY_FIELD
    value_pattern = "|".join([_TYPE_PATTERNS[data_type], *NULL_MARKERS])
    return f'(?:{value_pattern}|"(?:{value_pattern})")'


def _extract_field_sql(position: int) -> str:
    """Build SQL to extract a field. The regex excludes null markers, so one pass is enough."""
    null_pattern = "|".join(NULL_MARKERS)
    not_null_lookahead = rf'(?!(?:{null_pattern}|"(?:{null_pattern})")(?:,|\z))'
    pattern = rf"\A(?:{_ANY_FIELD},){{{position}}}{not_null_lookahead}{_CAPTURED_FIELD}"
    return _cast_field_sql(
        f"get(regexp_extract_all(line_text, r'{pattern}'), 0)", StringType()
    )


def _value(expr: str, data_type: DataType) -> str:
    """Build SQL that casts an unquoted field expression, mapping null markers to null."""
    return f"case when {expr} not in {NULL_MARKERS} then {_cast_field_sql(expr, data_type)} end"


def _cast_field_sql(expr: str, data_type: DataType) -> str:
    if data_type in _TYPE_PATTERNS:
        return f"try_cast({expr} as {data_type.simpleString()})"
    return f"""replace({expr}, '""', '"')"""
