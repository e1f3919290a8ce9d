"""Typed scans of the raw tables.

A scan reads the file's own Parquet schema (forcing a read schema fails on
files whose physical types differ, for example INT32 under a declared bigint),
checks that every column a report needs is present and readable as its
declared type, and then projects casts to the declared types. Columns are
matched without regard to case and come out under their declared names.

Nothing is read at scan time beyond the file footers: the projection is lazy,
so Spark prunes unused columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from martwright.functions.dates import to_date_column
from martwright.schemas import RAW_BY_NAME, RAW_TABLES, RawTable


class SchemaMismatch(ValueError):
    """A stored table lacks a required column or stores it with an unreadable type."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_DATE_LIKE = (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)


def readable(stored: T.DataType, declared: T.DataType, *, date_text: bool = False) -> bool:
    """Whether a stored type converts to the declared type without loss.

    A column stored with the null type (all values null, no physical type)
    reads as nulls of any declared type.
    """
    if isinstance(stored, T.NullType):
        return True
    if date_text:
        return isinstance(stored, _DATE_LIKE)
    if isinstance(declared, T.LongType):
        return isinstance(stored, _INTEGRAL)
    if isinstance(declared, T.IntegerType):
        return isinstance(stored, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(declared, T.DoubleType):
        return isinstance(stored, _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType))
    if isinstance(declared, T.StringType):
        return isinstance(stored, (T.StringType, T.VarcharType, T.CharType))
    return stored == declared


def _locate(spark: SparkSession, root: str, name: str) -> tuple[str, DataFrame]:
    root = root.rstrip("/")
    last_error: Exception | None = None
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        try:
            return candidate, spark.read.parquet(candidate)
        except AnalysisException as err:
            last_error = err
    raise FileNotFoundError(f"no table {name!r} under {root!r}") from last_error


def table_location(spark: SparkSession, root: str, name: str) -> str:
    """The stored location of table ``name`` under ``root``.

    A table may be stored as a single ``{name}.parquet`` file or as a folder
    ``{name}``; the root may be any URI the cluster's file systems can reach.
    """
    return _locate(spark, root, name)[0]


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root`` as stored: its own names and types, nothing cast.

    Only file listings and footers are read here.
    """
    return _locate(spark, root, name)[1]


def _stored_fields(df: DataFrame) -> dict[str, T.StructField]:
    return {f.name.lower(): f for f in df.schema.fields}


def check_required(df: DataFrame, table: RawTable, required: tuple[str, ...] | None = None) -> None:
    """Raise :class:`SchemaMismatch` unless every required column is present and readable."""
    stored = _stored_fields(df)
    problems = []
    for name in table.required if required is None else required:
        field = stored.get(name.lower())
        if field is None:
            problems.append(f"{name} is missing")
        elif not readable(field.dataType, table.type_of(name), date_text=name in table.date_columns):
            problems.append(f"{name} is stored as {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table.name}: " + "; ".join(problems))


def typed(df: DataFrame, table: RawTable, *, parse_dates: bool = True, strict: bool = True) -> DataFrame:
    """Project a stored table onto its declared schema.

    Required columns must be present and readable. Optional columns that are
    absent come out as typed nulls; optional columns stored with an unreadable
    type are an error too, since silently nulling data would hide it; unless
    ``strict``, they are left out instead, so only a job that uses one fails. Date
    columns become dates (invalid texts give null) unless ``parse_dates`` is
    false, in which case they stay as stored text.
    """
    check_required(df, table)
    stored = _stored_fields(df)
    out: list[Column] = []
    for name, declared in table.columns:
        field = stored.get(name.lower())
        is_date = name in table.date_columns
        if field is None:
            target = T.DateType() if (is_date and parse_dates) else declared
            out.append(F.lit(None).cast(target).alias(name))
            continue
        if not readable(field.dataType, declared, date_text=is_date):
            if not strict:
                continue
            raise SchemaMismatch(f"{table.name}: {name} is stored as {field.dataType.simpleString()}")
        src = F.col(f"`{field.name}`")
        if is_date and parse_dates:
            out.append(to_date_column(src, field.dataType).alias(name))
        elif is_date and isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            out.append(src.cast(T.DateType()).cast(T.StringType()).alias(name))
        elif is_date:
            out.append(src.cast(T.StringType()).alias(name))
        else:
            out.append(src.cast(declared).alias(name))
    return df.select(*out)


def scan(spark: SparkSession, root: str, name: str, *, parse_dates: bool = True, strict: bool = True) -> DataFrame:
    """Typed scan of raw table ``name`` (for example ``raw_orders``) under ``root``.

    Fails before any data is read when a required column is missing or
    mistyped. ``root`` may be a local folder or any Hadoop URI (``file://``,
    ``s3a://``, ``abfss://``...); access settings come from the session.
    """
    table = RAW_BY_NAME[name]
    return typed(read_stored(spark, root, name), table, parse_dates=parse_dates, strict=strict)


def scan_lineitem(spark: SparkSession, root: str) -> DataFrame:
    """Order lines, with ship, commit and receipt dates parsed."""
    return scan(spark, root, "raw_lineitem")


def scan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders, with the order date parsed."""
    return scan(spark, root, "raw_orders")


def scan_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer records; repeated keys and rows kept."""
    return scan(spark, root, "raw_customer")


def scan_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Supplier records; repeated keys and rows kept."""
    return scan(spark, root, "raw_supplier")


def scan_part(spark: SparkSession, root: str) -> DataFrame:
    """Parts."""
    return scan(spark, root, "raw_part")


def scan_partsupp(spark: SparkSession, root: str) -> DataFrame:
    """Offers: one row per part offered by a supplier."""
    return scan(spark, root, "raw_partsupp")


def scan_nation(spark: SparkSession, root: str) -> DataFrame:
    """Nations."""
    return scan(spark, root, "raw_nation")


def scan_region(spark: SparkSession, root: str) -> DataFrame:
    """Regions."""
    return scan(spark, root, "raw_region")


def scan_lake_uri(spark: SparkSession, root_uri: str, name: str) -> DataFrame:
    """A raw table under a data-lake root URI, typed exactly as its ordinary scan."""
    return scan(spark, root_uri, name)


def required_columns_report(spark: SparkSession, root: str) -> DataFrame:
    """For every column a report needs: whether the raw table stores it, and as what.

    Reads only the stored schemas (file footers, all tables at once), so it is
    safe to run before any write. Types use lower-case SQL spelling; null when
    the column is absent.
    """
    def stored_fields(table: RawTable) -> dict[str, T.StructField]:
        try:
            return _stored_fields(read_stored(spark, root, table.name))
        except FileNotFoundError:
            return {}

    tables = list(RAW_TABLES)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        stored_by_table = list(pool.map(stored_fields, tables))
    rows = []
    for table, stored in zip(tables, stored_by_table):
        for column in table.required:
            field = stored.get(column.lower())
            rows.append((table.name, column, field is not None,
                         None if field is None else field.dataType.simpleString()))
    schema = "table_name string, column_name string, present boolean, stored_type string"
    return spark.createDataFrame(rows, schema)
