"""Opening the survey tables with declared schemas.

``load_tables`` compares a table's own columns with the declared ones, so a missing required column or
a column whose values do not take the declared type unchanged stops the job with an error naming
table and column, before any analysis runs. Parquet and ORC data is then read with the declared
schema, so in a folder whose files were written before and after an optional column appeared, each
file supplies the columns it has. Values of text formats (CSV with a header, JSON) are read as text and
checked in one pass. Rows are never filtered, deduplicated or altered.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from habitscope.sources.schema import ALL_TABLES, OPTIONAL_COLUMNS, SCHEMAS, required_columns

SELF_DESCRIBING = ("parquet", "orc")

# Physical types that widen to the declared type without loss.
_WIDENS = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.ShortType(), T.ByteType(), T.BooleanType()),
    T.DoubleType(): (T.FloatType(), T.IntegerType(), T.LongType(), T.ShortType(), T.ByteType()),
    T.TimestampType(): (T.TimestampNTZType(), T.DateType()),
}


class SchemaError(ValueError):
    """A table lacks a required column, or holds values that cannot take the declared type."""


class Tables:
    """The eight survey tables as DataFrames with the declared column types.

    Tables are opened (and schema-checked) on first use, so an analysis touches only the files it
    reads. ``missing_optional`` lists, per opened table, its absent optional columns.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, format: str = "parquet",
                 suffix: str | None = None, names=ALL_TABLES, frames: dict[str, DataFrame] | None = None,
                 register: bool = True, **options: str):
        self.spark, self.path, self.format, self.suffix, self.options = spark, path, format, suffix, options
        self.names = tuple(frames) if frames is not None else tuple(names)
        self.frames: dict[str, DataFrame] = dict(frames or {})
        self.missing_optional: dict[str, list[str]] = {}
        self.register_views = register

    @classmethod
    def of(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        """Wrap DataFrames already in memory (for example in tests), cast to the declared schemas."""
        t = cls(spark, frames={}, register=False)
        for name, df in frames.items():
            cols = []
            for f in SCHEMAS[name].fields:
                if f.name in df.columns:
                    cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
                else:
                    cols.append(F.lit(None).cast(f.dataType).alias(f.name))
                    if f.name in OPTIONAL_COLUMNS.get(name, ()):
                        t.missing_optional.setdefault(name, []).append(f.name)
            t.frames[name] = df.select(*cols)
        t.names = tuple(t.frames)
        return t

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.path is None or name not in self.names:
                raise KeyError(name)
            df, absent = load_table(self.spark, self.path, name, self.format, self.suffix, **self.options)
            if absent:
                self.missing_optional[name] = absent
            if self.register_views:
                df.createOrReplaceTempView(name)
            self.frames[name] = df
        return self.frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        return self[name]

    def load_all(self) -> "Tables":
        for name in self.names:
            self[name]
        return self

    def require(self, table: str, *columns: str) -> None:
        """Raise a clear error when an analysis needs an optional column the input lacks."""
        self[table]
        absent = [c for c in columns if c in self.missing_optional.get(table, [])]
        if absent:
            raise SchemaError(f"table {table} has no column {', '.join(absent)}, which this analysis needs")


def table_location(path: str, name: str, format: str = "parquet", suffix: str | None = None) -> str:
    return f"{path.rstrip('/')}/{name}{f'.{format}' if suffix is None else suffix}"


def _check_types(df: DataFrame, table: str, declared: T.StructType) -> None:
    """Raise an error if a column holds values that do not take the declared type unchanged. All columns
    that need it are checked in one pass."""
    lost = {}
    for f in declared.fields:
        actual = df.schema[f.name].dataType if f.name in df.columns else f.dataType
        if actual == f.dataType or actual in _WIDENS.get(f.dataType, ()):
            continue
        value, error = F.col(f.name), f"table {table} column {f.name}: values of type {actual.simpleString()} cannot be read as {f.dataType.simpleString()}"
        try:
            read = value.try_cast(f.dataType)
            changed = F.lit(False) if isinstance(actual, T.StringType) else read.try_cast(actual) != value
            bad = value.isNotNull() & (read.isNull() | changed)
            df.select(bad)
        except AnalysisException as exc:
            raise SchemaError(error) from exc
        lost[error] = F.coalesce(F.bool_or(bad), F.lit(False))
    found = df.agg(*lost.values()).first() if lost else ()
    for error, bad in zip(lost, found):
        if bad:
            raise SchemaError(error)


def _check_every_file(spark: SparkSession, raw: DataFrame, name: str) -> None:
    """Raise an error if any file of a Parquet folder lacks a required column, which would read as NULL. Only
    the files' footers are read."""
    files = raw.inputFiles()
    if len(files) < 2:
        return
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def lacking(file: str) -> list[str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
        try:
            schema = reader.getFileMetaData().getSchema()
            return [c for c in required_columns(name) if not schema.containsField(c)]
        finally:
            reader.close()

    with ThreadPoolExecutor(max_workers=32) as pool:
        for file, missing in zip(files, pool.map(lacking, files)):
            if missing:
                raise SchemaError(f"table {name} lacks required column {', '.join(missing)} in {file}")


def load_table(spark: SparkSession, path: str, name: str, format: str = "parquet",
               suffix: str | None = None, every_file: bool = True, **options: str) -> tuple[DataFrame, list[str]]:
    """Read one table with its declared schema; return it and its absent optional columns. For a Parquet
    folder of very many files that are known to be alike, ``every_file=False`` saves opening each one."""
    declared = SCHEMAS[name]
    location = table_location(path, name, format, suffix)
    if format == "csv":
        # Columns are found by the names in the header, which all files of a folder must share.
        options = {"header": "true", "enforceSchema": "false", **options}
    elif format == "json":
        options = {"primitivesAsString": "true", **options}
    raw = spark.read.format(format).options(**options).load(location)
    physical = {f.name: f.dataType for f in raw.schema.fields}

    missing = [c for c in required_columns(name) if c not in physical]
    if missing:
        raise SchemaError(f"table {name} lacks required column {', '.join(missing)}")
    if format == "parquet" and every_file:
        _check_every_file(spark, raw, name)
    absent_optional = sorted(c for c in OPTIONAL_COLUMNS.get(name, ()) if c not in physical)

    if format in SELF_DESCRIBING and all(physical[f.name] == f.dataType for f in declared.fields if f.name in physical):
        # Read with the declared schema, so each file supplies the columns it has: in a folder
        # whose older files predate an optional column, the newer files still provide it.
        frame = spark.read.format(format).options(**options).schema(declared).load(location)
        return frame.select(*[f.name for f in declared.fields]), absent_optional
    _check_types(raw, name, declared)
    columns = [(F.col(f.name) if f.name in physical else F.lit(None)).cast(f.dataType).alias(f.name) for f in declared.fields]
    return raw.select(*columns), absent_optional


def load_tables(spark: SparkSession, path: str, format: str = "parquet", names=ALL_TABLES,
                suffix: str | None = None, register: bool = True, eager: bool = False, **options: str) -> Tables:
    """The survey tables stored at ``path`` (one ``<name>.<format>`` each), opened on first use;
    ``eager=True`` opens and checks them all now. Each opened table is registered as a temporary
    view under its own name unless ``register`` is False."""
    tables = Tables(spark, path, format, suffix, names, register=register, **options)
    return tables.load_all() if eager else tables


def load_report(tables: Tables) -> DataFrame:
    """One row per table: its name, its row count (repeats included) and its absent optional columns."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            "rows",
            F.array(*[F.lit(c) for c in tables.missing_optional.get(name, [])]).cast("array<string>")
            .alias("missing_optional"),
        )
        for name, df in tables.load_all().frames.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
