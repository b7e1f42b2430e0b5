"""Ingest delivered CSV files and write sorted CSV exports.

Spark's CSV reader applies an explicit schema by position, but column order varies between
delivered files. Files are therefore read as splittable text, each header is parsed into a column
layout, and the lines are parsed with ``from_csv`` and their fields reordered using that layout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    call_function,
    col,
    concat_ws,
    from_csv,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    rtrim,
    substring_index,
    transform,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from ratewright.functions.numeric import finite_or_null
from ratewright.operators.dedup import number_duplicates
from ratewright.operators.reshape import sort_report
from ratewright.operators.skew import skew_lookup_join
from ratewright.sources.files import Files

MAX_BROADCAST_HEADERS = 200_000
# Spark's parser fails the job on a line with 20,480 fields. Lines under this size have fewer.
_SAFE_LINE_BYTES = 20_000

# Null markers and numeric formats used in the delivered files.
_NULL_SPELLINGS = ("", "NA")
_NUMBER = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_SHORT_WHOLE_NUMBER = r"^-?\d{1,18}(\.0*)?\z"
_SHORT_WHOLE_NUMBERS = r"^(?:-?\d{1,18}+(?:\.0*+)?+(?:\n|\z))*+\z"
_ZERO = r"^[^1-9]*([eE]|\z)"
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_QUOTING = {"quote": '"', "escape": '"'}

_HEADER = "header"
_EXPORTED_NUMBER = "0.0" + "#" * 17


def read_delivery(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_broadcast_headers: int = MAX_BROADCAST_HEADERS,
) -> DataFrame:
    """Read the CSV files at or under ``path``, returning one row per non-empty line.

    Valid lines have the typed columns of ``schema`` and a null ``reason``. All other lines have
    their source ``file``, the raw ``line`` and a rejection ``reason``.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        rtrim("value", lit("\r")).alias("line"),
    )
    headers = _headers(lines, schema.names)
    if Files(spark).count(path) <= max_broadcast_headers:
        lines = lines.join(broadcast(headers), "file")
    else:
        lines = skew_lookup_join(lines, headers, "file", "inner")

    typed_df = _with_values(
        _with_fields(lines.filter(col("line") != ""), len(schema)), schema
    )
    reason = (
        when(isnull("layout"), "bad_header")
        .when(col("line") == col("header"), _HEADER)
        .when(isnull("fields"), "field_count")
    )
    for name in (field.name for field in schema if field.dataType != StringType()):
        reason = reason.when(
            isnull(name) & isnotnull(f"{name}_text"), f"unreadable_{name}"
        )
    validated_df = typed_df.withColumn("reason", reason)
    source_cols = (when(isnotnull("reason"), col(c)).alias(c) for c in ("file", "line"))
    return validated_df.select(*schema.names, *source_cols, "reason")


def accepted_lines(delivery: DataFrame) -> DataFrame:
    """Return the valid, typed rows from :func:`read_delivery`."""
    return delivery.filter(isnull("reason")).drop("file", "line", "reason")


def rejected_lines(delivery: DataFrame) -> DataFrame:
    """Return the rejected lines from :func:`read_delivery`, including repeats of a valid header."""
    lines = delivery.select("file", "line", "reason")
    duplicates = number_duplicates(lines.filter(col("reason") == _HEADER)).filter(
        col("copy") > 1
    )
    return lines.filter(col("reason") != _HEADER).unionByName(duplicates.drop("copy"))


def _with_fields(lines: DataFrame, num_fields: int) -> DataFrame:
    """Parse each line into a ``fields`` array, or null if its field count is not ``num_fields``."""
    names = [f"field_{n}" for n in range(num_fields)]
    schema_ddl = ", ".join(f"{name} string" for name in (*names, "malformed"))
    line = col("line")
    field_count_matches = line.rlike(rf"^{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}\z")
    # Replace a long line with the wrong field count by a short placeholder with one extra field.
    is_short = octet_length(line) < _SAFE_LINE_BYTES
    safe_line = when(is_short | field_count_matches, line).otherwise("," * num_fields)
    parsed = from_csv(
        safe_line, schema_ddl, {**_QUOTING, "columnNameOfCorruptRecord": "malformed"}
    )
    # A generator ensures each line is parsed once; a plain column would be inlined into each filter.
    fields = when(isnull("malformed"), array(*names)).alias("fields")
    return lines.select("*", inline(array(parsed))).select(*lines.columns, fields)


def _headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's first line as ``header``, along with its column ``layout``."""
    # Null out lines that cannot be a header, so partial aggregation merges them before the shuffle.
    line = col("line")
    candidate = when(lower(line).contains(columns[0].lower()), line).alias("line")
    first_lines = (
        lines.withColumn("position", monotonically_increasing_id())
        .filter("in_first_split")
        .groupBy("file", candidate)
        .agg(F.min("position").alias("position"))
        .groupBy("file")
        .agg(min_by("line", "position").alias("line"))
    )
    return with_layout(first_lines, columns).select(
        "file", line.alias("header"), "layout"
    )


def with_layout(headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``layout``, the zero-based position of each expected column in the header ``line``.

    The layout is null unless the header contains exactly the expected columns.
    """
    header_names = transform("fields", lambda field: lower(trim(field)))
    indices = transform(
        lit(list(columns)), lambda c: array_position(header_names, c) - 1
    )
    layout = when(array_min(indices) >= 0, indices.cast("array<int>")).alias("layout")
    return _with_fields(headers, len(columns)).select(*headers.columns, layout)


def _with_values(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add each column's raw ``<name>_text`` and its typed value, which is null if parsing fails."""
    fields = {
        name: get("fields", get("layout", n)) for n, name in enumerate(schema.names)
    }
    raw_df = lines.withColumns(
        {
            f"{name}_text": when(~raw.isin(*_NULL_SPELLINGS), raw)
            for name, raw in fields.items()
        }
    )
    # Integer columns share one lambda: a copy per column would make the stage too large to compile.
    int_cols = [
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    ]
    int_text_cols = [f"{name}_text" for name in int_cols]
    # The lambda is interpreted, so skip it when one regex match shows all values are plain integers.
    all_plain = concat_ws("\n", *int_text_cols).rlike(_SHORT_WHOLE_NUMBERS)
    fast_path = array(
        *(substring_index(c, ".", 1).try_cast("long") for c in int_text_cols)
    )
    integers = when(all_plain, fast_path).otherwise(
        transform(array(*int_text_cols), _whole_number)
    )

    def parse_field(field: StructField) -> Column:
        text = col(f"{field.name}_text")
        if field.name in int_cols:
            return get("numbers", int_cols.index(field.name)).try_cast(field.dataType)
        if field.dataType == StringType():
            return text
        return when(text.rlike(_NUMBER), finite_or_null(text.cast("double")))

    return raw_df.withColumn("numbers", integers).withColumns(
        {f.name: parse_field(f) for f in schema}
    )


def _whole_number(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, or return null if it does not represent one exactly."""
    # Parse ids such as 5.03e+07 as decimals, since a double would lose precision. Range-check as
    # a double first, because the decimal cast would expand an arbitrarily large exponent.
    magnitude = F.abs(text.cast("double"))
    as_decimal = text.try_cast("decimal(38,19)")
    as_long = as_decimal.try_cast("long")
    return (
        when(
            text.rlike(_SHORT_WHOLE_NUMBER), substring_index(text, ".", 1).cast("long")
        )
        .when(~text.rlike(_NUMBER), None)
        .when(text.rlike(_ZERO), 0)
        .when(magnitude.between(1, 1e19), when(as_long == as_decimal, as_long))
    )


def export_csv(report: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """Write a mart-sized table as one sorted CSV file with a header, and read it back."""
    spark = report.sparkSession
    fs = Files(spark)
    options = {**_QUOTING, "header": "true"}
    # Spark writes large and small doubles in scientific notation, which spreadsheets may misread.
    doubles = (name for name, dtype in report.dtypes if dtype == "double")
    formatted = {
        c: call_function("format_number", c, lit(_EXPORTED_NUMBER)) for c in doubles
    }
    with fs.staging_folder(path.rpartition("/")[0] or ".") as staging:
        writer = (
            sort_report(report, *order).withColumns(formatted).write.options(**options)
        )
        writer.csv(
            f"{staging}/csv",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        [part_file] = [
            name for name in fs.names(f"{staging}/csv") if name.startswith("part-")
        ]
        fs.publish(f"{staging}/csv/{part_file}", path)
    return (
        spark.read.schema(report.schema).options(**options).csv(path, mode="FAILFAST")
    )
