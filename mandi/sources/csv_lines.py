"""Ingest raw CSV export files stored as lines: resolve headers, parse, quarantine.

The input holds one row per text line (file_name, line_no, line). Line 1 of
each file is its header. Headers come in several layouts, so each header name
is resolved to an order column by exact name (ignoring case) or through the
alias table. Every other line is split at commas outside double quotes and
each field is parsed strictly for its column; a line that fails is kept, with
its reason, in a quarantine table instead of being dropped.

Everything is column expressions over the lines. The per-file header table
(one row per file) meets the lines in one equi-join on file_name; a file with
very many lines is split by AQE's skew handling, and the header side is
broadcast at run time when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandi.schema import ORDER_FIELDS

# A field and the comma before it: text and quoted parts in turn, then perhaps a quote that never closes.
# The repeats are possessive, so each character is looked at once, whatever the line holds.
_FIELD = r',([^",]*+(?:"[^"]*+"[^",]*+)*+(?:"[^",]*+)?)'
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]{0,%d})?|\.[0-9]{1,%d})\z"  # with the most decimal places allowed
_INTEGER = r"^[+-]?[0-9]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

REASON_HEADER = "unknown_header"
REASON_COUNT = "field_count"
REASON_VALUE = "bad_value"


def clean_line(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_raw(line: Column) -> Column:
    """Fields of a CSV line, split at commas outside double quotes, still quoted.

    Lines without any quote (nearly all) take a plain split. Others are read
    from left to right, in time proportional to their length.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """A field's text: surrounding quotes removed and each doubled quote made one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2),
                                           '""', '"')).otherwise(field)


def split_fields(line: Column) -> Column:
    """Fields of a CSV line: split at commas outside quotes, quotes removed, "" made one quote."""
    return F.when(line.contains('"'), F.transform(split_raw(line), unquote)).otherwise(F.split(line, ",", -1))


def quotes_balanced(line: Column) -> Column:
    """False when a double quote opens and never closes."""
    n_quotes = F.length(line) - F.length(F.regexp_replace(line, '"', ""))
    return (n_quotes % 2) == 0


def header_names(header_line: Column) -> Column:
    """Header names: no carriage return or byte-order mark, split as CSV, white space trimmed."""
    text = F.regexp_replace(clean_line(header_line), "^\ufeff", "")
    return F.transform(split_fields(text),
                       lambda h: F.regexp_replace(h, r"^\s+|\s+$", ""))


def conform_headers(lines: DataFrame, column_map: DataFrame) -> DataFrame:
    """One row per file and header position with the order column it resolves to.

    ``usable`` is true on all rows of a file when every position resolves and
    no column is named twice.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.posexplode(header_names(F.col("line"))).alias("_pos", "header"))
    own = F.create_map(*[x for name, _ in ORDER_FIELDS
                         for x in (F.lit(name.lower()), F.lit(name))])
    # Aliases differing only in case name the same column; keep one row per spelling.
    aliases = column_map.groupBy(F.lower("alias").alias("_alias")).agg(
        F.min("column_name").alias("_alias_column"))
    resolved = (
        headers.join(aliases, F.lower(F.col("header")) == F.col("_alias"), "left")
        .select(
            "file_name",
            (F.col("_pos") + 1).cast("int").alias("header_position"),
            "header",
            F.coalesce(F.element_at(own, F.lower(F.col("header"))),
                       F.col("_alias_column")).alias("column_name"),
        )
    )
    # Per file: all names resolve and none repeats. Partial aggregation keeps
    # this to one small row per file and task.
    per_file = resolved.groupBy("file_name").agg(
        (F.count_if(F.col("column_name").isNull()) == 0).alias("_all"),
        (F.count(F.lit(1)) == F.count_distinct("column_name")).alias("_unique"),
    )
    return resolved.join(per_file, "file_name").select(
        "file_name", "header_position", "header", "column_name",
        (F.col("_all") & F.col("_unique")).alias("usable"))


def file_layouts(lines: DataFrame, column_map: DataFrame) -> DataFrame:
    """One row per file with a header: usable, field count and column → position map.

    A file that is not usable may name a column twice, so its keys are the
    positions themselves.
    """
    conformed = conform_headers(lines, column_map)
    return conformed.groupBy("file_name").agg(
        F.min("usable").alias("usable"),
        F.count(F.lit(1)).alias("n_fields"),
        F.map_from_entries(F.collect_list(F.struct(
            F.when(F.col("usable"), F.col("column_name"))
            .otherwise(F.concat(F.lit("?"), F.col("header_position"))),
            F.col("header_position")))).alias("positions"),
    )


def _parse(field: Column, dtype: T.DataType) -> Column:
    """The value of one text field for a column of ``dtype``; NULL when it is empty or not such a value."""
    if isinstance(dtype, T.StringType):
        return F.when(field != "", field)
    if isinstance(dtype, T.DateType):
        return F.when(field.rlike(_ISO_DATE), F.try_to_date(field, "yyyy-MM-dd"))
    if isinstance(dtype, T.IntegerType):
        return F.when(field.rlike(_INTEGER), field.try_cast("int"))
    if isinstance(dtype, T.DecimalType):
        return F.when(field.rlike(_NUMBER % (dtype.scale, dtype.scale)), field.try_cast(dtype))
    raise TypeError(f"no parser for {dtype}")


def parse_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every line joined to its file's layout, split, parsed and judged.

    Adds the 18 typed order columns, ``_keep`` (a good data line), and
    ``reason`` (NULL for good lines and for lines that appear nowhere).

    Parsing costs far more than moving the text, so the lines are dealt out
    first: a table stored in one or two large pieces is then still parsed by
    all cores. Each step reads the columns of the step before, so that a line
    is split once, and each field is looked up once and parsed once.
    """
    names = [name for name, _ in ORDER_FIELDS]
    places = layouts.select("file_name", "usable", "n_fields",
                            *[F.element_at("positions", F.lit(name)).alias(f"_at_{name}") for name in names])
    text = clean_line(F.col("line"))
    dealt = lines.repartition("file_name", "line_no")
    split = dealt.join(places, "file_name", "left").withColumn("_text", text).withColumn(
        "_fields", split_fields(F.col("_text")))
    raw = split.select(
        "file_name", "line_no", "line", "usable", "n_fields",
        *[F.try_element_at("_fields", F.col(f"_at_{name}")).alias(f"_raw_{name}") for name in names],
        F.size("_fields").alias("_n"),
        (F.col("_text") == "").alias("_blank"),
        quotes_balanced(F.col("_text")).alias("_balanced"),
    )
    typed = raw.withColumns({name: _parse(F.col(f"_raw_{name}"), dtype) for name, dtype in ORDER_FIELDS})
    bad_value = F.lit(False)
    for name, dtype in ORDER_FIELDS:
        if not isinstance(dtype, T.StringType):  # any text will do for those
            bad_value = bad_value | (F.col(name).isNull() & (F.col(f"_raw_{name}") != ""))
    usable = F.coalesce(F.col("usable"), F.lit(False))
    data_line = usable & (F.col("line_no") != 1) & ~F.col("_blank")
    count_ok = F.col("_balanced") & (F.col("_n") == F.col("n_fields"))
    reason = (
        F.when(~usable, F.lit(REASON_HEADER))
        .when(~data_line, F.lit(None).cast("string"))
        .when(~count_ok, F.lit(REASON_COUNT))
        .when(bad_value, F.lit(REASON_VALUE))
    )
    judged = typed.select(*names, "file_name", "line_no", "line", data_line.alias("_keep"), reason.alias("reason"))
    return judged.withColumn("_keep", F.col("_keep") & F.col("reason").isNull())


def load_orders_csv(lines: DataFrame, column_map: DataFrame) -> DataFrame:
    """Typed order rows of every good data line: the 18 order columns, file_name, line_no."""
    parsed = parse_lines(lines, file_layouts(lines, column_map))
    return parsed.where(F.col("_keep")).select(
        *[name for name, _ in ORDER_FIELDS], "file_name", "line_no")


def quarantine_csv_rows(lines: DataFrame, column_map: DataFrame) -> DataFrame:
    """Every rejected line, unchanged, with the reason it was refused."""
    parsed = parse_lines(lines, file_layouts(lines, column_map))
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")
