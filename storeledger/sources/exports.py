"""Exports as other systems deliver them: nested JSON records, pages of records, reports of bare text lists, delimited files and dumps.

What an export holds is declared as data: a layout names each target column with the place of its value and its type, so a provider's change is
a change of the layout. Single values may come as text or as numbers, and amounts, large ids and leading zeros stay exact. A record that
breaks off, lacks values or holds one that its type can't take gives no row and harms no other: import_export writes it aside with its text.

Files of records and dumps are read line by line, so one large file is shared out over many tasks; a page or a file with quotes is read whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import written

#: The text of a record that could not be read; null for all others.
BROKEN = "broken_text"
NULL_TEXT = "NULL"

Layout = dict[str, tuple[str, str]]

#: The ad platform's export: one record for each day, campaign and advertised item.
AD_ITEMS: Layout = {
    "report_date": ("segments.date", "date"), "market": ("customer.market", "string"), "account_name": ("customer.name", "string"),
    "currency": ("customer.currency", "string"), "campaign_id": ("campaign.id", "long"), "campaign_name": ("campaign.name", "string"),
    "campaign_status": ("campaign.status", "string"), "item_key": ("segments.item_key", "string"), "title": ("segments.title", "string"),
    "impressions": ("metrics.impressions", "long"), "clicks": ("metrics.clicks", "long"), "cost_micros": ("metrics.cost_micros", "long"),
    "conversions": ("metrics.conversions", "decimal(18,4)"), "conversion_value": ("metrics.conversion_value", "decimal(18,4)"),
}
#: The helpdesk's tickets, which stand in a page's list "data".
TICKETS: Layout = {
    "id": ("id", "long"), "ticket_number": ("ticket_number", "string"), "created_at": ("created_at", "timestamp_ntz"),
    "modified_at": ("modified_at", "timestamp_ntz"), "subject": ("subject", "string"), "email": ("email", "string"),
    "department": ("department", "string"), "status": ("status", "string"), "channel": ("channel", "string"),
    "order_number": ("order_number", "string"),
    "threads": ("threads", "array<struct<thread_id:bigint,created_at:timestamp_ntz,direction:string,content:string>>"),
}
#: A daily traffic report: what stands at each place of a record's two lists.
TRAFFIC_DIMENSIONS = (("date", "date"), ("country", "string"))
TRAFFIC_METRICS = (("users", "long"), ("sessions", "long"), ("revenue", "decimal(18,4)"))
#: A payment provider's statement lines. Amounts and dates stay text until the provider's own way of writing them is known.
STATEMENTS: Layout = {name: (name, "long" if name == "row_no" else "string") for name in (
    "file_name", "row_no", "source", "txn_code", "row_type", "order_ref", "amount_text", "fee_text", "booked_text", "payer_name", "payer_email", "description")}
#: The columns of a dump of order lines. They are found by the names in its header.
ORDER_LINES = (
    ("id", "long"), ("order_id", "long"), ("product_id", "long"), ("sku", "string"), ("description", "string"), ("line_type", "string"), ("qty", "long"),
    ("price", "decimal(18,4)"), ("total_price", "decimal(18,4)"), ("promised_date", "date"), ("delivery_type", "string"), ("is_deleted", "boolean"),
)


def typed(text: Column, kind: str, dates: str | None = None) -> Column:
    """The text as a value of its type, null if it is none; dates gives a pattern for dates."""
    if kind == "string" or kind.startswith("array"):
        return text
    return F.try_to_timestamp(text, F.lit(dates)).cast("date") if kind == "date" and dates else text.try_cast(kind)


def _checked(values: dict[str, tuple[Column, str]], text: Column, broken: Column, dates: str | None = None, required: bool = False) -> list[Column]:
    """The typed values and, where the record is broken or a value can't be read, its text. Blank text is a missing number or date, not an unreadable one."""
    for value, kind in values.values():
        given = F.lit(True) if required else value.isNotNull() if kind == "string" or kind.startswith("array") else F.trim(value.cast("string")) != ""
        broken = broken | (F.coalesce(given, F.lit(False)) & typed(value, kind, dates).isNull())
    return [*(typed(value, kind, dates).alias(name) for name, (value, kind) in values.items()), F.when(broken, text).alias(BROKEN)]


def record_schema(layout: Layout) -> str:
    """The schema of the nested records that a layout describes, as DDL. Single values are read as text, but amounts as they are, to the last digit."""
    top: dict[str, list[str]] = {}
    for source, kind in layout.values():
        first, _, inner = source.partition(".")
        kind = kind if kind.startswith(("array", "decimal")) else "string"
        top.setdefault(first, []).append(f"`{inner}`:{kind}" if inner else kind)
    return ",".join(f"`{name}`:" + (f"struct<{','.join(parts)}>" if ":" in parts[0].split("<")[0] else parts[0]) for name, parts in top.items())


def read_records(spark: SparkSession, path: str, layout: Layout, pages: str | None = None) -> DataFrame:
    """One row for each JSON record under path, with the columns of the layout and BROKEN.

    Records stand on a line each. Or every file is one JSON document over any number of lines, a page, and pages names its list of records.
    Absent values are null; fields that the layout doesn't name are passed over, and so are blank lines.
    """
    record = record_schema(layout)
    inner = f"`{pages}`:array<struct<{record}>>" if pages else record
    texts = spark.read.text(path, wholetext=bool(pages), lineSep=None if pages else "\n").where(F.trim("value") != "")
    options = {"columnNameOfCorruptRecord": BROKEN, "mode": "PERMISSIVE"}
    rows = texts.select("value", F.from_json("value", f"struct<{inner},`{BROKEN}`:string>", options).alias("record"))
    broken = F.col(f"record.{BROKEN}").isNotNull() | F.col("record").isNull()
    if pages:
        # A page that can't be read is one broken record; any other gives a row for each record of its list.
        listed = F.when(broken, F.array(F.lit(None).cast(f"struct<{record}>"))).otherwise(F.col(f"record.{pages}"))
        rows = rows.select(F.when(broken, F.col("value")).alias("value"), broken.alias("broken"), F.explode(listed).alias("record"))
        rows = rows.withColumn("value", F.coalesce("value", F.to_json("record")))
        broken = F.col("broken")
    values = {name: (F.col("record." + ".".join(f"`{part}`" for part in source.split("."))), kind) for name, (source, kind) in layout.items()}
    return rows.select(*_checked(values, F.col("value"), broken))


def read_report(spark: SparkSession, path: str, dimensions=TRAFFIC_DIMENSIONS, metrics=TRAFFIC_METRICS, dates: str = "yyyyMMdd") -> DataFrame:
    """One row for each record of a report, whose values are bare text in two lists; the declared names and types follow their places."""
    lists = {"dimension_values": dimensions, "metric_values": metrics}
    schema = ",".join(f"{name}:array<string>" for name in lists)
    rows = spark.read.text(path, lineSep="\n").where(F.trim("value") != "")
    rows = rows.select("value", F.from_json("value", f"struct<{schema},`{BROKEN}`:string>", {"columnNameOfCorruptRecord": BROKEN}).alias("record"))
    broken = F.col("record").isNull() | F.col(f"record.{BROKEN}").isNotNull()
    values = {}
    for name, declared in lists.items():
        found = F.col(f"record.{name}")
        broken = broken | found.isNull() | (F.size(found) != len(declared))
        values |= {column: (F.get(found, i), kind) for i, (column, kind) in enumerate(declared)}
    return rows.select(*_checked(values, F.col("value"), F.coalesce(broken, F.lit(True)), dates, required=True))


def _unescaped(text: Column) -> Column:
    """Tabs, line breaks and backslashes that a dump writes with a backslash."""
    def plain(part: Column) -> Column:
        for mark, char in ((r"\t", "\t"), (r"\n", "\n"), (r"\r", "\r")):
            part = F.replace(part, F.lit(mark), F.lit(char))
        return part

    # Two backslashes stand for one, whatever follows them.
    parts = F.transform(F.split(text, r"\\\\"), plain)
    return F.when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text)


def read_dump(spark: SparkSession, path: str, columns=ORDER_LINES, separator: str = "\t") -> DataFrame:
    """One row for each line of a database dump with a header, with the declared columns and BROKEN.

    All files of a dump have the same header, in which the columns may stand in any order and beside others. NULL is a missing value, quotes are
    plain text, and a value's own separators and line breaks are written with a backslash. Lines with too few or too many values are broken.
    """
    lines = spark.read.text(path, lineSep="\n")
    first = lines.where("_metadata.file_block_start = 0").first()
    header = first["value"] if first else separator.join(name for name, _ in columns)
    names = [name.strip() for name in header.split(separator)]
    if missing := [name for name, _ in columns if name not in names]:
        raise ValueError(f"the header lacks {', '.join(missing)}")
    rows = lines.where((F.col("value") != header) & (F.col("value") != "")).select("value", F.split("value", separator).alias("found"))

    def value(name: str) -> Column:
        raw = F.get("found", names.index(name))
        return F.when(raw != NULL_TEXT, _unescaped(raw))

    return rows.select(*_checked({name: (value(name), kind) for name, kind in columns}, F.col("value"), F.size("found") != len(names)))


def read_delimited(spark: SparkSession, path: str, layout: Layout, separator: str = ",") -> DataFrame:
    """One row for each line of delimited text files with a header, with the columns of the layout and BROKEN.

    The layout names columns as the header does; case and outer spaces of header names don't matter, nor does their order. All files under
    path have the same header. Values may stand in quotes, with separators and line breaks inside and quotes doubled, so one file is read by
    one task. Empty text stays empty, and NULL is a missing value.
    """
    options = {"header": True, "sep": separator, "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n", "maxCharsPerColumn": -1,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "columnNameOfCorruptRecord": BROKEN}
    header = [name.strip().lower() for name in spark.read.options(**options).csv(path).columns]
    if missing := [source for source, _ in layout.values() if source.lower() not in header]:
        raise ValueError(f"the header lacks {', '.join(missing)}")
    places = [f"c{i}" for i in range(len(header))]
    rows = spark.read.schema(", ".join(f"{c} string" for c in [*places, BROKEN])).options(**options).csv(path)
    # The reader gives null for empty text; only NULL means a missing value here.
    values = {c: F.nullif(F.coalesce(c, F.lit("")), F.lit(NULL_TEXT)) for c in places}
    text = F.coalesce(BROKEN, F.concat_ws(separator, *(F.coalesce(c, F.lit("")) for c in places)))
    return rows.select(*_checked({name: (values[places[header.index(source.lower())]], kind) for name, (source, kind) in layout.items()}, text, F.col(BROKEN).isNotNull()))


def import_export(rows: DataFrame, broken_path: str) -> DataFrame:
    """The whole records of an export, read in one pass; the texts of broken ones are added under broken_path."""
    rows = written(rows, "exports")
    rows.where(F.col(BROKEN).isNotNull()).select(BROKEN).write.mode("append").parquet(broken_path)
    return rows.where(F.col(BROKEN).isNull()).drop(BROKEN)
