"""Parsing raw comma-separated exports held as one text line per row.

The shop's exports are headerless CSV text with the usual defects: a header line,
blank lines, too few or too many fields, non-numeric ids, fields wrapped in double
quotes (with ``""`` standing for one quote), and trailing carriage returns. Parsing
stays inside Catalyst: one regular expression checks the number of fields, ``from_csv``
reads them with CSV quoting rules as text, and ``try_cast`` types them, so any id that
fits its type is valid. Invalid lines are not dropped silently; they carry a ``reason``
so a job can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import status_key

# Declared schema of the order export, in file order.
ORDER_EXPORT_SCHEMA = "order_id bigint, order_date string, customer_id bigint, order_status string"
ORDER_EXPORT_FIELDS = ["order_id", "order_date", "customer_id", "order_status"]

# Declared schema of the product export, in file order.
PRODUCT_EXPORT_FIELDS = ["product_id", "category_id", "product_name", "product_description", "product_price", "product_image"]

# Declared schema of the order-line export, in file order.
LINE_EXPORT_SCHEMA = "item_id bigint, order_id bigint, product_id bigint, quantity int, subtotal double, product_price double"
LINE_EXPORT_FIELDS = ["item_id", "order_id", "product_id", "quantity", "subtotal", "product_price"]

_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

# A quote opens a quoted field only at its start; anywhere else it is data. Possessive
# quantifiers keep matching linear on long description fields.
_FIELD = r'(?:"(?:[^"]|"")*+"|(?:[^,"][^,]*+)?+)'
_INTEGER = r"^[+-]?\d+$"
_DECIMAL = r"^[+-]?\d+(?:\.\d+)?$"
_AMOUNT = r"^[+-]?(?:\d+\.?\d*|\.\d+)$"


def strip_line_end(c: Column) -> Column:
    """Drops one trailing carriage return."""
    return F.regexp_replace(c, "\r$", "")


def has_fields(text: Column, count: int) -> Column:
    """Whether a line has exactly ``count`` comma-separated fields, commas inside quoted fields not counted."""
    return text.rlike(f"^{_FIELD}(?:,{_FIELD}){{{count - 1}}}$")


def csv_fields(text: Column, names: list[str]) -> Column:
    """A struct of the line's fields as text, with CSV quoting rules; an empty field is null."""
    ddl = ", ".join(f"`{n}` string" for n in names)
    return F.from_csv(text, ddl, _CSV_OPTIONS)


def _blank(field: Column) -> Column:
    return F.coalesce(field, F.lit("")) == ""


def _is_integer(field: Column, kind: str) -> Column:
    """Whether a field is written as an integer and fits the integer type ``kind``."""
    return F.coalesce(field.rlike(_INTEGER) & field.try_cast(kind).isNotNull(), F.lit(False))


def _reason(text: Column, fields: int, rules: list[tuple[str, Column]]) -> Column:
    """Why a line is invalid: the field count or the first rule that fails; null for a valid line."""
    reason = F.when(~has_fields(text, fields), F.lit("field_count"))
    for name, holds in rules:
        reason = reason.when(~holds, F.lit(name))
    return reason


def parse_order_export(lines: DataFrame, line: str = "line", strict_customer: bool = True) -> DataFrame:
    """Types every export line as an order, with ``reason`` null for valid lines.

    Valid: exactly four fields once one trailing carriage return is dropped, an integer
    order id, and a customer id that is an integer or empty (null). With
    ``strict_customer`` false a non-numeric customer becomes null instead of invalidating
    the line. Status is trimmed and upper-cased, empty giving null; the date is kept as
    written, empty giving null.

    Output columns: ``line`` (as read), ``order_id``, ``order_date``, ``customer_id``,
    ``order_status``, ``reason``.
    """
    text = strip_line_end(F.col(line))
    f = csv_fields(text, ORDER_EXPORT_FIELDS)
    rules = [("order_id", _is_integer(f["order_id"], "bigint"))]
    if strict_customer:
        rules.append(("customer_id", _blank(f["customer_id"]) | _is_integer(f["customer_id"], "bigint")))
    status = status_key(f["order_status"])
    return lines.select(
        F.col(line).alias("line"),
        f["order_id"].try_cast("bigint").alias("order_id"),
        f["order_date"].alias("order_date"),
        f["customer_id"].try_cast("bigint").alias("customer_id"),
        F.when(status != "", status).alias("order_status"),
        _reason(text, 4, rules).alias("reason"),
    )


def parse_product_export(lines: DataFrame, line: str = "line") -> DataFrame:
    """Types every product export line, with ``reason`` null for valid lines.

    Valid: exactly six fields (commas inside quotes are data), integer product and
    category ids, and a price that is empty (null) or a decimal number written with a
    dot. Text fields are kept as written.
    """
    text = strip_line_end(F.col(line))
    f = csv_fields(text, PRODUCT_EXPORT_FIELDS)
    rules = [
        ("product_id", _is_integer(f["product_id"], "bigint")),
        ("category_id", _is_integer(f["category_id"], "int")),
        ("product_price", _blank(f["product_price"]) | f["product_price"].rlike(_DECIMAL)),
    ]
    return lines.select(
        F.col(line).alias("line"),
        f["product_id"].try_cast("bigint").alias("product_id"),
        f["category_id"].try_cast("int").alias("category_id"),
        f["product_name"].alias("product_name"),
        f["product_description"].alias("product_description"),
        f["product_price"].try_cast("double").alias("product_price"),
        f["product_image"].alias("product_image"),
        _reason(text, 6, rules).alias("reason"),
    )


def parse_line_export(lines: DataFrame, line: str = "line") -> DataFrame:
    """Types every export line as an order line, with ``reason`` null for valid lines.

    Valid: exactly six fields once one trailing carriage return is dropped, integer item
    and product ids, an order id and a quantity that are integers or empty, and amounts
    that are empty or decimal numbers. Quotes around a whole field and spaces around a
    value are ignored; a number beyond its type's range is invalid. No valid value holds
    a comma, so a line is cut at every comma.
    """
    fields = F.split(strip_line_end(F.col(line)), ",", -1)
    columns = [c.split(" ") for c in LINE_EXPORT_SCHEMA.split(", ")]
    texts = {name: F.trim(F.regexp_replace(F.trim(F.get(fields, F.lit(i))), '^"(.*)"$', "$1")) for i, (name, _) in enumerate(columns)}
    # Each value is cleaned once, in a step of its own; the rules and the typed columns read it from there.
    cleaned = lines.select(F.col(line).alias("line"), F.size(fields).alias("_fields"), *[v.alias(name) for name, v in texts.items()])
    rules, typed = [("field_count", F.coalesce(F.col("_fields") == len(LINE_EXPORT_FIELDS), F.lit(False)))], []
    for name, kind in columns:
        value = F.col(name)
        if kind == "double":
            fits = value.rlike(_AMOUNT) & (F.abs(value.try_cast("double")) < float("inf"))
        else:
            fits = _is_integer(value, kind)
        if name not in ("item_id", "product_id"):
            fits = _blank(value) | fits
        rules.append((name, F.coalesce(fits, F.lit(False))))
        typed.append(value.try_cast(kind).alias(name))
    reason = F.coalesce(*[F.when(~holds, F.lit(name)) for name, holds in rules])
    return cleaned.select("line", *typed, reason.alias("reason"))


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The parsed lines that passed every rule, as the given typed columns."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def invalid_rows(parsed: DataFrame) -> DataFrame:
    """The lines that failed a rule, as written, with the first rule they failed."""
    return parsed.where(F.col("reason").isNotNull()).select("line", "reason")
