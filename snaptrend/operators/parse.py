"""Turning raw JSON documents into rows.

Three document shapes arrive: objects whose keys are data (app ids), envelopes holding a ``data``
array, and top-level record arrays. A document must be one valid JSON value and nothing else. It is
parsed once into VARIANT values; only JSON objects are kept as entries or elements (an object's JSON
text is the only one that starts with ``{``), and each is then read with a declared schema, so a field
that is absent or of the wrong JSON type becomes NULL without losing the rest of the entry or document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

KEYED = "map<string,variant>"
ENVELOPE = "struct<data: array<variant>>"
RECORDS = "array<variant>"


def parsed_document(content: Column, shape: str, opening: str) -> Column:
    """``content`` as ``shape``, or NULL unless it is exactly one JSON value that begins with ``opening``.

    The parser stops after the first value, so the text is read as the only element of an array: whatever
    follows the value is then an error or a second element.
    """
    values = F.from_json(F.concat(F.lit("["), content, F.lit("]")), f"array<{shape}>", {"allowSingleQuotes": "false"})
    return F.when(content.rlike(rf"^\s*\{opening}") & (F.size(values) == 1), F.get(values, F.lit(0)))


def _loose(kind: DataType) -> DataType:
    """``kind`` with a VARIANT wherever it has text: the JSON reader would turn any value into text."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _loose(f.dataType)) for f in kind])
    if isinstance(kind, ArrayType):
        return ArrayType(_loose(kind.elementType))
    return VariantType() if isinstance(kind, StringType) else kind


def _strict(value: Column, kind: DataType) -> Column:
    """A value of ``_loose(kind)`` as ``kind``; text is kept only where the JSON value was a string."""
    if isinstance(kind, StructType):
        return F.when(value.isNotNull(), F.struct(*[_strict(value[f.name], f.dataType).alias(f.name) for f in kind]))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda item: _strict(item, kind.elementType))
    if isinstance(kind, StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return value


# Faults of raw documents and their records. An unreadable document has one row, with this text for a record.
BAD_FILE, NOT_AN_OBJECT, NO_DATA = "bad_file", "not_an_object", "no_data"
UNREADABLE = ""


def _typed(rows: DataFrame, text: str, schema: StructType, name: str, faults: bool) -> DataFrame:
    """``rows`` with the JSON objects in ``text`` read as ``schema`` into ``name``.

    With ``faults`` the text stays as ``record``, and ``fault`` says what is no object.
    """
    typed = rows.withColumn(name, F.from_json(text, _loose(schema))).withColumn(name, _strict(F.col(name), schema))
    if not faults:
        return typed.drop(text)
    fault = F.when(F.col(text) == UNREADABLE, BAD_FILE).when(~F.col(text).startswith("{"), NOT_AN_OBJECT)
    return typed.withColumn("fault", fault).withColumnRenamed(text, "record")


# The object test runs inside the generator expression (``transform``/``filter`` over the parsed
# values), so every element is serialised once, and the ``_outer`` generators keep the optimizer
# from copying the document parse into an inferred filter below the generator.

def keyed_entries(files: DataFrame, entry_schema: StructType, key: str = "key", content: str = "content",
                  faults: bool = False) -> DataFrame:
    """One row per top-level key whose value is an object, with the entry parsed as ``entry``.

    A file that is not a JSON object gives nothing; repeated keys give one row each. With ``faults`` other values
    have a row too, and so does an unreadable file; their ``entry`` is NULL.
    """
    others = [c for c in files.columns if c != content]
    texts = F.transform_values(parsed_document(F.col(content), KEYED, "{"), lambda k, v: F.coalesce(F.to_json(v), F.lit("null")))
    if faults:
        wanted = F.coalesce(texts, F.create_map(F.lit(""), F.lit(UNREADABLE)))
    else:
        wanted = F.map_filter(texts, lambda k, v: v.startswith("{"))
    exploded = files.select(*others, F.explode_outer(wanted).alias(key, "_entry"))
    return _typed(exploded.where(F.col("_entry").isNotNull()), "_entry", entry_schema, "entry", faults)


def _elements(files: DataFrame, document: Column, data: Callable[[Column], Column], schema: StructType, content: str,
              faults: bool) -> DataFrame:
    others = [c for c in files.columns if c != content]
    element = lambda text, i: F.struct(i.alias("position"), text.alias("_element"))
    # one lambda over the document, so that it is parsed once and told from one without elements
    texts = F.transform(F.array(document), lambda d: F.when(d.isNotNull(), F.coalesce(
        F.transform(data(d), lambda v, i: element(F.coalesce(F.to_json(v), F.lit("null")), i + 1)),
        F.array().cast("array<struct<position: int, _element: string>>"))))
    if faults:
        wanted = F.coalesce(F.get(texts, F.lit(0)), F.array(element(F.lit(UNREADABLE), F.lit(0))))
    else:
        wanted = F.filter(F.get(texts, F.lit(0)), lambda e: e["_element"].startswith("{"))
    exploded = files.select(*others, F.inline_outer(wanted))
    elements = exploded.where(F.col("_element").isNotNull()).withColumn("position", F.col("position").cast("long"))
    return _typed(elements, "_element", schema, "element", faults)


def envelope_elements(files: DataFrame, element_schema: StructType, content: str = "content", faults: bool = False) -> DataFrame:
    """One row per object element of a ``{"data": [...]}`` page, with its 1-based ``position`` in the page.

    With ``faults`` other elements and unreadable files have a row too (see ``keyed_entries``).
    """
    return _elements(files, parsed_document(F.col(content), ENVELOPE, "{"), lambda d: d["data"], element_schema, content, faults)


def record_elements(files: DataFrame, element_schema: StructType, content: str = "content", faults: bool = False) -> DataFrame:
    """One row per object element of a top-level JSON array; other documents give nothing.

    With ``faults`` other elements and unreadable files have a row too (see ``keyed_entries``).
    """
    return _elements(files, parsed_document(F.col(content), RECORDS, "["), lambda d: d, element_schema, content, faults)


def is_json_object_document(content: Column) -> Column:
    """True when the text is a JSON object (what the keyed and envelope shapes require)."""
    return parsed_document(content, KEYED, "{").isNotNull()


def is_json_array_document(content: Column) -> Column:
    return parsed_document(content, RECORDS, "[").isNotNull()
