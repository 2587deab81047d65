"""Column expressions that read filing documents held as JSON text.

A filing is one JSON object with header fields (``symbol``, ``year``,
``startDate``, ``endDate``) and ``data`` holding three statements, ``bs``
(balance sheet), ``cf`` (cash flow) and ``ic`` (income statement), each an
array of ``{concept, label, unit, value}`` items.

Three concerns are handled here, all as JVM-side expressions:

* **Readability.** A file is readable only when its text, ignoring
  surrounding white space, is exactly one JSON object.  Spark's JSON reader
  stops after the first value and ignores trailing text, so the check wraps
  the text twice in an array: ``[text]`` must hold exactly one element and
  ``[text,0]`` exactly two.  Both hold only when nothing but white space
  follows the object.  That check is lenient about quotes and control characters,
  so the text must also parse without a complaint from the strict reader.
* **Scalars as written.** Spark renders a JSON number read into a string
  column through ``double`` (``1e5`` becomes ``100000.0``).  Before parsing,
  numbers and booleans of the fields we read are quoted and their key gets
  the ``num:`` prefix, so the text survives exactly and the field's JSON type
  stays known.  Objects and arrays in item fields get the ``nest:`` prefix so
  they read as null.  In header fields an object or array reads as its JSON
  text, which starts with ``{`` or ``[``; only for such rare texts is the field
  read again as an object or array, and null if it is one.
* **Declared schema.** Documents are parsed with one declared schema, never
  inferred, so an empty or malformed statement cannot change column types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATEMENTS = ("bs", "cf", "ic")
HEADER_FIELDS = ("symbol", "year", "startDate", "endDate")
ITEM_FIELDS = ("concept", "label", "unit", "value")

NUMBER_PREFIX = "num:"
NESTED_PREFIX = "nest:"

# A JSON number, true or false after the key; an object or array after the key.
# Each pattern starts with the quoted key, a literal the regex engine can skip
# ahead to, which is far cheaper than trying an alternation at every quote.
_SCALAR_VALUE_REGEX = r'"{key}"(\s*:\s*)(-?[0-9][0-9.eE+\-]*|true|false)'
_NESTED_TAG_REGEX = r'"{key}"(\s*:\s*)(?=[\[{{])'

# Strict JSON reading: no single quotes, comments or other extensions.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _text_fields(names: tuple[str, ...]) -> list[T.StructField]:
    fields = []
    for n in names:
        fields.append(T.StructField(n, T.StringType()))
        fields.append(T.StructField(NUMBER_PREFIX + n, T.StringType()))
    return fields


ITEM_READ_TYPE = T.StructType(_text_fields(ITEM_FIELDS))
STATEMENT_READ_TYPE = T.ArrayType(ITEM_READ_TYPE)

# Schema used to parse a normalised filing document.
FILING_READ_SCHEMA = T.StructType(
    _text_fields(HEADER_FIELDS)
    + [
        T.StructField("data", T.StructType([T.StructField(s, STATEMENT_READ_TYPE) for s in STATEMENTS])),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

def filing_read_schema(statements: tuple[str, ...] = STATEMENTS) -> T.StructType:
    """Read schema holding the header and only the chosen statements; the
    parser skips the others without building them."""
    return T.StructType(
        _text_fields(HEADER_FIELDS)
        + [
            T.StructField("data", T.StructType([T.StructField(s, STATEMENT_READ_TYPE) for s in statements])),
            T.StructField("_corrupt_record", T.StringType()),
        ]
    )


# Schema of a parsed document with the header only; nested data is skipped.
HEADER_READ_SCHEMA = T.StructType(_text_fields(HEADER_FIELDS) + [T.StructField("_corrupt_record", T.StringType())])

# Public item and statement types: every field is text as written.
ITEM_TYPE = T.StructType([T.StructField(n, T.StringType()) for n in ITEM_FIELDS])
STATEMENT_TYPE = T.ArrayType(ITEM_TYPE)


def is_single_json_object(text: str | Column) -> Column:
    """True when ``text``, ignoring surrounding white space, is one JSON object."""
    t = _col(text)
    return F.coalesce(
        t.rlike(r"^\s*\{")
        & (F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2)
        & (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1)
        & F.from_json(t, "_none string, _corrupt_record string", JSON_OPTIONS).getField("_corrupt_record").isNull(),
        F.lit(False),
    )


def normalize_scalars(text: str | Column, keys: tuple[str, ...] = HEADER_FIELDS + ITEM_FIELDS,
                      nested_keys: tuple[str, ...] = ITEM_FIELDS) -> Column:
    """Quote numbers and booleans of ``keys``; tag objects and arrays of ``nested_keys``.

    ``"value": 1.0`` becomes ``"num:value": "1.0"`` and ``"label": {..}``
    becomes ``"nest:label": {..}``.  Inside JSON strings a quote is always
    escaped, so a key pattern cannot match string content.
    """
    t = _col(text)
    for key in keys:
        t = F.regexp_replace(t, _SCALAR_VALUE_REGEX.format(key=key), f'"{NUMBER_PREFIX}{key}"$1"$2"')
    for key in nested_keys:
        t = F.regexp_replace(t, _NESTED_TAG_REGEX.format(key=key), f'"{NESTED_PREFIX}{key}"$1')
    return t


def parse_filing(text: str | Column, schema: T.StructType = FILING_READ_SCHEMA) -> Column:
    """Parse filing text with a declared schema after scalar normalisation.

    Only keys the schema reads are normalised; a header-only schema leaves
    the statements untouched.
    """
    if "data" not in schema.fieldNames():
        return F.from_json(normalize_scalars(text, HEADER_FIELDS, ()), schema, JSON_OPTIONS)
    return F.from_json(normalize_scalars(text, HEADER_FIELDS + ITEM_FIELDS, ITEM_FIELDS), schema, JSON_OPTIONS)


def _unless_nested(value: Column, name: str, text: str | Column) -> Column:
    """``value`` unless it is the JSON text of an object or array.

    A string field holding an object or array reads as that JSON text.  A text that
    starts like one, which genuine strings almost never do, is told apart by reading the
    top-level field as one: that fails for a string.
    """

    def holds(kind: str) -> Column:
        return F.from_json(_col(text), f"{name} {kind}", JSON_OPTIONS).getField(name).isNotNull()

    nested = F.when(value.startswith("["), holds("array<string>")).when(value.startswith("{"), holds("map<string,string>"))
    return F.when(~F.coalesce(nested, F.lit(False)), value)


def scalar_text(parsed: Column, name: str, text: str | Column = "content") -> Column:
    """A scalar field as text: strings unquoted, numbers and booleans as written,
    null when absent, null, an object or an array.  ``text`` is the raw
    document the field was parsed from."""
    return F.coalesce(_unless_nested(parsed.getField(name), name, text), parsed.getField(NUMBER_PREFIX + name))


def string_field(parsed: Column, name: str, text: str | Column = "content") -> Column:
    """A field's value only when it is a JSON string, else null."""
    return _unless_nested(parsed.getField(name), name, text)


def header_text(name: str, text: str | Column = "content") -> Column:
    """A top-level text field outside the parsed header, read from the raw document."""
    return F.from_json(_col(text), f"{name} string", JSON_OPTIONS).getField(name)


def header_string(name: str, text: str | Column = "content") -> Column:
    """A top-level field outside the parsed header, when it is a JSON string, else null."""
    value = _unless_nested(header_text(name, text), name, text)

    def holds(kind: str) -> Column:
        return F.from_json(_col(text), f"{name} {kind}", JSON_OPTIONS).getField(name).isNotNull()

    written_plain = value.rlike(r"^(-?[0-9][0-9.eE+\-]*|true|false)$") & (holds("double") | holds("boolean"))
    return F.when(~F.coalesce(written_plain, F.lit(False)), value)


def item_text(element: Column, name: str) -> Column:
    """An item field as text; objects and arrays were tagged away before
    parsing, so this needs nothing but the element itself."""
    return F.coalesce(element.getField(name), element.getField(NUMBER_PREFIX + name))


def statement_elements(parsed: Column, statement: str, text: str | Column = "content") -> Column:
    """One statement's array as parsed from ``text``; null when it is missing, null or no array.

    The parser gives up a whole array for one element that is no object, so an array
    it complained about is read again without such elements.
    """
    elements = parsed.getField("data").getField(statement)
    objects = F.filter(
        F.transform(statement_array(normalize_scalars(text), statement), lambda e: F.coalesce(e, F.lit("null"))),
        lambda e: e.startswith("{") | (e == "null"),
    )
    again = F.from_json(F.concat(F.lit("["), F.array_join(objects, ","), F.lit("]")), STATEMENT_READ_TYPE, JSON_OPTIONS)
    return F.when(elements.isNull() & parsed.getField("_corrupt_record").isNotNull(), again).otherwise(elements)


def statement_items(parsed: Column, statement: str) -> Column:
    """One statement as ``array<struct<concept,label,unit,value>>`` of text.

    A null element stays null; a missing, null or non-array statement is null.
    """
    return F.transform(
        statement_elements(parsed, statement),
        lambda e: F.when(
            e.isNotNull(),
            F.struct(*[item_text(e, n).alias(n) for n in ITEM_FIELDS]),
        ),
    )


def raw_data(text: str | Column) -> Column:
    """The document's ``data`` object as a map of key to raw JSON text; null
    when ``data`` is absent, null or not an object.  Tells a missing statement
    from a null one and an array from any other value."""
    return F.from_json(_col(text), "data map<string,string>", JSON_OPTIONS).getField("data")


def statement_array(text: str | Column, statement: str) -> Column:
    """A statement's elements as JSON text; null when it isn't an array, also when it is a
    string that looks like one."""
    parsed = F.from_json(_col(text), f"data struct<{statement}: array<string>>", JSON_OPTIONS)
    return parsed.getField("data").getField(statement)


def statement_not_array(data: Column, statement: str, text: str | Column = "content") -> Column:
    """The statement is present, not null and not an array."""
    return F.coalesce(data.getItem(statement).isNotNull() & statement_array(text, statement).isNull(), F.lit(False))
