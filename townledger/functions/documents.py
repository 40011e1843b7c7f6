"""Parse JSON documents that may be truncated, contain extra data or not match the schema."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Field name for the envelope and its end marker. Randomized so that input cannot spoof either.
_SENTINEL_FIELD = f"seal_{uuid4().hex[:16]}"


def parse_json_document(text: Column, schema: str) -> Column:
    """``text`` with the fields of the struct type ``schema``; null unless one complete JSON object.

    ``from_json`` alone ignores whatever follows the first value, so the text is parsed as the first
    item of a list, whose second is reached only if the text is well formed. It also gives up a
    whole list for one value of the wrong shape. Only such documents are parsed a second time, level
    by level, which turns just the misfitting values into nulls and reads all others as before.
    """
    envelope_field = StructField(
        _SENTINEL_FIELD,
        ArrayType(StructType.fromDDL(schema).add(_SENTINEL_FIELD, "boolean")),
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misfit"}
    parsed = F.from_json(
        wrapped_json, StructType().add("misfit", "string").add(envelope_field), options
    )

    def extract_elements(envelope: Column) -> Column:
        reparsed = _parse_elementwise(envelope["misfit"], StructType([envelope_field]))
        return F.when(envelope["misfit"].isNull(), envelope[_SENTINEL_FIELD]).otherwise(
            reparsed[_SENTINEL_FIELD]
        )

    def extract_document(elements: Column) -> Column:
        return F.when(
            (F.array_size(elements) == 2) & F.get(elements, 1)[_SENTINEL_FIELD],
            F.get(elements, 0),
        )

    return _pipe(parsed, extract_elements, extract_document)


def _parse_elementwise(text: Column, data_type: DataType) -> Column:
    """Parse JSON text as an array, map, scalar or struct, handling array elements individually."""
    if isinstance(data_type, ArrayType):
        return _parse_deferred_fields(
            F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS), data_type
        )
    if isinstance(data_type, MapType):
        return F.from_json(text, data_type, _STRICT_JSON_OPTIONS)
    if not isinstance(data_type, StructType):
        return text.try_cast(data_type)
    shallow_schema = StructType(
        [StructField(f.name, _to_shallow_schema(f.dataType)) for f in data_type]
    )
    record = F.from_json(text, shallow_schema, _STRICT_JSON_OPTIONS)

    def parse_fields(shallow_record: Column) -> Column:
        return F.struct(
            *(
                _parse_deferred_fields(shallow_record[f.name], f.dataType).alias(f.name)
                for f in data_type
            )
        )

    return F.when(
        text.startswith("{"),
        record if shallow_schema == data_type else _pipe(record, parse_fields),
    )


def _to_shallow_schema(data_type: DataType) -> DataType:
    """Substitute strings for the types that one mismatched array element would invalidate."""
    if isinstance(data_type, ArrayType):
        return ArrayType(StringType())
    fields = data_type if isinstance(data_type, StructType) else []
    return (
        StringType()
        if any(_to_shallow_schema(f.dataType) != f.dataType for f in fields)
        else data_type
    )


def _parse_deferred_fields(shallow_value: Column, data_type: DataType) -> Column:
    if _to_shallow_schema(data_type) == data_type:
        return shallow_value
    if isinstance(data_type, ArrayType):
        return F.transform(
            shallow_value,
            lambda element: _parse_elementwise(element, data_type.elementType),
        )
    return _parse_elementwise(shallow_value, data_type)


def _pipe(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply ``steps`` in order, evaluating each input once even if it is referenced repeatedly."""
    wrapped = F.array(value)
    for step in steps:
        wrapped = F.transform(wrapped, step)
    return wrapped[0]
