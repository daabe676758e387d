"""Column functions for strict JSON parsing. Each returns null for malformed input.

Spark's parsers cannot flatten a document: ``parse_json`` sorts keys, rejects duplicate keys and
normalizes numbers, and ``from_json`` needs the depth in advance. Flattening therefore uses the
standard library parser on Arrow batches, in one pass and without a shuffle. Documents may be nested
to any depth, and unpaired surrogate escapes are decoded as U+FFFD.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import count, repeat
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType
from pyspark.sql.pandas.types import to_arrow_type

from switchcast.schemas import DOUBLE, LONG, TEXT, columns

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLICE_ROWS = 256
# Numbers keep their original text. They are parsed to bytes to distinguish them from strings.
_LEAF_TYPES = {str: "string", bytes: "number", bool: "boolean", type(None): "null"}
_ESCAPE = re.compile(
    r"\\(?:u[dD][89abAB]..\\u[dD][c-fC-F]..|(?P<half>u[dD][89a-fA-F][0-9a-fA-F]{2})|.)"
)
_SPACE = re.compile(r"[ \t\r\n]*")


def json_leaves(text: Column | str, separator: str = ".") -> Column:
    """Flatten JSON to an array of ``path``, ``leaf_type`` and string ``value``, one per path.

    If several leaves have the same path, the last one in the document is kept.
    """

    def to_entry(path: str, leaf: object) -> tuple:
        leaf_type = type(leaf)
        return (
            path,
            _LEAF_TYPES[leaf_type],
            str(leaf).lower() if leaf_type is bool else leaf,
        )

    def extract(document: object) -> list[tuple]:
        leaves = dict(_iter_leaves(document, separator, lambda: map(str, count())))
        return [to_entry(path, leaf) for path, leaf in leaves.items()]

    return _apply_json_udf(
        text, extract, ArrayType(columns(path=TEXT, leaf_type=TEXT, value=TEXT))
    )


def json_shape(text: Column | str) -> Column:
    """Count ``leaves`` per ``path`` and ``leaf_type``, replacing array indices with ``*``."""

    def extract(document: object) -> list[tuple]:
        leaves = _iter_leaves(document, ".", lambda: repeat("*"))
        leaf_counts = Counter((path, type(leaf)) for path, leaf in leaves)
        return [
            (path, _LEAF_TYPES[leaf_type], n)
            for (path, leaf_type), n in leaf_counts.items()
        ]

    entry_schema = columns(path=TEXT, leaf_type=TEXT, leaves=LONG)
    return _apply_json_udf(text, extract, ArrayType(entry_schema))


def with_json_fields(
    rows: DataFrame, text: str, field_types: Mapping[tuple[str, ...], type]
) -> DataFrame:
    """Add a ``fields`` struct of the values at the given key paths, each named after its last key.

    ``field_types`` maps each path to ``str`` or ``float``. Missing values and values of another
    JSON type are null. Documents are parsed natively where Spark is reliable, and only the rest
    fall back to a Python UDF.
    """

    def get_field(value: object, path: tuple[str, ...], dtype: type) -> object:
        for key in path:
            value = value.get(key) if type(value) is dict else None
        return dtype(value) if type(value) is (str if dtype is str else bytes) else None

    def extract(document: object) -> tuple:
        return tuple(
            [get_field(document, path, dtype) for path, dtype in field_types.items()]
        )

    def get_variant_field(path: tuple[str, ...], dtype: type) -> Column:
        json_path = "".join(f"['{key}']" for key in path)
        value = F.try_variant_get("listed", f"$[0]{json_path}", "variant")
        variant_type = F.schema_of_variant(value)
        if dtype is str:
            return F.when(variant_type == "STRING", value.cast("string")).alias(
                path[-1]
            )
        return F.when(
            ~variant_type.isin("STRING", "BOOLEAN"), value.try_cast("double")
        ).alias(path[-1])

    # Spark ignores trailing content, so wrap the text in an array with a sentinel it must reach.
    sentinel, body = uuid4().hex, F.col(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{sentinel}"]')))
    is_reliable = (
        F.try_variant_get("listed", "$[1]", "string") == sentinel
    ) & ~body.rlike(r"\\u[dD]")
    native_fields = F.when(
        is_reliable,
        F.struct(
            *(get_variant_field(path, dtype) for path, dtype in field_types.items())
        ),
    )
    schema = columns(
        **{
            path[-1]: TEXT if dtype is str else DOUBLE
            for path, dtype in field_types.items()
        }
    )
    fallback_fields = _apply_json_udf(F.when(F.isnull("fields"), body), extract, schema)
    parsed_df = (
        rows.withColumn("listed", wrapped)
        .withColumn("fields", native_fields)
        .drop("listed")
    )
    return parsed_df.withColumn("fields", F.coalesce("fields", fallback_fields))


def _apply_json_udf(
    text: Column | str, extract: Callable, return_type: DataType
) -> Column:
    arrow_type = to_arrow_type(return_type)

    def parse_batch(texts: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            object_pairs_hook=_deduplicate_keys,
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=_reject_constant,
        )

        def parse_row(body: str | None) -> object:
            try:
                return extract(_parse(body, decoder)) if body else None
            except ValueError:
                return None

        # Work in slices to limit memory: Python objects are much larger than their Arrow form.
        slices = (
            texts[start : start + _SLICE_ROWS]
            for start in range(0, len(texts), _SLICE_ROWS)
        )
        results = [
            pa.array(list(map(parse_row, chunk.to_pylist())), arrow_type)
            for chunk in slices
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Nondeterministic, so that the optimizer never copies the UDF into a filter and parses twice.
    return F.arrow_udf(parse_batch, return_type).asNondeterministic()(text)


def _parse(body: str, decoder: json.JSONDecoder) -> object:
    if "\\ud" in body or "\\uD" in body:
        body = _ESCAPE.sub(
            lambda escape: "\\ufffd" if escape["half"] else escape[0], body
        )
    try:
        return decoder.decode(body)
    except RecursionError:
        return _parse_iteratively(body, decoder)


def _parse_iteratively(body: str, decoder: json.JSONDecoder) -> object:
    """Parse JSON with an explicit container stack, using the decoder only for keys and scalars."""
    position, stack = 0, []

    def consume(*tokens: str) -> str | None:
        nonlocal position
        position = _SPACE.match(body, position).end()
        token = body[position : position + 1]
        position += token in tokens
        return token if token in tokens else None

    def parse_scalar() -> object:
        nonlocal position
        if consume("[", "{"):
            raise ValueError("a key must be a string")
        value, position = decoder.raw_decode(body, position)
        return value

    while True:
        if stack and stack[-1][0] == "}":
            stack[-1][1].append(key := parse_scalar())
            if type(key) is not str or not consume(":"):
                raise ValueError("expected a key and a colon")
        if opener := consume("[", "{"):
            closer, value = ("]", []) if opener == "[" else ("}", {})
            if not consume(closer):
                stack.append((closer, []))
                continue
        else:
            value = parse_scalar()

        while stack:
            closer, items = stack[-1]
            items.append(value)
            if consume(","):
                break
            if not consume(closer):
                raise ValueError(f"expected a comma or {closer}")
            stack.pop()
            value = (
                items
                if closer == "]"
                else _deduplicate_keys(list(zip(items[::2], items[1::2])))
            )
        else:
            if not _SPACE.fullmatch(body, position):
                raise ValueError("text follows the document")
            return value


def _deduplicate_keys(pairs: list[tuple[str, object]]) -> dict:
    """Build a dict in which a duplicate key takes the value and position of its last occurrence."""
    members = dict(pairs)
    if len(members) < len(pairs):
        for key, _ in pairs:
            members[key] = members.pop(key)
    return members


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _iter_leaves(
    document: object, separator: str, index_labels: Callable[[], Iterable[str]]
) -> Iterator[tuple[str, object]]:
    """Yield ``(path, leaf)`` pairs in document order, without recursion."""
    path_parts, stack = [""], [iter([("", document)])]
    while stack:
        prefix = None
        for name, value in stack[-1]:
            value_type = type(value)
            if value_type is dict or value_type is list:
                path_parts.append("" if value is document else name + separator)
                children = (
                    iter(value.items())
                    if value_type is dict
                    else zip(index_labels(), value)
                )
                stack.append(children)
                break
            prefix = "".join(path_parts) if prefix is None else prefix
            yield prefix + name, value
        else:
            path_parts.pop()
            stack.pop()
