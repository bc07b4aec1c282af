"""Strict parsing of JSON string columns, with no partial results."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermofleet.functions.expressions import ColumnOrName, bind

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# A random key prevents JSON injection: a body cannot close the envelope early and forge the rest.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def parse_document(body: ColumnOrName, schema: str, allow_nan: bool = False) -> Column:
    """Parse `body`, returning null unless it is exactly one well-formed value matching `schema`.

    On its own, `from_json` ignores trailing text, accepts an object in place of an array and
    returns partial results for corrupt input. Wrapping the body in an envelope exposes these errors.
    """
    prefix = f'{{"{_SENTINEL}":{{"content":['
    suffix = f'],"{_SENTINEL}":[]}}}}'
    envelope = F.from_json(
        F.concat(F.lit(prefix), body, F.lit(suffix)),
        f"{_SENTINEL} map<string, array<{schema}>>, damage string",
        {
            "columnNameOfCorruptRecord": "damage",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": str(allow_nan).lower(),
        },
    )

    def extract_content(parsed: Column) -> Column:
        has_expected_keys = F.map_keys(parsed[_SENTINEL]) == F.lit(
            ["content", _SENTINEL]
        )
        values = parsed[_SENTINEL]["content"]
        is_valid = (
            has_expected_keys & parsed.damage.isNull() & (F.array_size(values) == 1)
        )
        return F.when(is_valid, F.get(values, 0))

    return bind(envelope, extract_content)


def parse_records(body: ColumnOrName, fields: str, allow_nan: bool = False) -> Column:
    """Parse `body` as an array of objects with the given fields; return null for anything else."""
    records = parse_document(body, f"array<struct<{fields}>>", allow_nan)
    return bind(records, lambda parsed: F.when(~has_null(parsed), parsed))


def has_null(values: Column) -> Column:
    """Check whether an array contains a null element."""
    return F.exists(values, lambda value: value.isNull())


def quote_numbers(body: ColumnOrName) -> Column:
    """Quote the JSON numbers in `body` to preserve their text, so 23.10 is not read as 23.1."""
    pattern = (
        rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])'
    )
    return F.regexp_replace(body, pattern, '$1"$2"')
