"""Text forms of raw bytes and of relaxed extended JSON values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Strict JSON: single-quoted strings are not JSON.
STRICT_JSON = {"allowSingleQuotes": "false"}

# Wrapper keys of extended JSON whose value is the plain text of the scalar.
EXTENDED_WRAPPERS = ["$oid", "$numberDecimal", "$numberLong", "$numberInt", "$numberDouble"]

# One wrapper object with a single scalar inside, as in {"$oid": "65a5..."}.
WRAPPED_PATTERN = (
    r'^\{\s*"\$(oid|numberDecimal|numberLong|numberInt|numberDouble)"\s*:\s*"?([^"{}\[\]]*?)"?\s*\}$'
)


def utf8_text(raw: Column) -> Column:
    """Bytes decoded as UTF-8 text; NULL stays NULL, empty bytes give ''.

    Bytes that are not valid UTF-8 give NULL rather than text with replaced
    characters, so such a value can never read as a JSON object.
    """
    return F.try_validate_utf8(raw.cast("string"))


def unwrap_extended(value: Column) -> Column:
    """Unwrap ``{"$oid": h}``-style values to their text; plain values pass through.

    A pattern match rather than a JSON parse: it runs only on values that
    start with a brace and costs one scan of the value.
    """
    return F.when(
        value.startswith("{") & value.rlike(WRAPPED_PATTERN), F.regexp_extract(value, WRAPPED_PATTERN, 2)
    ).otherwise(value)


def only_object(text: Column, digest: Column, fields: StructType, name: str) -> Column:
    """``text`` read as one JSON object, for ``inline``: one row with the struct ``name``.

    The struct is NULL for anything else, also for an object that other text follows.
    The parser stops at the end of a value and ignores the rest, so the object is read
    as the first of two array elements; the second holds ``digest``, a hash of the text
    that the text cannot hold itself.  Only if it follows directly did the object end
    where the text does.

    Declare ``fields`` as text, so that no value of another type fails the object: a
    nested object then arrives as its JSON text, to be read on its own.
    """
    mark = fields.names[0]
    pair = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{mark}":"'), digest.cast("string"), F.lit('"}]')), ArrayType(fields), STRICT_JSON
    )

    def first(read: Column) -> Column:
        whole = (F.size(read) == 2) & (read[1].getField(mark) == digest.cast("string"))
        return F.struct(F.when(whole, read[0]).alias(name))

    # The lambda names the parsed array, so looking at both elements does not parse the text twice.
    return F.transform(F.array(pair), first)
