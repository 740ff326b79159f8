"""JSON message expressions: encode records, decode them leniently or as text, validate them.

The larger expressions are built once and kept, as a streaming loader needs them for every batch.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from traintrack import schemas as S

# A date text the target accepts: a date, or a date and time with up to six fraction digits.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def timestamp_text(c: Column) -> Column:
    """Zone-less timestamp text: 'yyyy-MM-dd HH:mm:ss' plus '.ffffff' only when the fraction is not zero.

    Built from the zone-less value's own text, which, unlike date formatting,
    never passes through the session time zone.
    """
    text = c.cast("timestamp_ntz").cast("string")
    frac = F.regexp_extract(text, r"\.([0-9]+)$", 1)
    whole = F.regexp_replace(text, r"\.[0-9]+$", "")
    return F.when(frac == "", whole).otherwise(F.concat(whole, F.lit("."), F.rpad(frac, 6, "0")))


def encode_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object per row with a member per column; NULL kept as JSON null."""
    columns = columns or df.columns
    types = dict(df.dtypes)
    members = []
    for c in columns:
        if types[c].startswith("timestamp"):
            members.append(timestamp_text(F.col(c)).alias(c))
        else:
            members.append(F.col(c))
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


END = "_end"

# Every record field read as text, plus a member that only the closing mark has.
_TEXT_SCHEMA = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in [*S.RECORD_COLUMNS, END]]))
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The parser rewrites numbers with a fraction or an exponent, and -0. In texts that may hold one, each number is
# first turned into a string between two of these signs, a code point that Unicode reserves for internal use.
_AS_SENT = "\ufdd0"
_REWRITTEN = r"[0-9][.eE][-+0-9]|-0\s*[,}\]]"
_OTHER_TEXT = r'\G(?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_EACH_NUMBER = rf"(?s)({_OTHER_TEXT})({_NUMBER})(?=\s*+[,}}\]])"


def _numbers_as_sent(text: Column) -> Column:
    """The text with its numbers as marked strings, where the parser would change one; invalid text stays invalid."""
    marked = F.regexp_replace(text, _EACH_NUMBER, f'$1"{_AS_SENT}$2{_AS_SENT}"')
    return F.when(text.rlike(_REWRITTEN) & ~text.contains(F.lit(_AS_SENT)), marked).otherwise(text)


def parse_json(value: str | Column = "value") -> Column:
    """The message parsed once into a struct of the 28 record fields as text.

    Strings come through as given; numbers, booleans and nested values as
    their JSON text. Anything but one complete JSON object gives a NULL struct.
    The text is parsed as the first of two array elements. The second is a closing
    mark with the text's digest, which no text can contain itself, so text after
    the object or a second object can't pass unseen.
    """
    text = F.col(value) if isinstance(value, str) else value
    digest = F.md5(text)
    closed = F.concat(F.lit("["), _numbers_as_sent(text), F.lit(f',{{"{END}":"'), digest, F.lit('"}]'))
    marked = F.from_json(closed, _TEXT_SCHEMA, _JSON_OPTIONS)
    whole = F.transform(F.array(marked), lambda m: F.when((F.size(m) == 2) & (F.get(m, F.lit(1))[END] == digest), F.get(m, F.lit(0))))
    return F.get(whole, F.lit(0))


def is_object(r: Column) -> Column:
    """True when the message was one JSON object, ``{}`` included."""
    return r.isNotNull()


def member_text(r: Column, name: str) -> Column:
    """A member's value as text: strings as given, other JSON values as their JSON text."""
    text = r.getField(name)
    return F.when(text.contains(F.lit(_AS_SENT)), F.regexp_replace(text, f'"?{_AS_SENT}"?', "")).otherwise(text)


def integer_from_text(text: Column, sql_type: str) -> Column:
    """An integer written as digits with an optional sign; anything else gives NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(sql_type))


def decoded_fields(v: Column) -> list[Column]:
    """The 28 record fields of a parsed object as a lenient decoder takes them.

    staffid and the scores accept a JSON integer or a string holding one, other
    values make that field NULL; the remaining fields are text.
    """
    out = []
    for name, kind in S.RECORD_FIELDS:
        text = member_text(v, name)
        if kind in ("bigint", "int"):
            out.append(integer_from_text(text, kind).alias(name))
        else:
            out.append(text.alias(name))
    return out


def text_fields(v: Column) -> list[Column]:
    """The 28 record fields of a parsed object, every one as text."""
    return [member_text(v, name).alias(name) for name in S.RECORD_COLUMNS]


def bad_integer_members(v: Column) -> Column:
    """Reason for an integer member that is present but not an integer, else NULL."""
    checks = []
    for name in S.INTEGER_FIELDS:
        text = member_text(v, name)
        checks.append(F.when(text.isNotNull() & ~text.rlike(INTEGER_TEXT), F.lit(f"bad_integer:{name}")))
        kind = dict(S.RECORD_FIELDS)[name]
        checks.append(
            F.when(text.rlike(INTEGER_TEXT) & text.try_cast(kind).isNull(), F.lit(f"bad_integer:{name}"))
        )
    return F.coalesce(*checks)


def parse_timestamp(text: str | Column) -> Column:
    """A date text as a timestamp: a date gives midnight; any other form gives NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


@cache
def rejection_reason(dates_are_text: bool = True) -> Column:
    """First failed check of a decoded record, or NULL when it can be loaded.

    The key must be present; then, field by field in record order, a date text
    must parse and a text must fit its width once trailing spaces are ignored.
    """
    checks = [F.when(F.col(S.KEY).isNull(), F.lit("null_key"))]
    for name, kind in S.RECORD_FIELDS:
        c = F.col(name)
        if kind == "timestamp_ntz" and dates_are_text:
            checks.append(F.when(c.isNotNull() & parse_timestamp(c).isNull(), F.lit(f"bad_timestamp:{name}")))
        elif name in S.TEXT_WIDTHS:
            checks.append(F.when(F.length(F.rtrim(c)) > S.TEXT_WIDTHS[name], F.lit(f"too_wide:{name}")))
    return F.coalesce(*checks)


@cache
def typed_record(age_integer: bool = False) -> tuple[Column, ...]:
    """Decoded record columns converted to the target's types."""
    out = []
    for name, kind in S.RECORD_FIELDS:
        c = F.col(name)
        if kind == "timestamp_ntz":
            out.append(parse_timestamp(c).alias(name))
        elif name == "age" and age_integer:
            out.append(integer_from_text(F.trim(c), "int").alias(name))
        else:
            out.append(c.cast(_spark_type(kind)).alias(name))
    return tuple(out)


def _spark_type(kind: str) -> T.DataType:
    return {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType()}[kind]
