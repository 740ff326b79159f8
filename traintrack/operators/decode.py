"""Decoding, curation, validation and re-encoding of message logs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traintrack import schemas as S
from traintrack.functions import messages as M


@cache
def _parsed() -> Column:
    """The message text parsed, as column ``_v``."""
    return M.parse_json("value").alias("_v")


@cache
def _object_fields() -> tuple[Column, ...]:
    """``_obj``, true when ``_v`` is a JSON object, and its 28 decoded fields."""
    v = F.col("_v")
    return (M.is_object(v).alias("_obj"), *M.decoded_fields(v))


def _once(parsed: DataFrame, keep: list[str], fields: Sequence[Column]) -> DataFrame:
    """Projects decoded fields so that the message is parsed once per row.

    The fields come out of a one-element generator. Filters on them then stay
    above it; pushed below a plain projection they would be rewritten in
    terms of the raw text and parse it again for every field they mention.
    """
    return parsed.select(*keep, F.inline(F.array(F.struct(*fields))))


def decode_lenient(log: DataFrame) -> DataFrame:
    """Every message with ``parsed`` and its 28 fields (all NULL when not a JSON object)."""
    v = M.parse_json("value")
    parsed = log.select("msg_offset", v.alias("_v"))
    ok = M.is_object(F.col("_v"))
    fields = [F.when(ok, c).alias(name) for c, name in zip(M.decoded_fields(F.col("_v")), S.RECORD_COLUMNS)]
    return _once(parsed, ["msg_offset"], [ok.alias("parsed"), *fields])


def curate(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages that are JSON objects, decoded to the 28 fields; others are dropped.

    ``keep`` carries further log columns, such as the timestamp, alongside.
    """
    keep = keep or []
    rows = _once(log.select("msg_offset", *keep, _parsed()), ["msg_offset", *keep], _object_fields())
    return rows.filter(F.col("_obj")).drop("_obj")


def conform(log: DataFrame) -> DataFrame:
    """Object messages reduced to exactly the 28 record keys, every value as text."""
    parsed = log.select("msg_offset", _parsed())
    v = F.col("_v")
    rows = _once(parsed, ["msg_offset"], [M.is_object(v).alias("_obj"), *M.text_fields(v)])
    return rows.filter(F.col("_obj")).drop("_obj")


class MessageNotObjectError(ValueError):
    """A log holds a message that is not a JSON object."""


def decode_strict(log: DataFrame) -> DataFrame:
    """The 28 text fields of every message; fails on the first message that is not an object.

    The check is one small aggregate (the smallest failing offset), run before
    the rows are handed back, so no row is returned or written on failure.
    """
    parsed = log.select("msg_offset", _parsed())
    bad = parsed.filter(~M.is_object(F.col("_v"))).agg(F.min("msg_offset").alias("m")).first()
    if bad is not None and bad["m"] is not None:
        raise MessageNotObjectError(f"message at msg_offset {bad['m']} is not a JSON object")
    return _once(parsed, ["msg_offset"], M.text_fields(F.col("_v")))


def reencode(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded records as JSON with exactly the 28 fields, NULLs as JSON null."""
    keep = keep or []
    value = F.to_json(F.struct(*[F.col(c) for c in S.RECORD_COLUMNS]), {"ignoreNullFields": "false"})
    return decoded.select("msg_offset", *keep, value.alias("value"))


def validated(decoded: DataFrame, dates_are_text: bool = True) -> DataFrame:
    """Adds ``reason`` (first failed check, NULL when loadable) and ``valid``."""
    reason = M.rejection_reason(dates_are_text)
    return decoded.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def coerce(decoded: DataFrame, age_integer: bool = False) -> DataFrame:
    """Decoded records in the target's types, with the fields that failed to convert."""
    typed = M.typed_record(age_integer)
    failed = []
    for name, col in zip(S.RECORD_COLUMNS, typed):
        failed.append(F.when(F.col(name).isNotNull() & col.isNull(), F.lit(name)))
    bad = F.concat_ws(",", *failed)
    return decoded.select("msg_offset", *typed, F.when(bad != "", bad).alias("bad_fields"))


def raw_rejection(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw messages with the reason a loader fed straight from the raw log refuses them.

    Unparsable and non-object messages give 'unparsable'; an integer member
    that is present but not an integer gives 'bad_integer:<field>'; then the
    record checks apply. Accepted rows carry their 28 decoded fields.
    """
    keep = ["msg_offset", *(keep or [])]
    parsed = log.select(*keep, _parsed())
    v = F.col("_v")
    first = F.when(~M.is_object(v), F.lit("unparsable")).otherwise(M.bad_integer_members(v))
    rows = _once(parsed, keep, [first.alias("_raw_reason"), *M.decoded_fields(v)])
    checked = validated(rows)
    return checked.withColumn("reason", F.coalesce(F.col("_raw_reason"), F.col("reason"))).withColumn(
        "valid", F.col("reason").isNull()
    ).drop("_raw_reason")


def outcome(log: DataFrame) -> DataFrame:
    """Each message's fate on the way to the target: unparsable, null_key, bad_timestamp, too_wide or valid."""
    parsed = log.select("msg_offset", _parsed())
    rows = _once(parsed, ["msg_offset"], _object_fields())
    reason = M.rejection_reason()
    kind = F.when(~F.col("_obj"), F.lit("unparsable")).otherwise(
        F.coalesce(F.split(reason, ":").getItem(0), F.lit("valid"))
    )
    return rows.select("msg_offset", kind.alias("outcome"))
