"""Decoding and validating message-bus topics (bets, odds updates, game updates).

A message row has the columns of a Kafka source (``topic``, ``partition``,
``offset``, ``timestamp``, ``value`` ...).  ``value`` must be UTF-8 text
holding one JSON object with every required key; the id key must not be
null.  Everything here is built from Spark expressions (``is_valid_utf8``,
``try_parse_json`` into a VARIANT, ``json_object_keys``), so decoding runs
inside whole-stage code generation with no Python in the loop, and the same
functions serve batch reads and streaming micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.timeutil import iso_instant

REJECT_REASONS = ["bad_utf8", "bad_json", "not_object", "missing_key", "null_id"]


@dataclass(frozen=True)
class Topic:
    """One message topic: its id key, required keys and decoded column types."""

    name: str
    table: str
    id_key: str
    fields: tuple[tuple[str, str], ...]  # (key, Spark type); "instant" = zone-less ISO text read as UTC

    @property
    def keys(self) -> list[str]:
        return [k for k, _ in self.fields]

    @property
    def columns(self) -> list[str]:
        return self.keys + ["ingested_at"]


BETS = Topic(
    "bets",
    "bets",
    "bet_id",
    (
        ("bet_id", "string"),
        ("user_id", "string"),
        ("game_id", "string"),
        ("market_type", "string"),
        ("selection", "string"),
        ("stake", "decimal(18,2)"),
        ("odds", "double"),
        ("bet_time", "instant"),
    ),
)
ODDS_UPDATES = Topic(
    "odds_updates",
    "odds_ticks",
    "odds_event_id",
    (
        ("odds_event_id", "string"),
        ("game_id", "string"),
        ("sportsbook", "string"),
        ("market_type", "string"),
        ("home_odds", "double"),
        ("away_odds", "double"),
        ("spread", "double"),
        ("total_points", "double"),
        ("event_time", "instant"),
    ),
)
GAME_UPDATES = Topic(
    "game_updates",
    "game_ticks",
    "game_event_id",
    (
        ("game_event_id", "string"),
        ("game_id", "string"),
        ("game_status", "string"),
        ("home_score", "bigint"),
        ("away_score", "bigint"),
        ("event_time", "instant"),
    ),
)

TOPICS = {t.name: t for t in (BETS, ODDS_UPDATES, GAME_UPDATES)}


def _text() -> Column:
    return F.col("value").cast("string")


def whole_json(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else.

    The parser stops after the first value.  As an array's first element, followed by a hash of
    the text, the value must reach to the end of the text for the hash to be the second element.
    """
    end = F.xxhash64(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]")))
    return F.coalesce(F.try_variant_get(whole, "$[1]", "bigint") == end, F.lit(False)) & F.try_parse_json(text).isNotNull()


def reject_reason(topic: Topic) -> Column:
    """The first failed validity rule of a message, or NULL when it is valid."""
    text = _text()
    parsed = F.try_parse_json(text)
    keys = F.json_object_keys(text)
    required = F.array(*[F.lit(k) for k in topic.keys])
    id_value = F.try_variant_get(parsed, f"$.{topic.id_key}", "string")
    return (
        F.when(F.col("value").isNull() | ~F.is_valid_utf8(text), F.lit("bad_utf8"))
        .when(~whole_json(text), F.lit("bad_json"))
        .when(~F.schema_of_variant(parsed).startswith("OBJECT"), F.lit("not_object"))
        .when(F.size(F.array_except(required, keys)) > 0, F.lit("missing_key"))
        .when(id_value.isNull(), F.lit("null_id"))
    )


def _field(parsed: Column, key: str, kind: str) -> Column:
    if kind == "instant":
        return iso_instant(F.try_variant_get(parsed, f"$.{key}", "string"))
    return F.try_variant_get(parsed, f"$.{key}", kind)


def classify(messages: DataFrame, topic: Topic) -> DataFrame:
    """Add ``reason`` (NULL for valid messages) to raw message rows."""
    return messages.withColumn("reason", reject_reason(topic))


def decode(classified: DataFrame, topic: Topic) -> DataFrame:
    """Decoded payload columns of the valid messages, plus their bus coordinates.

    Text values are kept exactly; numbers are cast to the declared types;
    ``ingested_at`` is the message's bus timestamp.
    """
    parsed = F.try_parse_json(_text())
    valid = classified.filter(F.col("reason").isNull())
    return valid.select(
        *[_field(parsed, k, kind).alias(k) for k, kind in topic.fields],
        F.col("timestamp").alias("ingested_at"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
    )


def decode_all(classified: DataFrame, topic: Topic) -> DataFrame:
    """Every message with its coordinates and reason; payload columns only for valid ones.

    One projection serves both outcomes of validation, so a single pass over
    the topic can land the valid messages and quarantine the rest.
    """
    parsed = F.try_parse_json(_text())
    ok = F.col("reason").isNull()
    return classified.select(
        *[F.when(ok, _field(parsed, k, kind)).alias(k) for k, kind in topic.fields],
        F.col("timestamp").alias("ingested_at"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        "topic",
        "reason",
        F.when(~ok, F.col("value")).alias("value"),
    )


def first_arrival(decoded: DataFrame, topic: Topic) -> DataFrame:
    """One row per id: its valid message with the smallest (timestamp, partition, offset).

    A grouped ``min`` over a struct led by the bus coordinates; it combines
    map-side, so resends and replays collapse before the shuffle.
    """
    payload = [k for k in topic.columns if k != topic.id_key]
    best = F.min(
        F.struct(
            F.col("ingested_at").alias("_ts"),
            F.col("_partition").alias("_p"),
            F.col("_offset").alias("_o"),
            *[F.col(c).alias(c) for c in payload],
        )
    )
    return decoded.groupBy(topic.id_key).agg(best.alias("_m")).select(
        topic.id_key, *[F.col(f"_m.{c}").alias(c) for c in payload]
    )


def landed_table(messages: DataFrame, topic: Topic) -> DataFrame:
    """The keyed table an ingest job lands from ``messages``: first valid arrival per id."""
    return first_arrival(decode(classify(messages, topic), topic), topic)


def rejected(messages: DataFrame, topic: Topic) -> DataFrame:
    """Invalid messages with their reason, coordinates and raw value."""
    return classify(messages, topic).filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "value", "reason"
    )


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected messages per topic and reason; a message present twice (same coordinates) counts once."""
    return (
        rejects.select("topic", "reason", "partition", "offset")
        .distinct()
        .groupBy("topic", "reason")
        .agg(F.count(F.lit(1)).alias("message_count"))
    )
