"""Message validation and first-arrival landing on small hand-made topics.

Every payload below is made up for the test; some are deliberately broken
(invalid UTF-8, truncated JSON, an array, missing keys, a null id).
"""

from __future__ import annotations

import datetime as dt
import json

from courtline.sources import messages as msg
from courtline.sources.kafka import topic_options
from courtline.sources.schemas import MESSAGES

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, 12, 0, tzinfo=UTC)


def _bet(**overrides):
    body = {"bet_id": "b1", "user_id": "u1", "game_id": "nba_1", "market_type": "moneyline",
            "selection": "Team Ö", "stake": 12.5, "odds": -110, "bet_time": "2026-01-01T11:59:00"}
    body.update(overrides)
    return json.dumps(body, ensure_ascii=False).encode("utf-8")


def _rows(values):
    return [("bets", p, o, T0 + dt.timedelta(seconds=s), 0, None, v) for (p, o, s, v) in values]


def test_reject_reasons(spark):
    missing = json.loads(_bet())
    del missing["odds"]
    values = [
        (0, 0, 0, b"\xff\xfe{}"),
        (0, 1, 1, b'{"bet_id": "b2", "user_id"'),
        (0, 2, 2, b'[{"bet_id": "b3"}]'),
        (0, 3, 3, json.dumps(missing).encode()),
        (0, 4, 4, _bet(bet_id=None)),
        (0, 5, 5, _bet(bet_id="ok", channel="app")),
        (0, 6, 6, _bet(bet_id="ok2", user_id=None)),
        (0, 7, 7, None),
    ]
    df = spark.createDataFrame(_rows(values), MESSAGES)
    reasons = {r.offset: r.reason for r in msg.classify(df, msg.BETS).collect()}
    assert reasons == {0: "bad_utf8", 1: "bad_json", 2: "not_object", 3: "missing_key", 4: "null_id",
                       5: None, 6: None, 7: "bad_utf8"}
    landed = {r.bet_id: r for r in msg.landed_table(df, msg.BETS).collect()}
    assert set(landed) == {"ok", "ok2"}
    assert landed["ok2"].user_id is None
    assert landed["ok"].selection == "Team Ö"
    assert str(landed["ok"].stake) == "12.50"
    assert landed["ok"].bet_time == dt.datetime(2026, 1, 1, 11, 59)


def test_text_after_the_object_is_bad_json(spark):
    tails = [b" xyz", _bet(), b",0] xyz", b"] xyz", b", 1", b" \n"]
    for topic, body in ((msg.BETS, _bet()), (msg.ODDS_UPDATES, None), (msg.GAME_UPDATES, None)):
        body = body or json.dumps({key: 1 for key in topic.keys}).encode()
        df = spark.createDataFrame(_rows([(0, k, k, body + tail) for k, tail in enumerate(tails)]), MESSAGES)
        reasons = [r.reason for r in msg.classify(df, topic).orderBy("offset").collect()]
        assert reasons == ["bad_json"] * 5 + [None]


def test_first_arrival_wins_by_time_partition_offset(spark):
    values = [
        (1, 10, 5, _bet(stake=3.0)),
        (0, 99, 5, _bet(stake=2.0)),   # same time, lower partition: this one is first
        (0, 1, 9, _bet(stake=1.0)),    # later time
    ]
    df = spark.createDataFrame(_rows(values), MESSAGES)
    row = msg.landed_table(df, msg.BETS).collect()
    assert len(row) == 1 and float(row[0].stake) == 2.0
    assert row[0].ingested_at == dt.datetime(2026, 1, 1, 12, 0, 5)


def test_reject_counts_count_each_message_once(spark):
    values = [(0, 1, 1, b"{"), (0, 1, 1, b"{"), (0, 2, 2, b"{")]
    df = spark.createDataFrame(_rows(values), MESSAGES)
    counts = msg.reject_counts(msg.rejected(df, msg.BETS)).collect()
    assert [(r.reason, r.message_count) for r in counts] == [("bad_json", 2)]


def test_topic_options_name_the_topic_and_pass_client_settings():
    options = topic_options(msg.ODDS_UPDATES, "host:1", max_messages=500, security_protocol="SSL")
    assert options["subscribe"] == msg.ODDS_UPDATES.name
    assert options["kafka.bootstrap.servers"] == "host:1"
    assert (options["maxOffsetsPerTrigger"], options["kafka.security.protocol"]) == ("500", "SSL")
    assert "maxOffsetsPerTrigger" not in topic_options(msg.BETS, "host:1")
