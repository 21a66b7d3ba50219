"""Wager-family marts over the landed bets, odds ticks, game ticks and games.

``games`` is a dimension keyed by ``game_id``; joins to it are left joins so
bets and ticks on unknown games are kept.  Aggregates are written so that
partial aggregation happens map-side: a hot game (a large share of all
messages) is combined inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.pricing import potential_profit
from courtline.functions.timeutil import utc_date
from courtline.operators.snapshots import matchup_away_home, matchup_home_away, top_per_key

BET_COLUMNS = ["bet_id", "user_id", "game_id", "market_type", "selection", "stake", "odds", "bet_time", "ingested_at"]
TICK_COLUMNS = [
    "odds_event_id",
    "game_id",
    "sportsbook",
    "market_type",
    "home_odds",
    "away_odds",
    "spread",
    "total_points",
    "event_time",
    "ingested_at",
]


def game_dimension(games: DataFrame) -> DataFrame:
    return games.select(
        "game_id", "game_date", "season", "home_team", "away_team", "game_status", "home_score", "away_score"
    )


def game_dimension_labeled(games: DataFrame) -> DataFrame:
    """Games with a ``home vs away`` label (home first, unlike the market family)."""
    return games.select(
        "game_id",
        "game_date",
        "season",
        "home_team",
        "away_team",
        matchup_home_away().alias("matchup"),
        "game_status",
        "home_score",
        "away_score",
    )


def _game_side(games: DataFrame) -> DataFrame:
    return games.select("game_id", "game_date", "home_team", "away_team")


def bets_with_games(bets: DataFrame, games: DataFrame) -> DataFrame:
    """Each bet with its game's date and teams; bets on unknown games keep NULLs."""
    return bets.join(_game_side(games), "game_id", "left").select(
        "bet_id",
        "user_id",
        "game_id",
        "game_date",
        "home_team",
        "away_team",
        "market_type",
        "selection",
        "stake",
        "odds",
        "bet_time",
        "ingested_at",
    )


def ticks_with_games(ticks: DataFrame, games: DataFrame) -> DataFrame:
    """Each odds tick with its game's date and teams; ticks of unknown games keep NULLs."""
    return ticks.join(_game_side(games), "game_id", "left").select(
        "odds_event_id",
        "game_id",
        "game_date",
        "home_team",
        "away_team",
        "sportsbook",
        "market_type",
        "home_odds",
        "away_odds",
        "spread",
        "total_points",
        "event_time",
        "ingested_at",
    )


def betting_activity_by_game(enriched_bets: DataFrame) -> DataFrame:
    """Per game: bets, distinct bettors, total and mean stake, total potential profit."""
    return enriched_bets.groupBy(
        "game_id", "game_date", matchup_away_home().alias("matchup")
    ).agg(
        F.count(F.lit(1)).alias("bet_count"),
        F.countDistinct("user_id").alias("bettor_count"),
        F.round(F.sum("stake"), 2).alias("total_stake"),
        F.round(F.avg("stake"), 2).alias("avg_stake"),
        F.round(F.sum(potential_profit("stake", "odds")), 2).alias("total_potential_profit"),
    )


def bet_timing_mix(enriched_bets: DataFrame, games: DataFrame) -> DataFrame:
    """Bets, handle and mean stake, live versus pregame by each game's current status."""
    status = games.select("game_id", "game_status")
    timing = F.when(F.col("game_status") == "in_progress", F.lit("live")).otherwise(F.lit("pregame"))
    return (
        enriched_bets.join(status, "game_id", "left")
        .groupBy(timing.alias("bet_timing"))
        .agg(
            F.count(F.lit(1)).alias("total_bets"),
            F.sum("stake").alias("total_handle"),
            F.avg("stake").alias("avg_stake"),
        )
    )


def handle_by_market_type(enriched_bets: DataFrame) -> DataFrame:
    return enriched_bets.groupBy("market_type").agg(
        F.count(F.lit(1)).alias("total_bets"),
        F.sum("stake").alias("total_handle"),
        F.avg("stake").alias("avg_stake"),
    )


def odds_range_by_game(enriched_ticks: DataFrame) -> DataFrame:
    """Range of home and away odds seen per game across books and markets."""
    return enriched_ticks.groupBy("game_id", "home_team", "away_team").agg(
        F.min("home_odds").alias("min_home_odds"),
        F.max("home_odds").alias("max_home_odds"),
        F.min("away_odds").alias("min_away_odds"),
        F.max("away_odds").alias("max_away_odds"),
        F.count(F.lit(1)).alias("odds_update_count"),
    )


LATEST_TICK_COLUMNS = [
    "game_id",
    "game_date",
    "home_team",
    "away_team",
    "matchup",
    "game_status",
    "sportsbook",
    "market_type",
    "latest_home_odds",
    "latest_away_odds",
    "latest_spread",
    "latest_total_points",
    "last_odds_update_time",
]


def latest_tick_per_game(ticks: DataFrame) -> DataFrame:
    """Newest tick per game from any book or market (NULL time lowest, ties to the greater id)."""
    return top_per_key(
        ticks,
        ["game_id"],
        ["event_time", "odds_event_id"],
        ["sportsbook", "market_type", "home_odds", "away_odds", "spread", "total_points", "event_time"],
    )


def latest_tick_by_game(ticks: DataFrame, games: DataFrame) -> DataFrame:
    """Newest odds tick per game with the game's date, teams, status and ``home vs away`` label."""
    top = latest_tick_per_game(ticks)
    dim = games.select("game_id", "game_date", "home_team", "away_team", "game_status")
    return top.join(dim, "game_id", "left").select(
        "game_id",
        "game_date",
        "home_team",
        "away_team",
        matchup_home_away().alias("matchup"),
        "game_status",
        "sportsbook",
        "market_type",
        F.col("home_odds").alias("latest_home_odds"),
        F.col("away_odds").alias("latest_away_odds"),
        F.col("spread").alias("latest_spread"),
        F.col("total_points").alias("latest_total_points"),
        F.col("event_time").alias("last_odds_update_time"),
    )


def bettor_summary(enriched_bets: DataFrame) -> DataFrame:
    """Per bettor: bets, distinct games, stake, potential profit, first and last bet time."""
    return enriched_bets.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("bet_count"),
        F.countDistinct("game_id").alias("game_count"),
        F.sum("stake").alias("total_stake"),
        F.round(F.sum(potential_profit("stake", "odds")), 2).alias("total_potential_profit"),
        F.min("bet_time").alias("first_bet_time"),
        F.max("bet_time").alias("last_bet_time"),
    )


def bets_on_unknown_games(bets: DataFrame, games: DataFrame) -> DataFrame:
    """Bets whose game id is NULL or missing from games."""
    return bets.join(games.select("game_id"), "game_id", "left_anti").select(
        "bet_id", "user_id", "game_id", "market_type", "stake", "odds", "bet_time"
    )


def distinct_estimate(col: str, lg_config_k: int = 12):
    """HyperLogLog sketch estimate of the distinct non-null values of ``col``.

    The sketch (Apache DataSketches HLL, ``2**lg_config_k`` buckets, about
    1.6% relative standard error at the default) is merged map-side, so no
    group is ever gathered into one task.  Small sets stay in the sketch's
    exact coupon-list mode, so counts in the tens are exact.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k))


def approx_distinct_bettors_by_game(enriched_bets: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Exact bet count and approximate distinct bettors per game."""
    return enriched_bets.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("bet_count"),
        distinct_estimate("user_id", lg_config_k).alias("approx_bettors"),
    )


def approx_daily_active_bettors(bets: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Exact bets and approximate distinct bettors per UTC day of bet time."""
    return bets.groupBy(utc_date("bet_time").alias("bet_date")).agg(
        F.count(F.lit(1)).alias("bet_count"),
        distinct_estimate("user_id", lg_config_k).alias("approx_bettors"),
    )


def stake_percentiles_by_market(bets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile stake per market type (Greenwald-Khanna sketch).

    ``percentile_approx`` returns a stake present in the group with rank
    error at most ``1/accuracy`` of the group size; the sketch is merged
    map-side, so no group is ever gathered into one task.
    """
    staked = bets.filter(F.col("stake").isNotNull())
    q = F.percentile_approx("stake", [0.5, 0.9, 0.99], accuracy)
    return staked.groupBy("market_type").agg(F.count(F.lit(1)).alias("bet_count"), q.alias("q")).select(
        "market_type",
        "bet_count",
        F.col("q")[0].cast("decimal(18,2)").alias("p50_stake"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90_stake"),
        F.col("q")[2].cast("decimal(18,2)").alias("p99_stake"),
    )


def game_tick_board(game_ticks: DataFrame, games: DataFrame) -> DataFrame:
    """Current status and score per game from its newest game tick."""
    top = game_ticks.groupBy("game_id").agg(
        F.max(
            F.struct(
                F.col("event_time").alias("_t"),
                F.col("game_event_id").alias("_id"),
                F.col("game_status").alias("game_status"),
                F.col("home_score").alias("home_score"),
                F.col("away_score").alias("away_score"),
                F.col("event_time").alias("event_time"),
            )
        ).alias("m"),
        F.count(F.lit(1)).alias("tick_count"),
    )
    return top.join(games.select("game_id", "game_date"), "game_id", "left").select(
        "game_id",
        "game_date",
        F.col("m.game_status").alias("game_status"),
        F.col("m.home_score").alias("home_score"),
        F.col("m.away_score").alias("away_score"),
        F.col("m.event_time").alias("last_event_time"),
        "tick_count",
    )


def utc_hour(ts: str):
    """Start of the UTC hour of an instant, whatever the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def hourly_handle(bets: DataFrame) -> DataFrame:
    """Bets, handle and distinct bettors per UTC hour of bet time and market type."""
    return (
        bets.filter(F.col("bet_time").isNotNull())
        .groupBy(utc_hour("bet_time").alias("window_start"), "market_type")
        .agg(
            F.count(F.lit(1)).alias("bet_count"),
            F.sum("stake").alias("total_handle"),
            F.countDistinct("user_id").alias("bettor_count"),
        )
    )


def wager_changes(signed_bets: DataFrame, keys: list[str]) -> DataFrame:
    """Bets, stakes and profit that rows with ``_sign`` 1 add, and those with -1 take back, per key and bettor."""
    signed = lambda value: F.sum(value * F.col("_sign"))
    return signed_bets.groupBy(*keys, "user_id").agg(
        F.sum("_sign").alias("bets"),
        signed(F.col("stake").isNotNull().cast("bigint")).alias("staked"),
        signed(F.col("stake")).cast("decimal(28,2)").alias("stake"),
        signed(potential_profit("stake", "odds")).alias("profit"),
    )


def wager_totals(changes: DataFrame, keys: list[str]) -> DataFrame:
    """What all changes add up to per key: bet_count, bettor_count, staked (bets with a stake), stake and profit."""
    sums = [F.sum(c).alias(c) for c in ("bets", "staked", "stake", "profit")]
    totals = changes.groupBy(*keys, "user_id").agg(*sums).where("bets > 0").groupBy(*keys).agg(F.count("user_id").alias("bettor_count"), *sums)
    any_stake = F.col("staked") > 0
    return totals.select(
        *keys,
        F.col("bets").alias("bet_count"),
        "bettor_count",
        "staked",
        F.when(any_stake, F.col("stake")).cast("decimal(28,2)").alias("stake"),
        F.when(any_stake, F.col("profit")).alias("profit"),
    )


def activity_from_changes(changes: DataFrame, games: DataFrame) -> DataFrame:
    """``betting_activity_by_game`` from the changes of its bets."""
    mean = (F.col("stake") / F.col("staked")).cast("decimal(22,6)")
    return wager_totals(changes, ["game_id"]).join(_game_side(games), "game_id", "left").select(
        "game_id",
        "game_date",
        matchup_away_home().alias("matchup"),
        "bet_count",
        "bettor_count",
        F.round("stake", 2).alias("total_stake"),
        F.round(mean, 2).alias("avg_stake"),
        F.round("profit", 2).alias("total_potential_profit"),
    )


def handle_from_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Bets, handle and distinct bettors per key from the changes of its bets."""
    return wager_totals(changes, keys).select(*keys, "bet_count", F.col("stake").alias("total_handle"), "bettor_count")


def newest_per_game(ticks: DataFrame, id_column: str) -> DataFrame:
    """The whole newest tick of each game (NULL time lowest, ties to the greater id)."""
    others = [c for c in ticks.columns if c not in ("game_id", "event_time", id_column)]
    newest = F.max(F.struct("event_time", id_column, *others)).alias("tick")
    return ticks.groupBy("game_id").agg(newest).select("game_id", "tick.*")


_HANDICAP = r"^[+-][0-9]+(\.[0-9]+)?$"


def settled_bets(bets: DataFrame, games: DataFrame, final_ticks: DataFrame) -> DataFrame:
    """Each bet with its result and payout, by its game's final score as far as known.

    ``final_ticks`` has game_id, home_score and away_score, one row for each finished game.
    A moneyline selects a team by its exact name, a spread adds a space and a signed
    handicap.  Other bets, and those on unknown games, are ``unmatched``; a bet without a
    final score is ``open``.  A push returns the stake.
    """
    teams = games.where("game_id is not null").select("game_id", "home_team", "away_team", F.lit(True).alias("known"))
    finals = final_ticks.select("game_id", "home_score", "away_score", F.lit(True).alias("final"))

    def picks(team: str):
        rest = F.expr(f"substring(selection, length({team}) + 2)")
        on_spread = (F.col("market_type") == "spread") & F.col("selection").startswith(F.concat(F.col(team), F.lit(" "))) & rest.rlike(_HANDICAP)
        on_winner = (F.col("market_type") == "moneyline") & (F.col("selection") == F.col(team))
        return F.when(on_winner, F.lit(0.0)).when(on_spread, rest.try_cast("double"))

    home, away = F.col("home_handicap"), F.col("away_handicap")
    lead = F.col("home_score") - F.col("away_score")
    margin = F.when(home.isNotNull(), lead + home).otherwise(away - lead)
    result = (
        F.when(F.col("known").isNull() | (home.isNull() & away.isNull()), F.lit("unmatched"))
        .when(F.col("final").isNull(), F.lit("open"))
        .when(margin > 0, F.lit("win"))
        .when(margin < 0, F.lit("loss"))
        .otherwise(F.lit("push"))
    )
    stake = F.col("stake").cast("double")
    payout = (
        F.when(F.col("result") == "win", stake + potential_profit("stake", "odds"))
        .when(F.col("result") == "push", stake)
        .when(F.col("result") == "loss", F.lit(0.0))
    )
    return (
        bets.join(teams, "game_id", "left")
        .join(finals, "game_id", "left")
        .withColumns({"home_handicap": picks("home_team"), "away_handicap": picks("away_team")})
        .withColumn("result", result)
        .select("bet_id", "user_id", "game_id", "market_type", "selection", "stake", "odds", "result", payout.alias("payout"))
    )
