"""Last prices before a game starts, and what they were worth.

Each game has its own cut-off, its start, found in another table than the prices.  The
starts are one row per game; prices are joined to them and reduced by a grouped maximum,
which combines before the shuffle.  If the join itself has to shuffle, Spark's adaptive
execution splits a game that holds a large share of all prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.pricing import implied_probability, payout_multiple
from courtline.operators.snapshots import SERIES_KEY, top_per_key

STARTED = ["in_progress", "final"]


def _priced(price: str) -> Column:
    return F.coalesce(F.col(price) != 0, F.lit(False))


def closing_ticks(odds_ticks: DataFrame, game_ticks: DataFrame) -> DataFrame:
    """Per game its start and the moneyline odds of any book last seen before it.

    A game starts with its first tick in progress or final.  Games without a start or
    without odds before it are left out.
    """
    starts = game_ticks.where(F.col("game_status").isin(STARTED)).groupBy("game_id").agg(F.min("event_time").alias("start"))
    before = odds_ticks.where("market_type = 'moneyline'").join(starts, "game_id").where("event_time < start")
    return top_per_key(before, ["game_id"], ["event_time", "odds_event_id"], ["start", "home_odds", "away_odds"])


def bettor_closing_value(bets: DataFrame, odds_ticks: DataFrame, game_ticks: DataFrame, games: DataFrame) -> DataFrame:
    """How often each bettor's pregame moneyline bets got a better price than the last one before the start.

    A bet counts if its selection is exactly one of the game's teams and both its odds and
    the closing price are known and not zero.  Bettors without such a bet have no row.
    """
    closing = closing_ticks(odds_ticks, game_ticks).join(games.select("game_id", "home_team", "away_team"), "game_id")
    price = F.when(F.col("selection") == F.col("home_team"), F.col("home_odds")).when(
        F.col("selection") == F.col("away_team"), F.col("away_odds")
    )
    judged = (
        bets.where("market_type = 'moneyline'")
        .join(closing, "game_id")
        .where("bet_time < start")
        .select("user_id", "odds", price.alias("closing_price"))
        .where(_priced("odds") & _priced("closing_price"))
    )
    n, beat = F.count(F.lit(1)), F.count_if(F.col("odds") > F.col("closing_price"))
    return judged.groupBy("user_id").agg(
        n.alias("judged_bets"),
        beat.alias("beat_close_count"),
        F.count_if(F.col("odds") == F.col("closing_price")).alias("push_close_count"),
        F.count_if(F.col("odds") < F.col("closing_price")).alias("lost_close_count"),
        (beat / n).alias("beat_close_pct"),
        F.avg(implied_probability("odds")).alias("avg_bet_probability"),
        F.avg(implied_probability("closing_price")).alias("avg_closing_probability"),
    )


def finished_games(scores: DataFrame) -> DataFrame:
    """Events whose newest score is final and complete, with that score row's teams and start."""
    payload = ["home_team", "away_team", "home_score", "away_score", "completed", F.col("commence_time").alias("start")]
    newest = F.max(F.struct("last_update", "score_record_id", *payload)).alias("top")
    return (
        scores.groupBy("event_id")
        .agg(newest)
        .select("event_id", "top.home_team", "top.away_team", "top.home_score", "top.away_score", "top.completed", "top.start")
        .where("completed and home_score is not null and away_score is not null and start is not null")
        .drop("completed")
    )


def pregame_prices(quotes: DataFrame, games: DataFrame) -> DataFrame:
    """Per series its last quote before the event's start; ``games`` has event_id and start.

    Quotes without a time are left out; of equal times the greater record id counts.
    """
    before = quotes.join(games.select("event_id", "start"), "event_id").where("last_update < start")
    return top_per_key(before, SERIES_KEY, ["last_update", "odds_record_id"], ["price", "point", "last_update"])


def forecast_accuracy_by_book(quotes: DataFrame, scores: DataFrame) -> DataFrame:
    """Brier score and log loss of each book's last pregame moneylines over games with a winner.

    A book forecasts a game if it priced both teams, by their exact names.  Its margin is
    taken out by dividing by the sum of both probabilities.
    """
    games = finished_games(scores).where("home_score <> away_score")
    moneylines = quotes.where("market_key = 'h2h' and bookmaker_title is not null")
    chance = F.when(_priced("price"), implied_probability("price"))
    of_team = lambda team: F.max(F.when(F.col("outcome_name") == F.col(team), chance))
    forecasts = (
        pregame_prices(moneylines, games)
        .join(games, "event_id")
        .groupBy("event_id", "bookmaker_title")
        .agg(
            of_team("home_team").alias("home"),
            of_team("away_team").alias("away"),
            F.first(F.col("home_score") > F.col("away_score")).alias("home_won"),
        )
        .where("home is not null and away is not null")
        .select("bookmaker_title", (F.when(F.col("home_won"), F.col("home")).otherwise(F.col("away")) / (F.col("home") + F.col("away"))).alias("winner"))
    )
    # The error of the home side's probability is that of the winner's, whoever won.
    return forecasts.groupBy("bookmaker_title").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.avg((1 - F.col("winner")) * (1 - F.col("winner"))).alias("brier_score"),
        F.avg(-F.log("winner")).alias("log_loss"),
    )


def pregame_line_results(quotes: DataFrame, scores: DataFrame) -> DataFrame:
    """Every series' last pregame price graded against the final score, with the profit of one unit.

    A price on something other than a team of the game, over or under, or a line without
    its point, has no margin and so no result.
    """
    games = finished_games(scores)
    lead = F.col("home_score") - F.col("away_score")
    of_team = F.when(F.col("outcome_name") == F.col("home_team"), lead).when(F.col("outcome_name") == F.col("away_team"), -lead)
    over = F.col("home_score") + F.col("away_score") - F.col("point")
    margin = (
        F.when(F.col("market_key") == "h2h", of_team.cast("double"))
        .when(F.col("market_key") == "spreads", of_team + F.col("point"))
        .when((F.col("market_key") == "totals") & (F.col("outcome_name") == "Over"), over)
        .when((F.col("market_key") == "totals") & (F.col("outcome_name") == "Under"), -over)
    )
    result = F.when(F.col("margin") > 0, "win").when(F.col("margin") < 0, "loss").when(F.col("margin") == 0, "push")
    profit = F.when(F.col("result") == "win", payout_multiple("price")).when(F.col("result") == "loss", -1.0).when(F.col("result") == "push", 0.0)
    return (
        pregame_prices(quotes, games)
        .join(games, "event_id")
        .withColumn("margin", margin)
        .withColumn("result", result)
        .select(*SERIES_KEY, "price", "point", "last_update", "margin", "result", F.when(_priced("price"), profit).alias("profit"))
    )
