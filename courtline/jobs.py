"""Runnable jobs: each takes a Spark session and a table directory.

A table directory holds the landed tables as ``<name>.parquet``.  Market
jobs take ``as_of`` (the reporting instant that stands in for the clock);
report jobs take ``n``.  Jobs whose result is a stored mart write it under
the cluster's shared folder (see ``courtline.plans.storage``) and return the
table as written.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import evaluation as ev
from courtline.operators import markets as mk
from courtline.operators import signals as sg
from courtline.operators import snapshots as sn
from courtline.operators import monitoring as mon
from courtline.operators import pregame as pg
from courtline.operators import ratings as rt
from courtline.operators import timelines as tl
from courtline.operators import wagers as wg
from courtline.plans import history as hist
from courtline.plans import refresh, reports, store
from courtline.plans.market import MarketBuild
from courtline.plans.storage import fresh_path, write_and_read
from courtline.functions.timeutil import utc_date
from courtline.settings import MarketSettings, parse_instant
from courtline.sources import messages as msg
from courtline.sources.schemas import TABLE_SCHEMAS
from courtline.sources.tables import Tables, read_table

# Reporting instant used when a caller gives none: the close of the most
# recent observation window of the landed tables.
DEFAULT_AS_OF = "2026-03-01T03:00:00Z"


def _build(spark: SparkSession, root: str, as_of: str | None) -> MarketBuild:
    return MarketBuild.from_tables(spark, root, MarketSettings.at(as_of or DEFAULT_AS_OF))


# Snapshots ----------------------------------------------------------------


def latest_quotes(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Newest price per series, written partitioned by game date."""
    b = _build(spark, root, as_of)
    return write_and_read(
        spark, b.latest_quotes, "latest_quotes", "game_date", ["event_id", "bookmaker_title", "market_key"]
    )


def closing_quotes(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Closing-line proxy: newest price, point and time of every price series."""
    return _build(spark, root, as_of).closing_quotes


def opening_quotes(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Entry-price proxy: oldest price, point and time of every price series."""
    return _build(spark, root, as_of).opening_quotes


def game_results(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Latest score per event and the side currently ahead, or push."""
    return _build(spark, root, as_of).game_results


# Market state -------------------------------------------------------------


def event_dimension(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Event dimension, written partitioned by game date."""
    b = _build(spark, root, as_of)
    return write_and_read(
        spark, b.event_dimension, "event_dimension", "game_date", ["event_id", "home_team", "away_team"]
    )


def market_board(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per event, book and outcome with a moneyline quote: latest price, latest score and game state."""
    return _build(spark, root, as_of).market_board


def live_game_metrics(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Live and just-finished board rows, written partitioned by game date."""
    b = _build(spark, root, as_of)
    return write_and_read(
        spark, b.live_game_metrics, "live_game_metrics", "game_date", ["event_id", "game_state", "bookmaker_title"]
    )


def market_state_mix(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Distinct slate games per board state (pregame, live, final), busiest first."""
    return _build(spark, root, as_of).market_state_mix


def best_price_by_outcome(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Best and worst price per slate outcome, written partitioned by game date."""
    b = _build(spark, root, as_of)
    return write_and_read(
        spark,
        b.best_price_by_outcome,
        "best_price_by_outcome",
        "game_date",
        ["event_id", "market_key", "outcome_name"],
    )


def price_gap_by_market(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per market on the slate: outcomes priced, mean and largest probability gap across books."""
    return mk.price_gap_by_market(_build(spark, root, as_of).best_price_by_outcome)


def consensus_probability_by_outcome(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Cross-book mean, spread and range of implied probability per slate outcome."""
    b = _build(spark, root, as_of)
    return mk.consensus_probability_by_outcome(b.slate_latest_quotes, b.settings)


def cross_book_arbitrage(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Slate moneylines whose best prices across books imply less than certainty."""
    return mk.cross_book_arbitrage(_build(spark, root, as_of).best_price_by_outcome)


def book_margin_by_market(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Overround per book and market from the latest two-way slate prices."""
    b = _build(spark, root, as_of)
    return mk.book_margin_by_market(b.slate_latest_quotes, b.settings)


def book_coverage_by_event(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Books quoting each slate event and market, and how fresh their prices are."""
    b = _build(spark, root, as_of)
    return mk.book_coverage_by_event(b.slate_latest_quotes, b.settings)


# Signals ------------------------------------------------------------------


def bet_suggestions(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Rule-based value signals, written partitioned by game date."""
    b = _build(spark, root, as_of)
    return write_and_read(
        spark,
        b.bet_suggestions,
        "bet_suggestions",
        "game_date",
        ["event_id", "bookmaker_title", "market_key", "confidence_tier"],
    )


def suggestion_board(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """High and medium confidence suggestions, written partitioned by game date."""
    b = _build(spark, root, as_of)
    return write_and_read(
        spark,
        b.suggestion_board,
        "suggestion_board",
        "game_date",
        ["event_id", "bookmaker_title", "market_key", "confidence_tier"],
    )


def bookmaker_opportunities(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per book: distinct high or medium confidence opportunities, mean value and edge."""
    return sg.bookmaker_opportunities(_build(spark, root, as_of).suggestion_board)


def signals_by_confidence(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Distinct (event, outcome) signals per confidence tier and market."""
    return sg.signals_by_confidence(_build(spark, root, as_of).suggestion_board)


def research_signals(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per event and board state: price extremes, result, suggestion stats and research labels."""
    return _build(spark, root, as_of).research_signals


def research_board(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Research report: every event-state row, strongest expected value first."""
    return sg.research_board(_build(spark, root, as_of).research_signals)


# Evaluation ---------------------------------------------------------------


def bet_evaluation(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Suggestions graded against the close and the result, written partitioned by game date."""
    b = _build(spark, root, as_of)
    return write_and_read(
        spark,
        b.bet_evaluation,
        "bet_evaluation",
        "game_date",
        ["event_id", "bookmaker_title", "market_key", "bet_result"],
    )


def clv_kpis(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One-row closing-line summary of the suggestions."""
    return ev.clv_kpis(_build(spark, root, as_of).bet_evaluation)


def clv_by_tier_and_market(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Closing-line performance per confidence tier and market."""
    return _build(spark, root, as_of).clv_by_tier_and_market


def clv_by_bookmaker(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Closing-line performance per book."""
    return ev.clv_by_bookmaker(_build(spark, root, as_of).bet_evaluation)


def clv_trend(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Daily share (0-100) of suggestions that beat the closing line."""
    return ev.clv_trend(_build(spark, root, as_of).bet_evaluation)


def suggestion_performance(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per date, state and tier: counts, win rate, beat share, mean edge and value."""
    return ev.suggestion_performance(_build(spark, root, as_of).bet_evaluation)


def forecast_accuracy_by_book(spark: SparkSession, root: str) -> DataFrame:
    """Per book: Brier score and log loss of its last pregame moneylines over finished games."""
    t = Tables(spark, root)
    return pg.forecast_accuracy_by_book(t.quotes, t.scores)


def pregame_line_results(spark: SparkSession, root: str) -> DataFrame:
    """Every series' last pregame price with its result against the final score and its profit."""
    t = Tables(spark, root)
    return pg.pregame_line_results(t.quotes, t.scores)


def platform_kpis(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One-row platform summary for the slate: games, books, suggestions, results, beat share."""
    return _build(spark, root, as_of).platform_kpis


# Reports ------------------------------------------------------------------


def top_price_gaps(spark: SparkSession, root: str, as_of: str | None = None, n: int | None = None) -> DataFrame:
    """Report: the ``n`` slate outcomes with the widest probability gap across books."""
    return reports.top_price_gaps(_build(spark, root, as_of).best_price_by_outcome, n)


def top_suggestions(spark: SparkSession, root: str, as_of: str | None = None, n: int | None = None) -> DataFrame:
    """Report: the ``n`` strongest suggestions by expected value, then edge."""
    return reports.top_suggestions(_build(spark, root, as_of).suggestion_board, n)


def top_live_games(spark: SparkSession, root: str, as_of: str | None = None, n: int | None = None) -> DataFrame:
    """Report: the ``n`` most recently priced live or just-finished board rows."""
    return reports.top_live_games(_build(spark, root, as_of).live_game_metrics, n)


def top_bookmakers(spark: SparkSession, root: str, as_of: str | None = None, n: int | None = None) -> DataFrame:
    """Report: the ``n`` books with the most high or medium confidence opportunities."""
    return reports.top_bookmakers(sg.bookmaker_opportunities(_build(spark, root, as_of).suggestion_board), n)


def top_clv_segments(spark: SparkSession, root: str, as_of: str | None = None, n: int | None = None) -> DataFrame:
    """Report: the ``n`` tier and market segments with the highest beat-close share."""
    return reports.top_clv_segments(_build(spark, root, as_of).clv_by_tier_and_market, n)


def kpi_report(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Report: the platform summary without wins, losses and the beat-close count."""
    return reports.kpi_report(_build(spark, root, as_of).platform_kpis)



# Wager family -----------------------------------------------------------------


def _bets(spark: SparkSession, root: str) -> DataFrame:
    """The bets table as the bet ingest job lands it from the bets topic."""
    return msg.landed_table(read_table(spark, root, "bet_messages"), msg.BETS)


def _odds_ticks(spark: SparkSession, root: str) -> DataFrame:
    return msg.landed_table(read_table(spark, root, "odds_tick_messages"), msg.ODDS_UPDATES)


def _game_ticks(spark: SparkSession, root: str) -> DataFrame:
    return msg.landed_table(read_table(spark, root, "game_tick_messages"), msg.GAME_UPDATES)


def _games(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "games")


def game_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Every game of the wager family without its landing time."""
    return wg.game_dimension(_games(spark, root))


def game_dimension_labeled(spark: SparkSession, root: str) -> DataFrame:
    """Games with a home-vs-away matchup label."""
    return wg.game_dimension_labeled(_games(spark, root))


def bets_with_games(spark: SparkSession, root: str) -> DataFrame:
    """Each landed bet with its game's date and teams; bets on unknown games kept."""
    return wg.bets_with_games(_bets(spark, root), _games(spark, root))


def ticks_with_games(spark: SparkSession, root: str) -> DataFrame:
    """Each landed odds tick with its game's date and teams; ticks of unknown games kept."""
    return wg.ticks_with_games(_odds_ticks(spark, root), _games(spark, root))


def betting_activity_by_game(spark: SparkSession, root: str) -> DataFrame:
    """Per game: bets, distinct bettors, total and mean stake, potential profit."""
    return wg.betting_activity_by_game(bets_with_games(spark, root))


def bet_timing_mix(spark: SparkSession, root: str) -> DataFrame:
    """Bets, handle and mean stake, live versus pregame by each game's current status."""
    return wg.bet_timing_mix(bets_with_games(spark, root), _games(spark, root))


def handle_by_market_type(spark: SparkSession, root: str) -> DataFrame:
    """Bets, handle and mean stake per wager market type."""
    return wg.handle_by_market_type(bets_with_games(spark, root))


def odds_range_by_game(spark: SparkSession, root: str) -> DataFrame:
    """Per game: range of home and away odds across books and markets, and update count."""
    return wg.odds_range_by_game(ticks_with_games(spark, root))


def latest_tick_by_game(spark: SparkSession, root: str) -> DataFrame:
    """Newest odds tick per game with the game's date, teams, status and matchup."""
    return wg.latest_tick_by_game(_odds_ticks(spark, root), _games(spark, root))


def bettor_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per bettor: bets, distinct games, stake, potential profit, first and last bet."""
    return wg.bettor_summary(bets_with_games(spark, root))


def bettor_closing_value(spark: SparkSession, root: str) -> DataFrame:
    """Per bettor: how often pregame moneyline bets got a better price than the last one before the start."""
    return pg.bettor_closing_value(_bets(spark, root), _odds_ticks(spark, root), _game_ticks(spark, root), _games(spark, root))


def bets_on_unknown_games(spark: SparkSession, root: str) -> DataFrame:
    """Landed bets whose game is missing from games, for reconciliation."""
    return wg.bets_on_unknown_games(_bets(spark, root), _games(spark, root))


def approx_distinct_bettors_by_game(spark: SparkSession, root: str) -> DataFrame:
    """Exact bets and sketched distinct bettors per game."""
    return wg.approx_distinct_bettors_by_game(bets_with_games(spark, root))


def approx_daily_active_bettors(spark: SparkSession, root: str) -> DataFrame:
    """Exact bets and sketched distinct bettors per UTC day of bet time."""
    return wg.approx_daily_active_bettors(_bets(spark, root))


def stake_percentiles_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile stake per market type (rank error 0.01%)."""
    return wg.stake_percentiles_by_market(_bets(spark, root))


def game_tick_board(spark: SparkSession, root: str) -> DataFrame:
    """Current status and score per game from its newest game tick."""
    return wg.game_tick_board(_game_ticks(spark, root), _games(spark, root))


def stream_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per topic and reason across the three topics."""
    parts = [
        msg.rejected(read_table(spark, root, table), msg.TOPICS[topic])
        for table, topic in (("bet_messages", "bets"), ("odds_tick_messages", "odds_updates"),
                             ("game_tick_messages", "game_updates"))
    ]
    rejects = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return msg.reject_counts(rejects)


# Monitoring ---------------------------------------------------------------


def daily_quote_volume(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots per UTC day and book: rows, events, late landings, largest landing lag."""
    return mon.daily_quote_volume(read_table(spark, root, "quotes"))


def feed_freshness(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per source table: rows, newest observation and its age at ``as_of``."""
    tables = {name: read_table(spark, root, name) for name in mon.FRESHNESS_COLUMNS}
    return mon.feed_freshness(tables, parse_instant(as_of or DEFAULT_AS_OF))


def rescheduled_events(spark: SparkSession, root: str) -> DataFrame:
    """Events whose start time differs across events, quotes and listings."""
    return mon.rescheduled_events(
        read_table(spark, root, "market_events"), read_table(spark, root, "quotes"),
        read_table(spark, root, "event_listings"),
    )


def team_spelling_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Quote team names that differ from the event's, per event, side and spelling."""
    return mon.team_spelling_conflicts(read_table(spark, root, "quotes"), read_table(spark, root, "market_events"))


# Ratings ------------------------------------------------------------------


def team_elo_ratings(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Elo rating, games, wins and losses of every team over the decided games."""
    b = _build(spark, root, as_of)
    return rt.team_elo_ratings(b.game_results, b.market_events)


def calibrated_win_probability(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Logistic fit of home-win probability on closing moneyline consensus."""
    b = _build(spark, root, as_of)
    return rt.calibrated_win_probability(b.closing_quotes, b.game_results)


# Histories ----------------------------------------------------------------


def quote_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price snapshot without the landing column, written partitioned by UTC day of update."""
    hist = read_table(spark, root, "quotes").drop("created_at")
    return write_history(spark, hist, "quote_history", ["event_id", "bookmaker_title", "market_key"])


def score_history(spark: SparkSession, root: str) -> DataFrame:
    """Every score snapshot without the landing column, written partitioned by UTC day of update."""
    hist = read_table(spark, root, "scores").drop("created_at")
    return write_history(spark, hist, "score_history", ["event_id", "completed"])


def write_history(spark: SparkSession, history: DataFrame, name: str, sort_by: list[str]) -> DataFrame:
    """Write snapshots partitioned by ``update_day`` (UTC day of ``last_update``, NULL a folder of its own)."""
    day = history.withColumn("update_day", utc_date("last_update"))
    written = write_and_read(spark, day, name, "update_day", sort_by)
    return written.drop("update_day")


# Archive, back-test and store copies ----------------------------------------


def archive_suggestions(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Save the suggestions at ``as_of`` to an archive partitioned by ``as_of``; returns the archive."""
    b = _build(spark, root, as_of)
    path = fresh_path(spark, "archive_suggestions")
    hist.archive_suggestions(b.bet_suggestions, b.settings.as_of_utc, path)
    return hist.read_archive(spark, path)


def backtest_suggestions(spark: SparkSession, root: str, as_of: str | None = None, days: int = 7) -> DataFrame:
    """Replay suggestions at the ``days`` daily cut-offs before ``as_of`` and grade them."""
    moment = parse_instant(as_of or DEFAULT_AS_OF)
    cutoffs = hist.backtest_cutoffs(moment - dt.timedelta(days=1), days)
    t = Tables(spark, root)
    return hist.backtest_suggestions(t.quotes, t.market_events, t.scores, cutoffs)


STORE_KEYS = {"market_events": "event_id", "quotes": "odds_record_id", "scores": "score_record_id", "games": "game_id"}


def replace_market_tables(spark: SparkSession, root: str) -> DataFrame:
    """Copy the landed market tables and games to the analytics store, each replaced in full."""
    store_root = fresh_path(spark, "replace_market_tables")
    copies = {}
    for name in STORE_KEYS:
        store.replace_table(spark, read_table(spark, root, name), store_root, name)
        copies[name] = store.read_store_table(spark, store_root, name, TABLE_SCHEMAS[name])
    return store.table_counts(spark, copies, STORE_KEYS)


STREAM_TABLES = {"bets": ("bet_messages", msg.BETS), "odds_ticks": ("odds_tick_messages", msg.ODDS_UPDATES),
                 "game_ticks": ("game_tick_messages", msg.GAME_UPDATES)}


def append_stream_tables(spark: SparkSession, root: str) -> DataFrame:
    """Copy the three landed stream tables to the store, appending only ids the targets lack."""
    store_root = fresh_path(spark, "append_stream_tables")
    copies, keys = {}, {}
    for name, (table, topic) in STREAM_TABLES.items():
        target = os.path.join(store_root, name)
        store.append_unseen(spark, msg.landed_table(read_table(spark, root, table), topic), target, topic.id_key)
        copies[name] = store.read_appended(spark, target, TABLE_SCHEMAS[name])
        keys[name] = topic.id_key
    counts = store.table_counts(spark, copies, keys)
    return counts.withColumnRenamed("distinct_keys", "distinct_ids")


# Refresh ------------------------------------------------------------------


def _refresh(spark: SparkSession, root: str, as_of: str | None, manual: bool) -> DataFrame:
    t = Tables(spark, root)
    return refresh.refresh_cycle(
        spark,
        fresh_path(spark, "manual_market_refresh" if manual else "live_market_refresh"),
        {"market_events": t.market_events, "quotes": t.quotes, "scores": t.scores},
        {"event_listings": t.event_listings, "odds_documents": t.odds_documents, "score_documents": t.score_documents},
        parse_instant(as_of or DEFAULT_AS_OF),
        manual=manual,
    )


def live_market_refresh(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One live refresh cycle: fold the polls, renew the slate marts and reports; one row per table."""
    return _refresh(spark, root, as_of, manual=False)


def manual_market_refresh(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The live cycle plus platform KPIs, CLV summaries and the research board."""
    return _refresh(spark, root, as_of, manual=True)


def in_play_prices_with_score(spark: SparkSession, root: str) -> DataFrame:
    """Each price quoted since its event's first timed score, with the score of that moment."""
    t = Tables(spark, root)
    return tl.in_play_prices_with_score(t.quotes, t.scores)


def price_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Quote history condensed into times during which a series' price and point stood unchanged."""
    return tl.price_intervals(read_table(spark, root, "quotes"))


def line_move_alerts(spark: SparkSession, root: str, as_of: str | None = None, threshold: float = 0.03) -> DataFrame:
    """Slate series whose latest price moved by more than ``threshold`` in implied probability since the snapshot before."""
    return tl.line_move_alerts(read_table(spark, root, "quotes"), MarketSettings.at(as_of or DEFAULT_AS_OF), threshold)


def open_to_close_movement(spark: SparkSession, root: str) -> DataFrame:
    """Opening versus closing price of every series, with snapshots and price moves."""
    return sn.open_to_close_movement(read_table(spark, root, "quotes"))


def quote_staleness_by_book(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per book and market: slate series whose latest price is older than the live freshness limit."""
    b = _build(spark, root, as_of)
    return mk.quote_staleness_by_book(b.slate_latest_quotes, b.settings)
