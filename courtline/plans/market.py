"""Market-family build: wires tables to operators for one ``as_of``.

``MarketBuild`` holds the lazily built intermediate DataFrames of one build.
Every property is a plan, not data.

Two rankings feed everything:

* ``series`` ranks the newest and oldest quote of every series over all
  history; the history-wide marts (latest, closing and opening quotes, the
  market board, research signals) read it.
* ``active_series`` ranks the series of *active* events alone: those on the
  slate by any quote or the events table, plus those quoted within the live
  freshness window.  Slate marts, live metrics, suggestions and their
  evaluation read it and choose their own rows, so an event too many changes
  nothing.

Active events are few, however long the history is, so their ids are
broadcast: quotes of other events drop out where they are read, and one event
with a large share of all quotes is still ranked by many tasks.

A caller that runs many actions over one build (the refresh cycle) calls
``persist_shared``; it may also pass ``series``, a full ranking it keeps
current itself by folding in only new snapshots, so no pass over the quote
history is needed at all.  Likewise ``active_series``, if an equal build worked
it out before.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.timeutil import instant, starts_on_slate
from courtline.operators import evaluation as ev
from courtline.operators import markets as mk
from courtline.operators import signals as sg
from courtline.operators import snapshots as sn
from courtline.settings import MarketSettings
from courtline.sources.tables import Tables


class MarketBuild:
    """Lazy market marts over three landed tables (quotes, events, scores)."""

    def __init__(
        self,
        quotes: DataFrame,
        market_events: DataFrame,
        scores: DataFrame,
        settings: MarketSettings,
        series: DataFrame | None = None,
        active_series: DataFrame | None = None,
    ):
        self.quotes = quotes
        self.market_events = market_events
        self.scores = scores
        self.settings = settings
        self._given_series = series
        self._given_active_series = active_series

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, settings: MarketSettings) -> "MarketBuild":
        t = Tables(spark, root)
        return cls(t.quotes, t.market_events, t.scores, settings)

    # Rankings ------------------------------------------------------------
    @cached_property
    def series(self) -> DataFrame:
        """Newest and oldest quote per series: given (kept current by the caller) or ranked here."""
        if self._given_series is not None:
            return self._given_series
        return sn.series_ranks(self.quotes)

    @cached_property
    def active_events(self) -> DataFrame:
        """Events a slate or live mart can show: on the slate, or quoted in the live window.

        A series' newest quote decides both, so they are read off the ranking if there is one.
        """
        s = self.settings
        fresh_after = instant(s.as_of_utc) - F.expr(f"INTERVAL {s.live_hours + 1} HOURS")
        quotes = self.quotes if self._given_series is None else self.series.select("event_id", "newest.*")
        shown = (F.col("last_update") > fresh_after) | starts_on_slate("commence_time", s)
        from_quotes = quotes.groupBy("event_id").agg(F.max(shown).alias("shown")).filter("shown").select("event_id")
        from_events = self.market_events.filter(starts_on_slate("commence_time", s)).select("event_id")
        return from_quotes.unionByName(from_events).distinct()

    @cached_property
    def active_series(self) -> DataFrame:
        if self._given_active_series is not None:
            return self._given_active_series
        if self._given_series is None:
            return sn.series_ranks(sn.of_events(self.quotes, self.active_events))
        return sn.of_events(self.series, self.active_events)

    @cached_property
    def latest_quotes(self) -> DataFrame:
        return sn.latest_from_ranks(self.series, self.settings.zone)

    @cached_property
    def closing_quotes(self) -> DataFrame:
        return sn.closing_from_ranks(self.series)

    @cached_property
    def opening_quotes(self) -> DataFrame:
        return sn.opening_from_ranks(self.series)

    @cached_property
    def active_latest_quotes(self) -> DataFrame:
        return sn.latest_from_ranks(self.active_series, self.settings.zone)

    @cached_property
    def slate_latest_quotes(self) -> DataFrame:
        """Latest quotes on the slate (equal to filtering ``latest_quotes``, ranked over active events only)."""
        return mk.slate_quotes(self.active_latest_quotes, self.settings)

    @cached_property
    def game_results(self) -> DataFrame:
        return sn.game_results(self.scores)

    # Market state --------------------------------------------------------
    @cached_property
    def event_dimension(self) -> DataFrame:
        return mk.event_dimension(self.market_events, self.settings.zone)

    @cached_property
    def market_board(self) -> DataFrame:
        """The board over every event on record."""
        return mk.market_board(self.event_dimension, self.game_results, self.latest_quotes, self.settings)

    @cached_property
    def active_board(self) -> DataFrame:
        """Board rows of the active events: every slate, live or just-finished row of the full board."""
        return mk.market_board(self.event_dimension, self.game_results, self.active_latest_quotes, self.settings)

    @cached_property
    def live_game_metrics(self) -> DataFrame:
        return mk.live_game_metrics(self.active_board, self.settings)

    @cached_property
    def market_state_mix(self) -> DataFrame:
        return mk.market_state_mix(self.active_board, self.settings)

    @cached_property
    def best_price_by_outcome(self) -> DataFrame:
        return mk.best_price_by_outcome(self.slate_latest_quotes, self.settings)

    # Signals -------------------------------------------------------------
    @cached_property
    def bet_suggestions(self) -> DataFrame:
        return sg.bet_suggestions(self.slate_latest_quotes, self.active_board, self.settings)

    @cached_property
    def suggestion_board(self) -> DataFrame:
        return sg.suggestion_board(self.bet_suggestions)

    @cached_property
    def research_signals(self) -> DataFrame:
        return sg.research_signals(self.event_dimension, self.market_board, self.game_results, self.bet_suggestions)

    # Evaluation ----------------------------------------------------------
    @cached_property
    def bet_evaluation(self) -> DataFrame:
        # Suggestions are on active events only and the series key holds the
        # event, so the active ranking carries their opening and closing lines.
        return ev.bet_evaluation(
            self.bet_suggestions,
            sn.opening_from_ranks(self.active_series),
            sn.closing_from_ranks(self.active_series),
            self.game_results,
        )

    @cached_property
    def clv_by_tier_and_market(self) -> DataFrame:
        return ev.clv_by_tier_and_market(self.bet_evaluation)

    @cached_property
    def platform_kpis(self) -> DataFrame:
        return ev.platform_kpis(self.slate_latest_quotes, self.bet_suggestions, self.bet_evaluation, self.settings)

    # Caching -------------------------------------------------------------
    def _shared(self) -> list[DataFrame]:
        """Each after those that it reads, so that Spark builds it from their kept rows."""
        return [
            self.series,
            self.game_results,
            self.active_series,
            self.slate_latest_quotes,
            self.market_board,
            self.active_board,
            self.best_price_by_outcome,
            self.bet_suggestions,
            self.bet_evaluation,
            self.research_signals,
        ]

    def persist_shared(self) -> "MarketBuild":
        """Keep what several marts read in memory (spilling to disk), each worked out when first used."""
        from pyspark import StorageLevel

        for df in self._shared():
            df.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist_shared(self) -> None:
        for df in reversed(self._shared()):
            df.unpersist()
