"""The tables every report starts from, derived lazily from a landing or read from a store."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from draftline.functions.selection import DOCUMENTS_PER_TASK, SQUAD_SLOTS, by_team
from draftline.operators import crosswalk as xw
from draftline.operators import loaders, reports, scoring
from draftline.operators import standings as st
from draftline.session import session_time_zone
from draftline.sources.landed import Landing
from draftline.sources.store import Store


class League:
    """Stored-table equivalents plus the derived report inputs.

    ``picks``, ``stats``, ``draft_info``, ``fantasy_info``, ``calendar`` and
    ``managers`` are the six stored tables; everything else is built from them.
    Nothing is computed until a result is collected or written.
    """

    def __init__(
        self,
        picks: DataFrame,
        stats: DataFrame,
        draft_info: DataFrame,
        fantasy_info: DataFrame,
        calendar: DataFrame,
        managers: DataFrame,
        team_weeks_source: DataFrame | None = None,
        rows_per_team_week: int = SQUAD_SLOTS,
    ) -> None:
        self.picks = picks
        self.stats = stats
        self.draft_info = draft_info
        self.fantasy_info = fantasy_info
        self.calendar = calendar
        self.managers = managers
        # Rows with (league_id, gw) whose count per key bounds the teams ranked together, and how many a team has a week.
        self.team_weeks_source = team_weeks_source
        self.rows_per_team_week = rows_per_team_week

    @classmethod
    def from_landing(cls, landing: Landing, lo: int | None = None, hi: int | None = None) -> "League":
        tz = session_time_zone(landing.spark)
        keyed = " and ".join(f"{key} is not null" for key in loaders.TEAM_GW)
        return cls(
            # No document lacks a key. Joins would add this filter to some uses of the squads and not to others; with it in
            # all of them, one shuffle of the documents serves a whole report.
            picks=loaders.player_picks(landing.pick_docs().where(keyed), lo, hi),
            stats=loaders.player_stats(landing.live_stats(), lo, hi),
            draft_info=loaders.draft_player_info(landing.draft_players()),
            fantasy_info=loaders.fantasy_player_info(landing.fantasy_players()),
            calendar=loaders.deadlines(landing.deadline_feed(), tz),
            managers=loaders.managers(landing.league_teams()),
            team_weeks_source=landing.pick_docs().select("league_id", "gw"),
            rows_per_team_week=1,
        )

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, now: dt.datetime | None = None) -> "League":
        return cls.from_landing(Landing(spark, root, now))

    @classmethod
    def from_store(cls, store: Store) -> "League":
        picks = store.read("player_picks")
        return cls(
            picks=by_team(picks, DOCUMENTS_PER_TASK * SQUAD_SLOTS),
            stats=store.read("player_stats"),
            draft_info=store.read("draft_player_info"),
            fantasy_info=store.read("fantasy_player_info"),
            calendar=store.read("deadlines"),
            managers=store.read("managers"),
            team_weeks_source=picks.select("league_id", "gw"),
        )

    def with_tables(self, **tables: DataFrame) -> "League":
        """The same league with derived tables (``scored``, ``standings``, ...) taken as given, e.g. read back."""
        copy = League(
            self.picks, self.stats, self.draft_info, self.fantasy_info, self.calendar, self.managers, self.team_weeks_source
        )
        copy.__dict__.update({k: v for k, v in self.__dict__.items() if k not in ("picks", "stats")})
        copy.__dict__.update(tables)
        return copy

    @cached_property
    def pairs(self) -> DataFrame:
        return xw.crosswalk(self.draft_info, self.fantasy_info)

    @cached_property
    def scored(self) -> DataFrame:
        return scoring.scored_picks(self.picks, self.pairs, self.stats, self.calendar)

    @cached_property
    def squad_scores(self) -> DataFrame:
        return scoring.squad_scores(self.picks, self.pairs, self.stats, self.calendar)

    @cached_property
    def gameweeks(self) -> DataFrame:
        return scoring.player_gameweeks(self.stats, self.pairs, self.calendar)

    @cached_property
    def unscored(self) -> DataFrame:
        return scoring.unscored_picks(self.picks, self.pairs, self.stats, self.calendar)

    @cached_property
    def standings(self) -> DataFrame:
        return self._standings()

    def _standings(self, months: Sequence[str] | None = None) -> DataFrame:
        source = self.team_weeks_source if self.team_weeks_source is not None else self.picks.select("league_id", "gw")
        largest, rows = st.league_week_sizes(source)
        return st.standings(self.scored, largest, team_weeks=rows // self.rows_per_team_week, months=months)

    @cached_property
    def monthly_tables(self) -> DataFrame:
        return reports.monthly_tables(self.standings, self.managers)

    def monthly_tables_of(self, months: Sequence[str]) -> DataFrame:
        """``monthly_tables`` of some months, without ranking the teams in the weeks of all others."""
        return reports.monthly_tables(self._standings(months), self.managers)

    @cached_property
    def month_list(self) -> DataFrame:
        return reports.month_list(self.scored)
