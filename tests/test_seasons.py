"""Links between the seasons of a league."""

from __future__ import annotations

import datetime as dt

from huddle.operators.seasons import first_leagues
from tests.frames import feed_frame


def test_links_are_followed_to_the_first_season(spark):
    links = {"e": ("d", 2024), "d": ("c", 2023), "c": ("b", 2022), "b": ("a", 2021), "a": ("gone", 2020),
             "loop": ("loop", 2024), "later": ("e", 2022), "alone": (None, 2023)}
    rows = [{"_league_id": k, "league_id": k, "previous_league_id": before, "_year": year, "_matchup_week": 1,
             "_ingested_ts": dt.datetime(year, 9, 1)} for k, (before, year) in links.items()]
    # An older pull with another link does not count.
    rows.append(rows[0] | {"previous_league_id": None, "_ingested_ts": dt.datetime(2024, 8, 1)})
    found = dict(map(tuple, first_leagues(feed_frame(spark, "leagues", rows)).select("_league_id", "first_league_id").collect()))
    assert found == {**dict.fromkeys("abcde", "a"), "loop": "loop", "later": "later", "alone": "alone"}
