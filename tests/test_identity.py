"""Tests for club entity resolution across team IDs and names."""

from itertools import permutations

from pyspark.sql import functions as F

from scorebook.identity.names import resolve_clubs
from scorebook.identity.succession import link_successors
from scorebook.marts.queries import current_matches
from tests.builders import frame, match
from tests.compare import rows, run_sql


def test_resolves_clubs_transitively_by_name_within_competition(spark):
    team_names = [
        (1, "A", "Straße  FC"),
        (2, "A", " STRASSE fc"),
        (2, "B", "Örby"),
        (3, "B", "örby"),
        (4, "A", "Örby"),
        (5, "B", "Orby"),
        (6, "B", " "),
        (7, "B", ""),
    ]
    matches = [
        match(None, team_id, None, competition=competition, home_team_name=name)
        for team_id, competition, name in team_names
    ]
    club_id_by_team = dict(
        rows(resolve_clubs(frame(spark, matches)), "team_id", "club_id")
    )
    assert club_id_by_team == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7}


def test_links_renamed_clubs_despite_shared_tokens_and_skips_unrelated_clubs(spark):
    unchanged_clubs = {team_id: f"Place{team_id} FC" for team_id in range(1, 7)}
    similar_names = [
        f"{town} {suffix}"
        for town in ("Oakham", "Pinefield")
        for suffix in ("Town", "Rovers")
    ]
    old_clubs = dict(
        enumerate([*similar_names, "Elmstead City", "Larch FC", "Hazel Town"], 20)
    )
    new_names = [f"{name} AFC" for name in similar_names]
    new_clubs = dict(
        enumerate([*new_names, "Brightway Elmstead", "LARCH  FC", "Rowan Town"], 30)
    )
    clubs_by_season = {
        ("PL", 2024): unchanged_clubs | old_clubs,
        ("PL", 2025): unchanged_clubs | new_clubs | {37: "Larch Vale"},
        ("FAR", 2024): {40: "Ash FC", 41: "Yew FC"},
        ("AWAY", 2025): {50: "Fir FC", 51: None},
    }
    matches = [
        match(0, home, away, competition=competition, season=season)
        | {"home_team_name": clubs[home], "away_team_name": clubs[away]}
        for (competition, season), clubs in clubs_by_season.items()
        for home, away in permutations(clubs, 2)
    ]
    links = rows(link_successors(frame(spark, matches)), "old_team_id", "new_team_id")
    assert links == [(old_id, old_id + 10) for old_id in range(20, 25)]


def test_successor_links_meet_precision_and_recall_thresholds(spark, data_root):
    """Give 10% of the clubs present in all seasons a synthetic ID and sponsor name in the last one."""
    data_dir = str(data_root / "sf0.1")
    id_offset = 10**6
    all_season_teams_sql = "SELECT team_id FROM $current_sides GROUP BY ALL HAVING count(DISTINCT season) = 3"
    remapped_ids = [
        team_id for (team_id,) in rows(run_sql(data_dir, all_season_teams_sql))[::10]
    ]
    matches_df = current_matches(spark, data_dir)
    for side in ("home", "away"):
        id_col = F.col(f"{side}_team_id")
        name_col = F.col(f"{side}_team_name")
        should_remap = id_col.isin(remapped_ids) & (F.col("season") == 2025)
        sponsored_name = F.format_string(
            "Sponsor%d %s", id_col, F.substring_index(F.trim(name_col), " ", 1)
        )
        matches_df = matches_df.withColumns(
            {
                f"{side}_team_id": F.when(should_remap, id_col + id_offset).otherwise(
                    id_col
                ),
                f"{side}_team_name": F.when(should_remap, sponsored_name).otherwise(
                    name_col
                ),
            }
        )
    links = rows(link_successors(matches_df), "old_team_id", "new_team_id")
    assert (
        len(links) == len({old for old, _ in links}) == len({new for _, new in links})
    )
    is_correct = [
        new == old + id_offset
        for old, new in links
        if old in remapped_ids or new >= id_offset
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    assert sum(is_correct) >= 0.9 * len(remapped_ids)
