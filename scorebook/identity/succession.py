"""Link clubs to successors that appear the next season under a new id and name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.appearances import explode_team_appearances
from scorebook.functions.conditions import has_two_teams, is_league_stage
from scorebook.identity.names import normalize_name
from scorebook.operators.groups import join_lookup
from scorebook.operators.ranking import first_per_group
from scorebook.storage import materialize, scratch_scope

# Weight of each similarity metric in the link score. Each metric ranges from 0 to 1.
SIMILARITY_WEIGHTS = {
    "name_similarity": 0.6,
    "opponent_overlap": 0.25,
    "league_overlap": 0.15,
}

# Generic words do not identify a club, so they are down-weighted even when rare in the data.
GENERIC_CLUB_WORDS = (
    "afc",
    "athletic",
    "cf",
    "city",
    "club",
    "fc",
    "rovers",
    "sc",
    "town",
    "united",
)
CLUB_WORD_WEIGHT = 0.1

_PAIR_KEY = ["season", "old_team_id", "new_team_id"]
_IDS_PER_BLOCK = 256


def link_successors(
    matches: DataFrame, min_score: float = 0.35, min_name_similarity: float = 0.2
) -> DataFrame:
    """Link each team id first seen in ``season`` to at most one id last seen the season before.

    Ids are compared on features from the season adjacent to the change: name words, opponents
    and leagues. Any replacement club inherits the departing club's opponents and league, so the
    names must also be similar. All such pairs are scored and mutual best matches are linked.
    Clubs with an unchanged name are excluded, but no other club can be linked to their ids.
    """
    with scratch_scope() as materialize_result:
        features = _extract_boundary_season_features(matches)
        scored = _score(
            materialize(_candidates(features, min_name_similarity)), features
        )
        similar_pairs = scored.filter(F.col("name_similarity") >= min_name_similarity)
        links = materialize_result(similar_pairs.filter(F.col("score") >= min_score))
    best_for_old = first_per_group(
        links, ["old_team_id"], [F.desc("score"), "new_team_id"]
    )
    best_for_new = first_per_group(
        links, ["new_team_id"], [F.desc("score"), "old_team_id"]
    )
    return (
        best_for_old.join(best_for_new.select(*_PAIR_KEY), _PAIR_KEY, "left_semi")
        .filter("old_team_name != new_team_name")
        .select(
            *_PAIR_KEY, "old_team_name", "new_team_name", *SIMILARITY_WEIGHTS, "score"
        )
    )


def _extract_boundary_season_features(matches: DataFrame) -> DataFrame:
    """Extract weighted features for each team id's last (``old``) and first (``new``) season."""
    appearances = materialize(
        explode_team_appearances(matches.filter(has_two_teams())).select(
            "team_id",
            "season",
            "competition",
            "opponent_id",
            "match_timestamp",
            F.col("team_name").alias("name"),
            F.when(is_league_stage(), F.concat_ws(" ", "competition", "stage")).alias(
                "league"
            ),
        )
    )
    timestamped_name = F.when(
        F.trim("name") != "", F.struct("season", "match_timestamp", "name")
    )
    team_spans = materialize(
        appearances.groupBy("team_id").agg(
            F.min("season").alias("first"),
            F.max("season").alias("last"),
            normalize_name(F.min(timestamped_name)["name"]).alias("first_name"),
            normalize_name(F.max(timestamped_name)["name"]).alias("last_name"),
        )
    )
    min_season, max_season = (
        team_spans.select(bound).scalar() for bound in (F.min("first"), F.max("last"))
    )
    transitions = team_spans.selectExpr(
        "team_id",
        "stack(2, 'old', last, last + 1, last_name, 'new', first, first, first_name)"
        " AS (role, season, change, team_name)",
    ).filter((F.col("change") > min_season) & (F.col("change") <= max_season))

    word_features = F.transform(
        _words(F.col("team_name")), lambda word: _feature_struct("word", word)
    )
    local_word_features = F.transform(
        _words(F.col("team_name")),
        lambda word: _feature_struct(
            "local_word", F.concat_ws(" ", "competition", word)
        ),
    )
    match_features = F.array(
        _feature_struct("opponent", F.col("opponent_id")),
        _feature_struct("league", F.col("league")),
    )
    exploded_features = F.inline(
        F.concat(word_features, local_word_features, match_features)
    )
    features = (
        appearances.join(transitions, ["team_id", "season"])
        .withColumn("season", F.col("change"))
        .select("season", "role", "team_id", "team_name", exploded_features)
        .filter(F.isnotnull("trait"))
        .distinct()
    )
    weighted = join_lookup(
        features, _compute_word_weights(team_spans), ["kind", "trait"], "left"
    )
    return materialize(weighted.fillna({"weight": 1}))


def _compute_word_weights(team_spans: DataFrame) -> DataFrame:
    """Weight words by inverse frequency (2 / id count), capped at 1, or lower for generic words."""
    words = F.explode(_words(F.concat_ws(" ", "first_name", "last_name"))).alias(
        "trait"
    )
    word_counts = team_spans.select(words).groupBy("trait").count()
    max_weight = F.when(
        F.col("trait").isin(*GENERIC_CLUB_WORDS), CLUB_WORD_WEIGHT
    ).otherwise(1.0)
    weight = F.least(max_weight, 2 / F.col("count"))
    return word_counts.select(
        F.lit("word").alias("kind"), "trait", weight.alias("weight")
    )


def _candidates(features: DataFrame, min_similarity: float) -> DataFrame:
    """Find all pairs whose names can reach ``min_similarity``, using a lossless prefix filter.

    A name's lowest-weight words cannot produce a match on their own while their cumulative share
    of its weight is below the threshold. The name with the lower total weight must therefore
    share at least one of its remaining words with the other name.
    """
    name_window = Window.partitionBy("season", "role", "team_id")
    cumulative_weight = F.sum("weight").over(name_window.orderBy("weight", "trait"))
    in_prefix = (
        cumulative_weight / F.sum("weight").over(name_window) > min_similarity - 1e-9
    )
    words = materialize(
        features.filter("kind = 'word'").withColumn("telling", in_prefix)
    )

    def find_pairs(probe_role: str, index_role: str) -> DataFrame:
        # Salt the join to handle skew from frequent words without dropping any pairs.
        join_keys = ["season", "trait"]
        prefix_words = words.filter(F.col("telling") & (F.col("role") == probe_role))
        block_counts = prefix_words.groupBy(*join_keys).agg(
            F.ceil(F.count("*") / _IDS_PER_BLOCK).alias("blocks")
        )
        salted = join_lookup(prefix_words, block_counts, join_keys).selectExpr(
            *join_keys,
            f"team_id AS {probe_role}_team_id",
            "pmod(xxhash64(team_id), blocks) AS block",
        )
        replicated = join_lookup(
            words.filter(F.col("role") == index_role), block_counts, join_keys
        ).selectExpr(
            *join_keys,
            f"team_id AS {index_role}_team_id",
            "explode(sequence(0, blocks - 1)) AS block",
        )
        return salted.join(replicated, [*join_keys, "block"]).select(*_PAIR_KEY)

    return find_pairs("old", "new").union(find_pairs("new", "old")).distinct()


def _score(candidates: DataFrame, features: DataFrame) -> DataFrame:
    """Score pairs using each feature kind's overlap coefficient (shared weight / smaller total)."""

    def join_features(role: str) -> DataFrame:
        renames = {
            name: f"{role}_{name}" for name in ("team_id", "team_name", "weight")
        }
        role_features = (
            features.filter(F.col("role") == role)
            .drop("role")
            .withColumnsRenamed(renames)
        )
        return candidates.join(role_features, ["season", f"{role}_team_id"])

    def overlap(kind: str) -> Column:
        def sum_weights(weight_expr: str) -> Column:
            return F.sum(F.when(F.col("kind") == kind, F.expr(weight_expr)))

        shared_weight = sum_weights("if(old_weight IS NULL, 0, new_weight)")
        return F.zeroifnull(
            shared_weight
            / F.least(sum_weights("old_weight"), sum_weights("new_weight"))
        )

    return (
        join_features("old")
        .join(join_features("new"), [*_PAIR_KEY, "kind", "trait"], "full")
        .groupBy(*_PAIR_KEY)
        .agg(
            F.max("old_team_name").alias("old_team_name"),
            F.max("new_team_name").alias("new_team_name"),
            overlap("word").alias("name_similarity"),
            overlap("opponent").alias("opponent_overlap"),
            overlap("league").alias("league_overlap"),
        )
        .withColumn(
            "score",
            sum(weight * F.col(name) for name, weight in SIMILARITY_WEIGHTS.items()),
        )
    )


def _words(name: Column) -> Column:
    tokens = F.regexp_extract_all(
        F.nvl(name, F.lit("")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.array_distinct(tokens)


def _feature_struct(kind: str, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("trait"))
