"""Business rules that map scores, hours and feeds to labels."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import format_string, least, lit, when

from matinee.schemas import FEEDS

UNKNOWN_GENRE = "Other"

# Fallback genre for each feed, used when an extract has no genre ids.
GENRE_BY_FEED = {
    "popular": "Action",
    "top_rated": "Drama",
    "now_playing": "Thriller",
    "upcoming": "Adventure",
}

# Minimum rating for each category; anything lower is Poor.
RATING_THRESHOLDS = {"Excellent": 8.0, "Good": 6.5, "Average": 5.0}

# Popularity quantiles at which the Medium and High tiers begin.
TIER_QUANTILES = (0.33, 0.66)

# Inclusive hour range for each part of the day; all other hours are Night.
DAY_PARTS = {"Morning": (6, 11), "Afternoon": (12, 17), "Evening": (18, 22)}

# Completion probability heuristic: a tenth of the film's rating plus a bonus, up to a cap.
DEFAULT_MOVIE_RATING = 6.0
COMPLETION_BONUS = 0.2
COMPLETION_CAP = 0.9


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first case whose condition is true. A null condition does not match."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def feed_rank(category: Column) -> Column:
    """Return a feed's position in the fetch order. Unknown feeds all rank last."""
    return first_match(
        ((category == feed, rank) for rank, feed in enumerate(FEEDS)), len(FEEDS)
    )


def feed_genre(category: Column) -> Column:
    cases = ((category == feed, genre) for feed, genre in GENRE_BY_FEED.items())
    return first_match(cases, UNKNOWN_GENRE)


def rating_category(rating: Column) -> Column:
    return first_match(
        ((rating >= threshold, name) for name, threshold in RATING_THRESHOLDS.items()),
        "Poor",
    )


def popularity_tier(
    popularity: Column,
    medium_threshold: float | Decimal | None,
    high_threshold: float | Decimal | None,
) -> Column:
    cases = [
        (popularity >= lit(high_threshold), "High"),
        (popularity >= lit(medium_threshold), "Medium"),
    ]
    return first_match(cases, "Low")


def time_of_day(hour: Column) -> Column:
    return first_match(
        ((hour.between(*hour_range), name) for name, hour_range in DAY_PARTS.items()),
        "Night",
    )


def user_label(user_id: Column) -> Column:
    """Format a user id, e.g. 7 as ``user_007``. Unlike ``lpad``, this never truncates longer ids."""
    return format_string("user_%03d", user_id)


def completion_score(rating: Column) -> Column:
    """Return the heuristic probability that a film is watched to the end. A null rating gets the cap."""
    return least(lit(COMPLETION_CAP), rating / 10.0 + COMPLETION_BONUS)
