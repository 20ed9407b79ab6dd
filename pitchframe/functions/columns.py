"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

XBA = "estimated_ba_using_speedangle"

# Plate-appearance result codes that count as a hit, a walk or a strikeout.
HIT_EVENTS = ["single", "double", "triple", "home_run"]
WALK_EVENTS = ["walk"]
STRIKEOUT_EVENTS = ["strikeout", "strikeout_double_play"]

# Half-inning codes: in the top the home side pitches and the away side bats.
TOP, BOT = "Top", "Bot"


def batting_side() -> Column:
    """'away' for rows of a 'Top' half, 'home' for 'Bot', else NULL."""
    half = F.col("inning_topbot")
    return F.when(half == TOP, F.lit("away")).when(half == BOT, F.lit("home"))


def fielding_side() -> Column:
    half = F.col("inning_topbot")
    return F.when(half == TOP, F.lit("home")).when(half == BOT, F.lit("away"))


def batting_team() -> Column:
    """Team code of the side at bat; NULL when the half-inning code is unknown."""
    half = F.col("inning_topbot")
    return F.when(half == TOP, F.col("away_team")).when(half == BOT, F.col("home_team"))


def fielding_team() -> Column:
    """Team code of the side in the field (the one pitching)."""
    half = F.col("inning_topbot")
    return F.when(half == TOP, F.col("home_team")).when(half == BOT, F.col("away_team"))


def season_of(date_col: str | Column = "game_date") -> Column:
    """Season of a game: the calendar year of its date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(c)


def fold(c: Column) -> Column:
    """Name without white space at its ends and without case, for matching.

    Upper-casing first makes letters equal that have no single capital, such as
    the German sharp s and its double-s spelling."""
    return F.lower(F.regexp_replace(F.upper(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def plate_appearance() -> Column:
    """A plate appearance as counted within one game."""
    return F.struct(F.col("game_pk"), F.col("at_bat_number"))


def at_bat_key(per_game: bool = False) -> Column:
    """What tells plate appearances apart within one player-day: the at-bat
    number, or with ``per_game`` the (game, at-bat number) pair, so two games
    on one day (whose numbers both restart at 1) count separately."""
    if per_game:
        return F.struct(F.col("game_pk"), F.col("at_bat_number"))
    return F.col("at_bat_number")


def dated_plate_appearance() -> Column:
    """A plate appearance identified by date and number, as the matchup and
    trailing-form measures count them."""
    return F.struct(F.col("game_date"), F.col("at_bat_number"))


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def rounded_ratio(num: Column, den: Column, places: int = 3) -> Column:
    """``round(num / den, places)`` with ties to even, computed exactly on
    integers so no engine's float rounding can flip a tie; NULL when ``den``
    is 0 or NULL. ``num`` and ``den`` must be non-negative integers."""
    scale = 10 ** places
    scaled = num.cast("long") * F.lit(scale)
    d = den.cast("long")
    q = F.floor(scaled / d).cast("long")
    twice_rest = (scaled - q * d) * F.lit(2)
    rounded = (F.when(twice_rest > d, q + 1)
               .when((twice_rest == d) & (q % 2 == 1), q + 1)
               .otherwise(q))
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        rounded.cast("double") / F.lit(float(scale)))


def slot_label(side: Column, rank: Column) -> Column:
    """'home3' for the third-ranked home batter."""
    return F.concat(side, rank.cast("string"))


def register_full_name() -> Column:
    """'Given Surname' from a register entry, each part trimmed."""
    return F.concat(F.trim(F.col("name_first")), F.lit(" "), F.trim(F.col("name_last")))
