"""Render findings as plain-language sentences with place names and everyday units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions.clock import to_utc_date, hour_of_day
from wattbook.policy import MWH_PER_MILLION_HOMES

MWH_PER_GWH = 1000


def findings_text(findings: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one sentence per finding and topic (usage, peak, share, duck) for `regions`, omitting null amounts."""
    avg_demand_gwh, peak_gwh, valley_gwh, ramp_gwh = (
        F.col(name) / MWH_PER_GWH
        for name in ("avg_demand_mwh", "peak_mwh", "belly_mwh", "max_ramp_mwh")
    )
    share = F.col("avg_share_pct")
    million_homes = F.floor(
        (F.col("peak_mwh") + MWH_PER_MILLION_HOMES // 2) / MWH_PER_MILLION_HOMES
    )
    topics = F.array(
        _topic_sentence(
            "usage",
            avg_demand_gwh,
            [
                _format_text(
                    "Hourly demand in %s averaged %.1f GWh",
                    "place_name",
                    avg_demand_gwh,
                )
            ],
            changes=("demand_vs_prev_pct", "demand_vs_yoy_pct", "%%"),
        ),
        _topic_sentence(
            "peak",
            peak_gwh,
            [
                _format_text(
                    "Demand in %s topped out at %.1f GWh on %s",
                    "place_name",
                    peak_gwh,
                    _format_hour("peak_hour"),
                ),
                _format_text(
                    "as much as about %d million homes use in an hour", million_homes
                ),
            ],
            homes=million_homes,
        ),
        _topic_sentence(
            "share",
            share,
            [
                _format_text(
                    "%s generated %.1f%% of its power from wind and sun",
                    "place_name",
                    share,
                )
            ],
            changes=("share_vs_prev_pts", "share_vs_yoy_pts", " points"),
        ),
        _topic_sentence(
            "duck",
            valley_gwh,
            [
                _format_text(
                    "Net load in %s bottomed out at %.1f GWh on %s",
                    "place_name",
                    valley_gwh,
                    _format_hour("belly_hour"),
                ),
                F.when(
                    ramp_gwh.isNotNull(),
                    _format_text(
                        "and its greatest ramp was %+.1f GWh in an hour", ramp_gwh
                    ),
                ),
            ],
        ),
    )
    labelled = findings.join(regions.select("region", "place_name"), "region")
    return labelled.select("preset", "region", F.inline(topics)).filter(
        F.isnotnull("amount")
    )


def _topic_sentence(
    topic: str,
    amount: Column,
    clauses: list[Column],
    changes: tuple[str, str, str] | None = None,
    homes: Column | None = None,
) -> Column:
    """Build a struct with a topic's sentence and its underlying values.

    `changes` gives the period-over-period change column, the year-over-year change column, and their unit.
    """
    directions = [F.lit(None).cast("string")] * 2
    if changes:
        *columns, unit = changes
        directions = [
            F.when(F.col(column) >= 0, "up").when(F.col(column) < 0, "down")
            for column in columns
        ]
        clauses = clauses + [
            F.when(
                direction.isNotNull(),
                _format_text(f"%s %.1f{unit} on {baseline}", direction, F.abs(column)),
            )
            for column, direction, baseline in zip(
                columns, directions, ("the preceding period", "a year earlier")
            )
        ]
    return F.struct(
        F.lit(topic).alias("topic"),
        amount.alias("amount"),
        directions[0].alias("prev_direction"),
        directions[1].alias("yoy_direction"),
        F.lit(homes).cast("long").alias("million_homes"),
        F.concat(F.concat_ws(", ", *clauses), F.lit(".")).alias("sentence"),
    )


def _format_text(template: str, *values: Column | str) -> Column:
    return F.format_string(template, *values)


def _format_hour(hour_col: str) -> Column:
    return _format_text(
        "%s at %02d:00 UTC", to_utc_date(hour_col).cast("string"), hour_of_day(hour_col)
    )
