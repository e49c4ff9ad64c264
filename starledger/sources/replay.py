"""Replay of daily name-mark ingestion over a folder's landing history.

A batch run at midnight M sees the files that landed before M and, per feed, selects those named
strictly after the feed's mark, which then becomes the greatest selected name. By induction the
mark at the start of run M is the greatest of the stored mark and the names of the feed's files
first seen by an earlier run, so which run selects a file follows from one window over
(feed, run day) maxima: no loop over days, and the window's partitions are bounded by the
calendar, not by the data. A replay advances in stretches of days; each stretch restarts from the
marks the previous one stored and stores its decisions and the advanced marks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType, TimestampType

from starledger.functions.dates import utc_date_of
from starledger.sources.discovery import route_files
from starledger.sources.tables import CONTROL, TableStore, materialise

DEFAULT_FIRST_RUN = dt.date(2024, 1, 2)
DEFAULT_LAST_RUN = dt.date(2025, 6, 30)


REPLAY_STATE = "replay_marks"
REPLAY_DECISIONS = "replay_decisions"
STATE_SCHEMA = StructType(
    [StructField("feed", StringType()), StructField("mark", StringType()), StructField("replayed_until", DateType())]
)
DECISIONS_SCHEMA = StructType(
    [
        StructField("feed", StringType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("run_date", DateType()),
        StructField("mark", StringType()),
        StructField("selected", BooleanType()),
    ]
)


def first_runs(listing: DataFrame, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """Feed files with `run_date`, the first daily run that sees them (NULL when none does)."""
    files = route_files(listing)
    seen = F.greatest(F.date_add(utc_date_of("landed_at"), 1), F.lit(first_run))
    return files.withColumn("run_date", F.when(seen <= F.lit(last_run), seen))


def decide_runs(files: DataFrame, seed_marks: DataFrame | None) -> DataFrame:
    """For files with a run_date, the feed's mark at the start of that run and whether the run
    selects the file. The mark is the greatest of the seed mark (state of earlier runs) and the
    names first seen by earlier runs of this stretch."""
    per_day = files.where(F.col("run_date").isNotNull()).groupBy("feed", "run_date").agg(
        F.max("file_name").alias("day_max")
    )
    earlier = Window.partitionBy("feed").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select("feed", "run_date", F.max("day_max").over(earlier).alias("mark"))
    if seed_marks is not None:
        marks = marks.join(seed_marks.select("feed", F.col("mark").alias("seed")), "feed", "left").select(
            "feed", "run_date", F.greatest("mark", "seed").alias("mark")
        )
    joined = files.join(marks, ["feed", "run_date"], "left")
    selected = F.col("run_date").isNotNull() & (F.col("mark").isNull() | (F.col("file_name") > F.col("mark")))
    return joined.select("feed", "file_name", "landed_at", "run_date", "mark", selected.alias("selected"))


def replay(listing: DataFrame, first_run: dt.date = DEFAULT_FIRST_RUN, last_run: dt.date = DEFAULT_LAST_RUN):
    """Every feed file with its first run, the mark at that run, and whether it is selected."""
    return decide_runs(first_runs(listing, first_run, last_run), None)


def replay_stretch(
    store: TableStore, listing: DataFrame, first_run: dt.date, until: dt.date, last_run: dt.date = DEFAULT_LAST_RUN
) -> None:
    """Replay the daily runs from the day after the stored state up to `until`, restarting from
    the stored marks, then store the decisions and the advanced marks. Runs never replay twice."""
    state = store.read(CONTROL, REPLAY_STATE, STATE_SCHEMA)
    done = state.agg(F.max("replayed_until")).first()[0]
    start = first_run if done is None else done + dt.timedelta(days=1)
    end = min(until, last_run)
    if start > end:
        return
    files = first_runs(listing, first_run, end).where(F.col("run_date").isNull() | (F.col("run_date") >= F.lit(start)))
    decided = materialise(decide_runs(files, state))
    in_stretch = decided.where(F.col("run_date").isNotNull())
    store.append(in_stretch, CONTROL, REPLAY_DECISIONS)
    advanced = (
        in_stretch.groupBy("feed").agg(F.max("file_name").alias("mark"))
        .unionByName(state.select("feed", "mark"))
        .groupBy("feed")
        .agg(F.max("mark").alias("mark"))
        .withColumn("replayed_until", F.lit(end))
    )
    store.overwrite(advanced, CONTROL, REPLAY_STATE)


def replayed_decisions(store: TableStore, listing: DataFrame, first_run=DEFAULT_FIRST_RUN, last_run=DEFAULT_LAST_RUN) -> DataFrame:
    """Stored decisions of every replayed run, plus feed files no replayed run has seen."""
    decisions = store.read(CONTROL, REPLAY_DECISIONS, DECISIONS_SCHEMA)
    unseen = first_runs(listing, first_run, last_run).join(
        decisions.select("feed", "file_name", "landed_at"), ["feed", "file_name", "landed_at"], "left_anti"
    )
    return decisions.unionByName(
        unseen.select(
            "feed", "file_name", "landed_at", F.lit(None).cast("date").alias("run_date"),
            F.lit(None).cast("string").alias("mark"), F.lit(False).alias("selected"),
        )
    )


def replay_daily_ingest(decisions: DataFrame) -> DataFrame:
    """One row per file a daily run selects: feed, file_name and the run's date."""
    return decisions.where("selected").select("feed", "file_name", "run_date").distinct()


def late_file_audit(decisions: DataFrame) -> DataFrame:
    """Feed files no daily run ever selects, with the mark that hid them (their name sorts at or
    below the mark of the first run after they landed)."""
    return decisions.where(~F.col("selected")).select("feed", "file_name", "landed_at", "mark")


def feed_arrival_lateness(listing: DataFrame) -> DataFrame:
    """Per feed file: the date in its name, how many days after that date it landed, and the
    greatest name of the same feed that had landed strictly before it (`overtaken_by`), which
    shows the file arrived after a later-named one. Earlier landings are summarised per day with
    one window over (feed, landing day) maxima plus a window within the day, so no window
    partition grows with the number of files."""
    files = route_files(listing).withColumn("landing_day", utc_date_of("landed_at"))
    per_day = files.groupBy("feed", "landing_day").agg(F.max("file_name").alias("day_max"))
    before_days = Window.partitionBy("feed").orderBy("landing_day").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_day.select("feed", "landing_day", F.max("day_max").over(before_days).alias("prior_days_max"))
    same_day = (
        Window.partitionBy("feed", "landing_day")
        .orderBy(F.unix_micros("landed_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_day = files.withColumn("same_day_max", F.max("file_name").over(same_day)).join(
        prior, ["feed", "landing_day"], "left"
    )
    earlier = F.greatest("prior_days_max", "same_day_max")
    name_date = F.try_to_date(F.regexp_extract("file_name", r"_([0-9]{8})_", 1), "yyyyMMdd")
    return with_day.select(
        "feed",
        "file_name",
        "landed_at",
        name_date.alias("name_date"),
        F.datediff("landing_day", name_date).cast("int").alias("lateness_days"),
        F.when(earlier > F.col("file_name"), earlier).alias("overtaken_by"),
    )
