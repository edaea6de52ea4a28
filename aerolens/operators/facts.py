"""The review fact table and the satisfaction trends built on it.

Facts join the four base tables on ``review_id`` and keep reviews with both
route ends.  Because the base tables are 1:1 slices of the same validated
reviews, :func:`facts_from_reviews` projects the facts straight from those
rows (no join, no extra shuffle); :func:`facts_from_tables` does the join
for base tables that were stored separately.  Both give the same rows.

The cohort (verified facts published after 2015, labelled Good or Not Good)
feeds the trend tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.text import trim_spaces
from aerolens.operators.base_tables import (
    TRAVELLER_TYPES,
    date_parts,
    status_label,
    trip_fields,
    with_trip_items,
)

FACT_COLUMNS = ("header_id", "name_id", "country", "verify", "rating",
                "review_day", "review_month", "review_year", "traveller_type",
                "seat_type", "origin", "destination", "comment_id")

VERIFIED = "Trip Verified"

# Seat types charted by the satisfaction report, with their column names.
CHARTED_SEATS = (("Economy Class", "economy_class"),
                 ("Business Class", "business_class"),
                 ("Premium Economy", "premium_economy"),
                 ("First Class", "first_class"))

# Traveller types charted by the satisfaction report, with their column names.
CHARTED_TRAVELLERS = tuple(
    (t, t.lower().replace(" ", "_")) for t in TRAVELLER_TYPES)


def _complete_route(df: DataFrame) -> DataFrame:
    return df.where(F.col("origin").isNotNull()
                    & F.col("destination").isNotNull())


def facts_from_tables(reviewer_rows: DataFrame, date_rows: DataFrame,
                      trip_rows: DataFrame, comment_rows: DataFrame,
                      ) -> DataFrame:
    """Left-join reviewers to dates, trips and comments; keep complete routes.

    The route filter rejects NULLs from the trip side, so Catalyst turns that
    left join into an inner join and pushes the filter below it.
    """
    r = reviewer_rows.select("review_id", "country", "verify", "rating")
    d = date_rows.select("review_id", "review_day", "review_month",
                         "review_year")
    t = trip_rows.select("review_id", "traveller_type", "seat_type", "origin",
                         "destination")
    c = comment_rows.select(F.col("review_id").alias("comment_id"))
    joined = (r.join(d, "review_id", "left")
              .join(t, "review_id", "left")
              .join(c, F.col("review_id") == F.col("comment_id"), "left"))
    return _complete_route(joined).select(
        F.col("review_id").alias("header_id"),
        F.col("review_id").alias("name_id"),
        *FACT_COLUMNS[2:])


def facts_from_reviews(valid: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Facts projected directly from valid, distinct staged reviews.

    ``carry`` names further columns of the reviews to keep.

    One projection over the validated rows gives every fact column, so the
    three joins of :func:`facts_from_tables` and their shuffles disappear.
    """
    trip = trip_fields()
    dates = date_parts(F.col("published_text"))
    out = with_trip_items(valid).select(
        F.col("review_id").alias("header_id"),
        F.col("review_id").alias("name_id"),
        trim_spaces("country").alias("country"),
        "verify",
        F.col("rating").cast("int").alias("rating"),
        dates["review_day"].alias("review_day"),
        dates["review_month"].alias("review_month"),
        dates["review_year"].alias("review_year"),
        *[trip[k].alias(k) for k in
          ("traveller_type", "seat_type", "origin", "destination")],
        F.col("review_id").alias("comment_id"),
        *carry,
    )
    return _complete_route(out)


def verified_cohort(facts: DataFrame, after_year: int = 2015,
                    threshold: int = 5, carry: Sequence[str] = ()) -> DataFrame:
    """Verified facts published after ``after_year``, labelled by rating."""
    return (facts.where((F.col("verify") == VERIFIED)
                        & (F.col("review_year") > after_year))
            .select("header_id", "rating", "review_year", "review_month",
                    "traveller_type", "seat_type",
                    status_label("rating", threshold, "Good", "Not Good"), *carry))


def verification_share(facts: DataFrame) -> DataFrame:
    """Facts by verification label, with each label's share to one decimal."""
    counts = (facts.where(F.col("verify").isNotNull())
              .groupBy("verify").agg(F.count(F.lit(1)).alias("n")))
    total = counts.select(F.sum("n")).scalar()
    return counts.select(
        "verify", "n",
        F.round(F.lit(100.0) * F.col("n") / total, 1).alias("percent"))


def status_counts(cohort: DataFrame) -> DataFrame:
    """The cohort counted as Good or Not Good."""
    return cohort.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def yearly_satisfaction(cohort: DataFrame) -> DataFrame:
    """Per year: good, not-good (unrated included) and rated counts."""
    return (cohort.groupBy("review_year")
            .agg(F.count_if(F.col("status") == "Good").alias("n_good"),
                 F.count_if(F.col("status") == "Not Good").alias("n_not_good"),
                 F.count("rating").alias("n_rated")))


LEVELS = ("airline", "review_year", "seat_type", "traveller_type")


def satisfaction_levels(cohort: DataFrame, columns: Sequence[str] = LEVELS) -> DataFrame:
    """Satisfaction for every combination of ``columns``, with all subtotals.

    ``split_by`` names the columns that a row is split by; the others are NULL.
    A NULL value is a group of its own.  The cohort is counted once at the finest
    level and the subtotals are added up from there.
    """
    finest = cohort.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "Good").alias("n_good"),
        F.count("rating").alias("n_rated"))
    chosen = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in columns))
    return (finest.cube(*columns)
            .agg(chosen.alias("split_by"), *(F.sum(c).alias(c) for c in ("n", "n_good", "n_rated")))
            .select("split_by", *columns, "n", "n_good", "n_rated",
                    F.try_divide(F.col("n_good").cast("double"), F.col("n_rated")).alias("good_share")))


def category_pivot(cohort: DataFrame, category: str,
                   values: Sequence[tuple[str, str]]) -> DataFrame:
    """Cohort counts by year and status, one column per charted value.

    Written as conditional counts in one aggregation rather than
    ``pivot``, which would add a second aggregation pass.  A cell with no
    rows is NULL; other category values still create their row.
    """
    cells = []
    for value, name in values:
        n = F.count(F.when(F.col(category) == value, F.lit(1)))
        cells.append(F.when(n > 0, n).alias(name))
    return (cohort.where(F.col(category).isNotNull())
            .groupBy("review_year", "status").agg(*cells))


def observed_pivot(cohort: DataFrame, category: str) -> DataFrame:
    """Cohort counts by year and status, one column per value that occurs.

    The distinct values of the category name the columns, so they are few by
    nature; rows without one are left out.
    """
    return (cohort.where(F.col(category).isNotNull())
            .groupBy("review_year", "status").pivot(category).count())


def traveller_pivot(cohort: DataFrame,
                    values: Sequence[tuple[str, str]] = CHARTED_TRAVELLERS,
                    ) -> DataFrame:
    return category_pivot(cohort, "traveller_type", values)


def seat_pivot(cohort: DataFrame,
               values: Sequence[tuple[str, str]] = CHARTED_SEATS) -> DataFrame:
    return category_pivot(cohort, "seat_type", values)


def status_slice(pivot: DataFrame, status: str = "Not Good") -> DataFrame:
    """Rows of a pivot for one status."""
    return pivot.where(F.col("status") == status)
