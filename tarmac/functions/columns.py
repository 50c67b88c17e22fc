"""Column expressions used across the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance buckets: 250-mile steps from 0 to 5250.  The last bucket,
# [5000, 5250], is closed; anything outside [0, 5250] has no bucket.
BUCKET_WIDTH = 250.0
BUCKET_TOP = 5250.0
LAST_BUCKET = 20

# Delay thresholds in minutes: reports count "more than 15" as late,
# models "15 or more", and the variant model "20 or more".
REPORT_THRESHOLD = 15.0
MODEL_THRESHOLD = 15.0
VARIANT_THRESHOLD = 20.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def airport_code(c: Column | str) -> Column:
    """Airport code with surrounding white space removed, upper-cased."""
    return F.upper(F.btrim(_col(c), F.lit(" \t\n\x0b\x0c\r")))


def calendar_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Date from its parts; NULL when a part is NULL or the date does not exist."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), zero, zero, zero).cast(
        "date"
    )


def month_day_year(c: Column | str) -> Column:
    """Parse month/day/two-digit-year text such as '1/5/17' or '01/05/17'.

    The year is read as 20yy.  Empty text, junk and impossible dates such as
    '2/29/17' give NULL; the parser is strict, so nothing rolls over.
    """
    return F.try_to_date(_col(c), "M/d/yy")


def month_name(c: Column | str) -> Column:
    """Full English month name of a date, e.g. 'January'."""
    return F.date_format(_col(c), "MMMM")


def report_label(dep_delay: Column | str = "dep_delay") -> Column:
    """1 when the departure was more than 15 minutes late, else 0 (int)."""
    return F.when(_col(dep_delay) > REPORT_THRESHOLD, F.lit(1)).otherwise(F.lit(0))


def threshold_label(dep_delay: Column | str, minutes: float) -> Column:
    """1.0 when the departure was at least ``minutes`` late, else 0.0."""
    return F.when(_col(dep_delay) >= F.lit(float(minutes)), F.lit(1.0)).otherwise(F.lit(0.0))


def model_label(dep_delay: Column | str = "dep_delay") -> Column:
    """Label the classifiers learn: 1.0 for 15 minutes late or more."""
    return threshold_label(dep_delay, MODEL_THRESHOLD)


def variant_label(dep_delay: Column | str = "dep_delay") -> Column:
    """Label of the variant model: 1.0 for 20 minutes late or more."""
    return threshold_label(dep_delay, VARIANT_THRESHOLD)


def distance_bucket(distance: Column | str = "distance") -> Column:
    """Bucket id 0-20 of a distance in miles; NULL outside [0, 5250]."""
    d = _col(distance)
    return (
        F.when(
            (d >= 0) & (d <= BUCKET_TOP),
            F.least(F.floor(d / BUCKET_WIDTH), F.lit(LAST_BUCKET)),
        )
        .cast("int")
    )


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def first_word_number(c: Column | str) -> Column:
    """Leading space-separated word read as a number: '5 to 15 mph' -> 5.0."""
    return F.substring_index(_col(c), " ", 1).try_cast("double")


def all_not_null(cols) -> Column:
    """True when every listed column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & _col(c).isNotNull()
    return cond


def any_null(cols) -> Column:
    """True when any listed column is NULL."""
    return ~all_not_null(cols)
