"""Date columns and calendar tables built from Spark date expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_bounds(d: str | Column) -> dict[str, Column]:
    """First and last day of the previous and of the current month of a date."""
    start = F.trunc(_c(d), "month")
    return {"prev_month_start": F.add_months(start, -1), "prev_month_end": F.date_sub(start, 1),
            "month_start": start, "month_end": F.last_day(_c(d))}


def quarter_bounds(d: str | Column) -> dict[str, Column]:
    """First and last day of the calendar quarter of a date."""
    start = F.trunc(_c(d), "quarter")
    return {"quarter_start": start, "quarter_end": F.last_day(F.add_months(start, 2))}


def calendar_months(start: str | Column, end: str | Column) -> Column:
    """12 * (year difference) + (month difference), ignoring the day of month."""
    s, e = _c(start), _c(end)
    return (12 * (F.year(e) - F.year(s)) + (F.month(e) - F.month(s))).cast("int")


def elapsed_months(start: str | Column, end: str | Column) -> Column:
    """The largest m with add_months(start, m) <= end (adding months clamps to month end)."""
    m = calendar_months(start, end)
    return F.when(F.add_months(_c(start), m) > _c(end), m - 1).otherwise(m).cast("int")


def date_spine(spark: SparkSession, start: str | Column, end: str | Column, name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    s = F.lit(start).cast("date") if isinstance(start, str) else start
    e = F.lit(end).cast("date") if isinstance(end, str) else end
    return spark.range(1).select(F.explode(F.sequence(s, e)).alias(name))


def _nth_weekday(year: Column, month: int, weekday: int, n: int) -> Column:
    """The n-th given weekday (1 = Sunday ... 7 = Saturday) of a month."""
    first = F.make_date(year, F.lit(month), F.lit(1))
    offset = F.pmod(F.lit(weekday) - F.dayofweek(first), F.lit(7))
    return F.date_add(first, offset + 7 * (n - 1))


def _last_weekday(year: Column, month: int, weekday: int) -> Column:
    last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.date_sub(last, F.pmod(F.dayofweek(last) - F.lit(weekday), F.lit(7)))


def _observed(d: Column) -> Column:
    """A holiday on Saturday is observed on Friday, on Sunday on Monday."""
    dow = F.dayofweek(d)
    return F.when(dow == 7, F.date_sub(d, 1)).when(dow == 1, F.date_add(d, 1)).otherwise(d)


def us_federal_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Observed US federal holidays of the given years, from the holiday rules."""
    y = F.col("year")

    def fixed(m: int, d: int) -> Column:
        return _observed(F.make_date(y, F.lit(m), F.lit(d)))

    rules = [
        fixed(1, 1),                 # New Year's Day
        _nth_weekday(y, 1, 2, 3),    # Birthday of Martin Luther King, Jr.: third Monday of January
        _nth_weekday(y, 2, 2, 3),    # Washington's Birthday: third Monday of February
        _last_weekday(y, 5, 2),      # Memorial Day: last Monday of May
        fixed(6, 19),                # Juneteenth
        fixed(7, 4),                 # Independence Day
        _nth_weekday(y, 9, 2, 1),    # Labor Day: first Monday of September
        _nth_weekday(y, 10, 2, 2),   # Columbus Day: second Monday of October
        fixed(11, 11),               # Veterans Day
        _nth_weekday(y, 11, 5, 4),   # Thanksgiving Day: fourth Thursday of November
        fixed(12, 25),               # Christmas Day
    ]
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    return years.select(F.explode(F.array(*rules)).alias("holiday")).distinct()


def business_calendar(days: DataFrame, holidays: DataFrame, day: str = "cal_date") -> DataFrame:
    """Holiday and business-day flags, previous business day and each month's first and
    last business day for a table of consecutive days.

    The previous business day of the first days may fall before the table, so
    callers pass a few extra leading days and filter afterwards. The table has
    one row per calendar day, so its windows stay small.
    """
    h = holidays.select(F.col("holiday").alias("_h")).distinct()
    flagged = days.join(F.broadcast(h), F.col(day) == F.col("_h"), "left") \
        .withColumn("is_holiday", F.col("_h").isNotNull()).drop("_h")
    weekday = ~F.dayofweek(day).isin(1, 7)
    flagged = flagged.withColumn("is_business_day", weekday & ~F.col("is_holiday"))
    bd = F.when(F.col("is_business_day"), F.col(day))
    before = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    month = Window.partitionBy(F.trunc(day, "month"))
    return flagged.select(
        day, "is_holiday", "is_business_day",
        F.max(bd).over(before).alias("prev_business_day"),
        F.min(bd).over(month).alias("month_first_business_day"),
        F.max(bd).over(month).alias("month_last_business_day"))
