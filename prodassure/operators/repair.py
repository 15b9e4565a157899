"""Repairs of raw returns: repeated deliveries, other date formats, volumes 1000 times too large.

The usual oil reading of a unit and month is an exact median over the months
around it. One umbrella unit can hold a tenth of all returns, so its readings
never meet in one task: they are counted by month and size class first, which
bounds the median from both sides. Only readings that fall between those
bounds, hardly any, are then compared with the single readings around them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodassure.functions.columns import report_month, unit_key
from prodassure.operators.sizing import broadcast_if_small

# Other ways to write a reporting month: the whole text, with its date part as first group, and that part's format.
OTHER_DATES = (
    (r"^([0-9]{4}/[0-9]{2}/[0-9]{2})\z", "yyyy/MM/dd"),
    (r"^([0-9]{2}/[0-9]{2}/[0-9]{4})\z", "dd/MM/yyyy"),
    (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z", "yyyy-MM-dd"),
)
# A reading above LIMIT times the usual one within MONTHS months either way is divided by FACTOR.
MONTHS = 12
LIMIT = 100.0
FACTOR = 1000.0
# Size classes of readings for each doubling.
CLASSES = 8


def recovered_date(text: Column, formats: Sequence[tuple[str, str]] = OTHER_DATES) -> Column:
    """The date of a text that is written exactly in one of ``formats``, as written; null for any other text."""
    return F.coalesce(*[
        F.when(text.rlike(whole), F.try_to_date(F.regexp_extract(text, whole, 1), pattern)) for whole, pattern in formats])


def _usual(cells: Column, bound: str) -> Column:
    """Median of counted readings when each counts as its cell's ``bound``: low or high."""
    sized = F.sort_array(F.transform(cells, lambda cell: F.struct(cell[bound].alias("value"), cell["n"].alias("n"))))
    total = F.aggregate(cells, F.lit(0).cast("long"), lambda sum_, cell: sum_ + cell["n"])

    def middle(bounds: Column) -> Column:
        none = F.lit(None).cast("double")
        start = F.struct(F.lit(0).cast("long").alias("seen"), none.alias("lower"), none.alias("upper"))

        def step(state: Column, cell: Column) -> Column:
            seen = state["seen"] + cell["n"]
            reached = lambda value, place: F.when(value.isNull() & (seen >= place), cell["value"]).otherwise(value)
            return F.struct(
                seen.alias("seen"), reached(state["lower"], F.floor((bounds["total"] + 1) / 2)).alias("lower"),
                reached(state["upper"], F.floor(bounds["total"] / 2) + 1).alias("upper"))

        return F.aggregate(bounds["sized"], start, step, lambda state: (state["lower"] + state["upper"]) / 2)

    return F.get(F.transform(F.array(F.struct(sized.alias("sized"), total.alias("total"))), middle), F.lit(0))


def usual_readings(readings: DataFrame) -> DataFrame:
    """Bounds of the usual reading around every month: unit_key, month, usual_low and usual_high.

    ``readings`` has unit_key, month (a number) and oil, all positive. The
    bounds are equal wherever the middle readings stand alone in their size
    class. A unit has at most a few hundred size classes in each month,
    however many readings it has.
    """
    cells = readings.groupBy("unit_key", "month", F.floor(F.log2("oil") * CLASSES).alias("size")).agg(
        F.count("*").alias("n"), F.min("oil").alias("low"), F.max("oil").alias("high"))
    months = cells.groupBy("unit_key", "month").agg(F.collect_list(F.struct("low", "high", "n")).alias("cells"))
    near = Window.partitionBy("unit_key").orderBy("month").rangeBetween(-MONTHS, MONTHS)
    around = months.select("unit_key", "month", F.flatten(F.collect_list("cells").over(near)).alias("around"))
    return around.select("unit_key", "month", _usual(F.col("around"), "low").alias("usual_low"), _usual(F.col("around"), "high").alias("usual_high"))


def _above_usual(unsure: DataFrame, readings: DataFrame) -> DataFrame:
    """Those rows (unit_key, month, oil) of ``unsure`` that exceed LIMIT times the exact median around them."""
    months = F.explode(F.sequence(F.col("month") - MONTHS, F.col("month") + MONTHS))
    asked = unsure.distinct().select("unit_key", F.col("month").alias("asked_month"), F.col("oil").alias("asked"), months.alias("month"))
    scaled = F.col("oil") * LIMIT
    below = scaled < F.col("asked")
    found = readings.join(broadcast_if_small(asked), ["unit_key", "month"]).groupBy("unit_key", "asked_month", "asked").agg(
        F.count("*").alias("n"), F.count(F.when(below, 1)).alias("below"),
        F.max(F.when(below, F.col("oil"))).alias("under"), F.min(F.when(~below, F.col("oil"))).alias("over"))
    # With as many readings below as half of them, the median lies between the two around the limit.
    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    between = (F.col("under") + F.col("over")) / 2 * LIMIT < F.col("asked")
    return found.where((F.col("below") >= upper) | (F.col("below") >= lower) & between).select(
        "unit_key", F.col("asked_month").alias("month"), F.col("asked").alias("oil"), F.lit(True).alias("above"))


def repaired_returns(raw: DataFrame, write) -> DataFrame:
    """Raw returns after all repairs, with copies, date_recovered and oil_rescaled.

    Of rows with one objectid, one stays, and ``copies`` says how many went. A
    month in another format is rewritten as yyyy-MM-dd. ``write`` stores a
    table under a name and returns it as written.
    """
    columns = raw.columns
    single = raw.groupBy("objectid").agg(
        (F.count("*") - 1).alias("copies"), F.min(F.struct(*[c for c in columns if c != "objectid"])).alias("row"))
    rows = single.select("objectid", "copies", "row.*")
    other = F.when(report_month(F.col("production_month")).isNull(), recovered_date(F.col("production_month")))
    text = F.coalesce(F.date_format(other, "yyyy-MM-dd"), F.col("production_month"))
    dated = write(rows.withColumns({"date_recovered": other.isNotNull(), "production_month": text}), "dated")

    month = report_month(F.col("production_month"))
    keyed = {"unit_key": unit_key(F.col("reporting_unit_name")), "month": (F.year(month) * 12 + F.month(month)).cast("long")}
    marked = dated.withColumns(keyed)
    oil = F.col("oil_production")
    readings = marked.where((oil > 0) & ~F.isnan(oil) & F.col("month").isNotNull()).select("unit_key", "month", oil.alias("oil"))
    usual = broadcast_if_small(write(usual_readings(readings), "usual"))
    sure, open_ = oil > LIMIT * F.col("usual_high"), oil > LIMIT * F.col("usual_low")
    reading = (oil > 0) & ~F.isnan(oil)
    judged = marked.join(usual, ["unit_key", "month"], "left").withColumns({
        "sure": F.coalesce(reading & sure, F.lit(False)), "unsure": F.coalesce(reading & open_ & ~sure, F.lit(False))})
    unsure = judged.where("unsure").select("unit_key", "month", oil.alias("oil"))
    above = write(_above_usual(unsure, readings), "above")
    settled = judged.join(broadcast_if_small(above.withColumnRenamed("oil", "oil_production")), ["unit_key", "month", "oil_production"], "left")
    rescaled = F.col("sure") | F.col("unsure") & F.coalesce("above", F.lit(False))
    return settled.withColumn("oil_rescaled", rescaled).withColumn(
        "oil_production", F.when(F.col("oil_rescaled"), oil / FACTOR).otherwise(oil)).select(*columns, "unit_key", "copies", "date_recovered", "oil_rescaled")
