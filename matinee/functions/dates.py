"""Release dates: strict parsing, calendar parts and their cyclical encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept "1999", padded strings and timestamps. Year 0 is not a valid calendar year.
ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(text: str) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, returning null for anything else."""
    return F.expr(
        rf"if({text} RLIKE r'\A{ISO_DATE}\z', try_cast({text} AS DATE), NULL)"
    )


def calendar_parts(date: str) -> dict[str, Column]:
    """Extract the year, weekday (Monday is 0) and number of days in the month, accounting for leap years."""
    return {
        "release_year": F.expr(f"year({date})"),
        "weekday": F.expr(f"weekday({date})"),
        "days_in_month": F.expr(f"day(last_day({date}))"),
    }


def cyclical_parts(date: str) -> dict[str, Column]:
    """Encode month, weekday and day as sine/cosine pairs, so that December is adjacent to January."""
    cycle_fractions = {
        "month": f"month({date}) / 12",
        "dow": f"weekday({date}) / 7",
        "day": f"day({date}) / day(last_day({date}))",
    }
    return {
        f"{part}_{trig_func}": F.expr(f"{trig_func}(2 * pi() * {fraction})")
        for part, fraction in cycle_fractions.items()
        for trig_func in ("sin", "cos")
    }
