"""Parsing and validation of job parameters."""

import datetime as dt
import re

DateLike = dt.date | str


def as_date(day: DateLike) -> dt.date:
    """Convert a date object or strict ``YYYY-MM-DD`` string to a date, rejecting other input."""
    if isinstance(day, dt.date):
        return dt.date(day.year, day.month, day.day)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"{day!r} is not a YYYY-MM-DD date")
    try:
        return dt.date.fromisoformat(day)
    except ValueError as error:
        raise ValueError(f"{day!r} is not a real date") from error


def date_or_today(day: DateLike | None) -> dt.date:
    return dt.date.today() if day is None else as_date(day)
