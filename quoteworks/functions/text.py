"""Time text, UTC calendar helpers and price labels.

Quote times travel as zoneless 'yyyy-MM-dd HH:mm:ss' text.  Record and
receipt times are zoned instants; the helpers here derive UTC dates and
hours from the instant itself so results do not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The quote time format written by the producer and read by the consumer.
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def time_text(ts: Column) -> Column:
    """Second-precision text of a zoneless timestamp; fractions are dropped."""
    return F.date_format(ts, TIME_TEXT_FORMAT)


def parse_time_text(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text to timestamp_ntz; NULL if it does not parse."""
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def utc_date(instant: Column) -> Column:
    """Calendar date in UTC of a zoned timestamp."""
    days = F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hour_start_utc(instant: Column) -> Column:
    """Start of the UTC hour holding a zoned timestamp, as a zoned timestamp."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def ntz_epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a zoneless timestamp read as UTC."""
    whole = (
        F.unix_date(ts.cast("date")).cast("long") * F.lit(86400)
        + F.hour(ts) * F.lit(3600)
        + F.minute(ts) * F.lit(60)
    )
    return whole.cast("double") + F.second(ts).cast("double")


def currency_label(price: Column) -> Column:
    """'$' and the price rounded half away from zero to two decimals; NULL stays NULL.

    The double goes through its shortest decimal text, so 2.675 becomes
    '$2.68'; there is no thousands separator and no exponent.
    """
    rounded = price.try_cast("decimal(38, 2)")
    return F.when(rounded.isNotNull(), F.concat(F.lit("$"), rounded.cast("string")))
