"""Column expressions shared by the analyses.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date | dt.datetime

# Search-engine referrer URLs that the shop's tagging rules treat as organic
# when they appear as the source tag of an untagged campaign.
ORGANIC_SOURCE_URLS = ["https://www.gsearch.com", "https://www.bsearch.com"]

Rule = tuple[str, Callable[[Column, Column, Column], Column]]

# The shop's ordered channel rules; the first rule that matches wins.
# Arguments: (utm_source, utm_campaign, http_referer), compared exactly.
CHANNEL_RULES: list[Rule] = [
    ("organic", lambda s, c, r: c.isNull() & s.isin(*ORGANIC_SOURCE_URLS)),
    ("paid_brand", lambda s, c, r: c == F.lit("brand")),
    ("paid_nonbrand", lambda s, c, r: c == F.lit("nonbrand")),
    ("direct_type_in", lambda s, c, r: s.isNull()),
    ("paid_social", lambda s, c, r: s == F.lit("socialbook")),
]

# Variant rules: an untagged visit that arrived from some referrer is organic.
REFERRER_CHANNEL_RULES: list[Rule] = [
    ("organic", lambda s, c, r: c.isNull() & r.isNotNull() & (r != F.lit(""))),
    ("paid_brand", lambda s, c, r: c == F.lit("brand")),
    ("paid_nonbrand", lambda s, c, r: c == F.lit("nonbrand")),
    ("direct_type_in", lambda s, c, r: s.isNull()),
    ("paid_social", lambda s, c, r: s == F.lit("socialbook")),
]

OTHER_CHANNEL = "other"


def channel_group(source: Column | str = "utm_source", campaign: Column | str = "utm_campaign",
                  referer: Column | str = "http_referer",
                  rules: Sequence[Rule] = CHANNEL_RULES, default: str = OTHER_CHANNEL) -> Column:
    """Fold an ordered rule list into one CASE WHEN; NULL-safe, first match wins."""
    s, c, r = (F.col(x) if isinstance(x, str) else x for x in (source, campaign, referer))
    expr = None
    for label, predicate in rules:
        cond = F.coalesce(predicate(s, c, r), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def ts(value: DateLike) -> Column:
    """A TIMESTAMP_NTZ literal for comparisons with the zone-less event times."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def in_range(c: Column | str, start: DateLike | None = None, end: DateLike | None = None) -> Column:
    """Half-open range test ``start <= c < end``; either bound may be omitted."""
    col = F.col(c) if isinstance(c, str) else c
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= ts(start))
    if end is not None:
        cond = cond & (col < ts(end))
    return cond


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """Exact ratio of two non-negative counts, rounded half up to ``places``.

    Done in integers, ``(2*n*10^k + d) div (2*d) / 10^k``, so that ties round
    the same way on every engine instead of depending on binary doubles.
    """
    scale = 10 ** places
    n = numerator.cast("long")
    d = denominator.cast("long")
    scaled = (F.lit(2 * scale) * n + d).cast("long")
    quotient = F.when(d > 0, F.floor(scaled / (F.lit(2) * d)))
    return (quotient.cast("double") / F.lit(float(scale)))


def round_half_up(value: Column, places: int) -> Column:
    """Round a DOUBLE half up after widening it to an exact decimal."""
    return F.round(value.cast("decimal(38,12)"), places).cast("double")


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end``, exact to the microsecond."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(86400e6)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)


def week_ending_sunday(c: Column | str) -> Column:
    """The Sunday on or after a date: the last day of its Monday-Sunday week."""
    d = F.to_date(F.col(c) if isinstance(c, str) else c)
    return F.next_day(F.date_sub(d, 1), "Sun")


def week_start_monday(c: Column | str) -> Column:
    return F.to_date(F.date_trunc("week", F.col(c) if isinstance(c, str) else c))


def month_start(c: Column | str) -> Column:
    return F.trunc(F.to_date(F.col(c) if isinstance(c, str) else c), "month")


def user_type(flag: Column | str = "is_repeat_session", new: str = "New", repeat: str = "Repeat") -> Column:
    f = F.col(flag) if isinstance(flag, str) else flag
    return F.when(f == 1, F.lit(repeat)).otherwise(F.lit(new))


def referrer_domain(referer: Column | str = "http_referer") -> Column:
    """Text after the first '://'; without one, the value from its third character.

    Paths are kept and NULL stays NULL, as the shop's dimension has always
    stored it; ``referrer_host`` is the parsed alternative.
    """
    r = F.col(referer) if isinstance(referer, str) else referer
    pos = F.instr(r, "://")
    whole = F.lit(1 << 30)
    return F.when(pos > 0, r.substr(pos + F.lit(3), whole)).otherwise(r.substr(F.lit(3), whole))


def referrer_host(referer: Column | str = "http_referer") -> Column:
    """Lower-case host of a referrer: after '://' (if any), up to '/', '?', '#' or ':'.

    NULL for a NULL or empty referrer.
    """
    r = F.col(referer) if isinstance(referer, str) else referer
    after = F.when(F.instr(r, "://") > 0, r.substr(F.instr(r, "://") + F.lit(3), F.lit(1 << 30))).otherwise(r)
    host = F.regexp_extract(after, r"^([^/?#:]*)", 1)
    return F.when(r.isNull() | (r == F.lit("")), F.lit(None).cast("string")).otherwise(F.lower(host))
