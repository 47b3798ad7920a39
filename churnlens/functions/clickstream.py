"""Row-level rules of the checkout clickstream: bot and mobile flags, deal
permalink resolution and event-time parsing. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# User-agent tokens that mark a crawler, matched case-sensitively as LIKE '%token%'
# (so the '_' in ia_archiver stands for any one character).
BOT_TOKENS = [
    "bot", "crawl", "spider", "spyder", "adsbot", "bingbot", "googlebot", "slurpr",
    "netsparker", "ia_archiver", "wget", "curl",
]

# Operating systems that are mobile by exact name.
MOBILE_OS = ["android", "ios", "ipad", "iphone/ipod", "windows phone"]
MOBILE_OS_PREFIX = "blackberry"
MOBILE_BROWSER = "amazon silk"
MOBILE_BROWSER_TOKEN = "mobile"

# Accepted event-time forms: 'YYYY-MM-DD HH:MM:SS' and 'YYYY-MM-DDTHH:MM:SSZ'.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
EVENT_TIME_ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _token_match(text: Column, token: str) -> Column:
    """text LIKE '%token%': a plain substring test, or a regex search when the token holds LIKE wildcards.

    A search for `ia.archiver` finds what LIKE '%ia_archiver%' matches without the
    backtracking of an anchored '.*ia.archiver.*' over long user agents.
    """
    if "_" not in token and "%" not in token:
        return text.contains(token)
    pattern = "".join("." if ch == "_" else ".*" if ch == "%" else re.escape(ch) for ch in token)
    return text.rlike(f"(?s){pattern}")


def bot_flag(user_agent: str | Column = "user_agent", extra_tokens: Iterable[str] = ()) -> Column:
    """1 when the user agent contains any bot token (case-sensitive), else 0; NULL gives 0."""
    ua = _col(user_agent)
    cond = None
    for token in [*BOT_TOKENS, *extra_tokens]:
        term = _token_match(ua, token)
        cond = term if cond is None else cond | term
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def mobile_flag(os: str | Column = "user_agent_os", browser: str | Column = "browser") -> Column:
    """1 for mobile operating systems or browsers by exact, case-sensitive rules; NULL never matches."""
    o, b = _col(os), _col(browser)
    cond = (
        o.isin(*MOBILE_OS)
        | o.startswith(MOBILE_OS_PREFIX)
        | (b == F.lit(MOBILE_BROWSER))
        | b.contains(MOBILE_BROWSER_TOKEN)
    )
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def prefer_non_empty(first: str | Column, second: str | Column) -> Column:
    """first unless it is NULL or '' (a blank ' ' is a value), else second."""
    a = _col(first)
    return F.when(a != F.lit(""), a).otherwise(_col(second))


def resolved_deal(ig: str | Column = "deal_permalink_ig", web: str | Column = "deal_permalink") -> Column:
    """The deal permalink as the fact load resolves it: the app value when present."""
    return prefer_non_empty(ig, web)


def event_time_form(event_time: str | Column = "event_time") -> Column:
    """'plain', 'iso' or NULL according to the textual form of an event time."""
    t = _col(event_time)
    return (
        F.when(t.rlike(EVENT_TIME_PATTERN), F.lit("plain"))
        .when(t.rlike(EVENT_TIME_ISO_PATTERN), F.lit("iso"))
    )


def _time_parts(t: Column) -> list[Column]:
    return [
        F.substring(t, 1, 4).try_cast("int"),
        F.substring(t, 6, 2).try_cast("int"),
        F.substring(t, 9, 2).try_cast("int"),
        F.substring(t, 12, 2).try_cast("int"),
        F.substring(t, 15, 2).try_cast("int"),
        F.substring(t, 18, 2).try_cast("int"),
    ]


def parse_event_time(event_time: str | Column = "event_time") -> Column:
    """Event time as a wall-clock TIMESTAMP_NTZ; NULL when missing, malformed or not a real date/time."""
    t = _col(event_time)
    y, mo, d, h, mi, s = _time_parts(t)
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(8,6)"))
    return F.when(event_time_form(t).isNotNull() & (s < 60), ts)


def event_hour_start(event_time: str | Column = "event_time") -> Column:
    """Start of the wall-clock hour that holds the event time; NULL when the time is unreadable."""
    t = _col(event_time)
    y, mo, d, h, _, _ = _time_parts(t)
    start = F.try_make_timestamp_ntz(y, mo, d, h, F.lit(0), F.lit(0).cast("decimal(8,6)"))
    return F.when(parse_event_time(t).isNotNull(), start)


def landing_hour_start(event_date: str | Column = "event_date", event_hour: str | Column = "event_hour") -> Column:
    """Start of the hour a row landed in, from its 'YYYY-MM-DD' date and 'HH' hour text."""
    d, h = _col(event_date), _col(event_hour)
    return F.try_make_timestamp_ntz(
        F.substring(d, 1, 4).try_cast("int"),
        F.substring(d, 6, 2).try_cast("int"),
        F.substring(d, 9, 2).try_cast("int"),
        h.try_cast("int"),
        F.lit(0),
        F.lit(0).cast("decimal(8,6)"),
    )


def wall_clock_seconds(ts_ntz: str | Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a wall-clock TIMESTAMP_NTZ, the same in every session time zone.

    Differences of these values never gain or lose an hour at a daylight-saving change,
    unlike differences taken through the session time zone.
    """
    t = _col(ts_ntz)
    days = F.unix_date(t.cast("date")).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
