import random
from datetime import datetime, timedelta

from slabledger.operators.written_dates import with_parsed_time
from slabledger.queries.hits import free_form_sale_dates, hit_dates

SEEN_AT = datetime(2025, 3, 10, 12, 0)

TIME_FORMATS = [
    "%a, %d %b %Y %H:%M:%S GMT",
    "%a %b %d %H:%M:%S %Y",
    "%Y-%m-%dT%H:%M:%S+0530",
    "%Y/%m/%d %H:%M:%S",
    "%m.%d.%Y, %H:%M:%S CET",
    "%I:%M:%S %p -08:00 on %d %B %Y",
    "%m/%d/%y %I:%M:%S %p",
    "Sold on %A, %B %d, %Y at %I:%M:%S%p PST",
    "%Y%m%dT%H%M%SZ",
]
DAY_FORMATS = [
    "%d %B %Y",
    "%d-%b-%y",
    "%Y%m%d",
    "%m-%d-%Y",
    "%Y %b %d",
    "%d%b%Y",
    "%b. %d '%y",
]


def read(spark, texts) -> dict:
    input_df = spark.createDataFrame(
        [(t, SEEN_AT) for t in texts], "text string, seen timestamp_ntz"
    )
    parsed_rows = with_parsed_time(input_df, "text", "seen").collect()
    return {row.text: (row.written_time, row.precision) for row in parsed_rows}


def test_formatted_timestamps_round_trip(spark):
    rng = random.Random(0)
    timestamps = [SEEN_AT - timedelta(seconds=rng.randrange(10**9)) for _ in range(150)]
    expected = {
        ts.strftime(fmt): (ts, "time") for ts in timestamps for fmt in TIME_FORMATS
    }
    for ts in timestamps:
        midnight = datetime(ts.year, ts.month, ts.day)
        expected |= {ts.strftime(fmt): (midnight, "day") for fmt in DAY_FORMATS}
    assert read(spark, expected) == expected


def test_parses_free_form_partial_and_relative_dates(spark):
    expected = {
        "the 3rd of March 2024, 5 p.m.": (datetime(2024, 3, 3, 17), "time"),
        "Sept 21st, 2023 at noon": (datetime(2023, 9, 21, 12), "time"),
        "25/12/2024": (datetime(2024, 12, 25), "day"),
        "Jan 5, 2024 10.30": (datetime(2024, 1, 5, 10, 30), "time"),
        "ENDED:\u00a05 Jan '24, 12 am": (datetime(2024, 1, 5), "time"),
        "1.2.74": (datetime(2074, 1, 2), "day"),
        "13.2.75": (datetime(1975, 2, 13), "day"),
        "March '24": (datetime(2024, 3, 1), "month"),
        "3/2024": (datetime(2024, 3, 1), "month"),
        "day before yesterday": (datetime(2025, 3, 8), "day"),
        "last Friday": (datetime(2025, 3, 7), "day"),
        "last Monday at noon": (datetime(2025, 3, 3, 12), "time"),
        "Dec 24": (datetime(2024, 12, 24), "day"),
        "10 March": (datetime(2025, 3, 10), "day"),
        "May 2024": (datetime(2024, 5, 1), "month"),
        "2024-02": (datetime(2024, 2, 1), "month"),
        "2024": (datetime(2024, 1, 1), "year"),
        "1732492800": (datetime(2024, 11, 25), "time"),
        "1732492800500": (datetime(2024, 11, 25, 0, 0, 0, 500000), "time"),
        "Yesterday 9:15 PM": (datetime(2025, 3, 9, 21, 15), "time"),
    }
    assert read(spark, expected) == expected


def test_subtracts_all_components_of_relative_duration(spark):
    durations = {
        "3 weeks ago": timedelta(weeks=3),
        "about an hour ago": timedelta(hours=1),
        "1.5 hours ago": timedelta(minutes=90),
        "1 day 3 hours ago": timedelta(hours=27),
        "1,200 days ago": timedelta(days=1200),
        "2000 days ago": timedelta(days=2000),
        "two days, 1 hr and 5 mins ago": timedelta(days=2, minutes=65),
        "3d 2m ago": timedelta(days=3, minutes=2),
        "10 days and 1 yr 1 mo ago": SEEN_AT - datetime(2024, 1, 31, 12),
        "last week": timedelta(weeks=1),
        "just now": timedelta(),
    }
    assert read(spark, durations) == {
        text: (SEEN_AT - duration, "span") for text, duration in durations.items()
    }


def test_unparseable_text_returns_null(spark):
    texts = [
        None,
        "",
        "unknown",
        "30 February 2024",
        "13/13/2024",
        "10:30",
        "maybe 7",
        "9" * 30,
    ]
    texts += [
        "2023-02-25T25:61:00Z",
        "5 Jan 2024 13 pm",
        "1/5-2024",
        "March 2024 9:30",
        "0000",
    ]
    texts += [
        "lot 2017",
        "PSA 10",
        "$3.15",
        "Jan 5 or Jan 6",
        "Jan 5, 2024, 12 bids",
        "days ago",
    ]
    texts += [
        "1.5 months ago",
        "3000 years ago",
        "9" * 400 + " days ago",
        "1 day " * 5000,
    ]
    assert read(spark, texts) == dict.fromkeys(texts, (None, None))


def test_free_form_parsing_is_fallback_for_listed_formats(spark, folder):
    listed_format_dates = dict(
        hit_dates(spark, folder).select("hit_id", "sold_at").collect()
    )
    rows = free_form_sale_dates(spark, folder).collect()
    assert sorted(row.hit_id for row in rows) == sorted(listed_format_dates)
    for row in rows:
        assert listed_format_dates[row.hit_id] == (
            row.sold_at if row.method == "listed_format" else None
        )
        assert (row.sold_at is None) == (row.precision is None)
    assert {row.method for row in rows} == {
        "listed_format",
        "free_form",
        "unreadable",
        "missing",
    }
