"""Generate a small edge-case dataset with many malformed values and key collisions.

All data, including the deliberately corrupted JSON, is synthetic. Values are kept as JSON text
so that literals such as 12.50 or 1e3 reach the parser unchanged.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from slabledger import schemas

SCHEMAS = {
    "search_list": schemas.SEARCH_LIST,
    "query_sheets": schemas.QUERY_SHEETS,
    "search_pages": schemas.SEARCH_PAGES,
    "daily_pages": schemas.DAILY_PAGES,
    "fetched_hits": schemas.FETCHED_HITS,
    "written_dates": schemas.WRITTEN_DATES,
    "population_responses": schemas.POPULATION_RESPONSES,
    "stored_sales": schemas.SALE,
    "sale_documents": schemas.DOCUMENTS,
    "stored_population": schemas.POPULATION,
}


def to_json_strings(*texts: str | None) -> list[str]:
    return [json.dumps(text) for text in texts]


MIXED_TYPE_VALUES = [
    "null",
    '""',
    "0",
    "0.0",
    "true",
    "false",
    "[]",
    "{}",
    "[3]",
    '{"a":1}',
    "57",
    "40.0",
]
NUMBERS = [
    "12.345",
    "-0.005",
    "1e3",
    "12.50",
    "99999999.994",
    "99999999.995",
    "2147483647.9",
]
NUMBERS += ["2147483648", "-12.9"]
NUMBERS += to_json_strings(
    " 24.0 ", "+7", "-.5", "5.", "1E-2", "$12.5", "1,200", "8d", "NaN", "true"
)
NUMBERS += to_json_strings("١٢", "1_000", "12\n", "0012", "99999999999", "0x10", "1e")
DATES = to_json_strings(
    *[
        "2025-02-27T13:16:13.000Z",
        "2025-03-01T02:30",
        "2024-03-10T02:30:00-08:00",
        "2024-2-9",
    ],
    *[
        "2024-02-15T16:28:46.4534179+05:30",
        "2023-02-25T25:61:00Z",
        "2023-02-29",
        "2024",
        "2024-02",
    ],
    *[
        "2024-09-19 07:30:49",
        "2024-09-19 07:30",
        "2/30/2024",
        "02/16/2025",
        "Feb 2, 2025",
        "T",
    ],
    *[
        "Foo 2, 2025",
        "2024-1-5T10:00:00",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T24:00:00",
    ],
)
CONDITIONS = to_json_strings(
    *[
        "g8_5",
        "g8_05",
        "g8_00",
        "G10",
        " g7 ",
        "\xa0g9\t",
        "g8.25",
        "g.5",
        "g9.",
        "g100",
        "g99_96",
    ],
    *[
        "8_05",
        "_5",
        "8_",
        "_",
        ".",
        "g",
        "gA",
        "g10b",
        "g8_5_1",
        "1.2.3",
        "8._5",
        "gg8",
        "g٨",
    ],
)
TEXTS = to_json_strings(
    "plain", " padded ", "null", "Ünï 🔥", 'a "quote", a comma', "line\r\nbreak", " "
)
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    '{"itemId":"cut',
    '{"itemId":"x"} tail',
]
INVALID_JSON_OBJECTS += [
    '{"itemId":"x"}]',
    '{"itemId":"x"},{}',
    '[{"itemId":"x"}]',
    "<html>",
    "{'a':1}",
]

SEARCH_TEXTS = ["a b", " a\tb", "a_b", "A b", "a\xa0b", "50% + é/~*&#", None, "", "  "]
SEARCH_TEXTS += [f"search {number}" for number in range(17)]
SEARCH_KEYS = ["a_b", "A_b", "search_0", "search_1", "search_2", "", None]
TIERS = ["1", "watch ", "", None]
CARDS = [f"card{number}" for number in range(24)] + ["NULL", "null", ""]
GRADERS = ["psa", "PSA", "psa ", "Beckett", "bgs", "sgc", "", None]
GRADE_KEYS = "g10 g10b g10p perfect auth gA ga G10 g9 g09 g9_0 g9_5 g8_05 g8_1 g100 g8.5 g".split()
URLS = [
    "https://search.example/?query=a+b%2520c&query=z",
    "https://search.example/?query=&query=a%20b#query=x",
    "https://search.example/?subquery=a&limit=50",
    "https://search.example/#?query=a",
    "https://search.example/?query=%zz%252B%E2%82",
    "https://search.example/?page=1&query=search+3",
    "",
    None,
]
START = datetime(2025, 3, 9, 1, 30)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Return the generated rows, keyed by table name."""
    generator = _TableGenerator(seed)
    run_dates = [date(2025, 3, day) for day in (4, 5, 9)]
    return {
        "search_list": generator.search_list(),
        "query_sheets": generator.query_sheets(),
        "search_pages": generator.pages([None]),
        "daily_pages": generator.pages(run_dates),
        "fetched_hits": generator.fetched_hits(),
        "population_responses": generator.population_responses(),
        "stored_sales": generator.stored_sales(),
        "sale_documents": generator.sale_documents(),
        "stored_population": generator.stored_population(),
    }


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as Parquet; tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


class _TableGenerator(random.Random):
    def search_list(self) -> list[dict]:
        return [
            {"query_seq": 5 * index, "query_text": text, "tier": self.choice(TIERS)}
            for index, text in enumerate(SEARCH_TEXTS)
        ]

    def query_sheets(self) -> list[dict]:
        headers = ["Queries", "Tier"] * 3 + ["tier", " Queries", "", None]
        return [
            {
                "sheet_id": sheet_id,
                "row_no": row_no,
                "cells": self.maybe(
                    self.sample(
                        headers if row_no == 1 else SEARCH_TEXTS[:12], self.randrange(6)
                    )
                ),
            }
            for sheet_id in range(20)
            for row_no in self.sample(range(9), 7)
        ]

    def pages(self, run_dates: list[date | None]) -> list[dict]:
        rows = [
            {
                "run_date": run_date,
                "query_seq": query_seq,
                "page_no": page_no,
                "url": f"u{attempt}",
            }
            | self.response(self.page_body())
            for run_date in run_dates
            for query_seq in range(0, 5 * len(SEARCH_TEXTS) + 10, 5)
            for page_no in range(self.choice([-1, 0, 0, 0]), self.randrange(5))
            for attempt in range(self.choice([0, 1, 1, 1, 2, 2, 3]))
        ]
        return self.landed(rows, "fetch_id")

    def page_body(self) -> str:
        size = self.choice([0, 3, 49, 50, 50, 50, 50, 50, 50, 52])
        hits = [
            self.choice(MIXED_TYPE_VALUES) if self.random() < 0.03 else self.hit()
            for _ in range(size)
        ]
        totals = [
            "0",
            "-60",
            "3",
            "30",
            "50",
            "75",
            "100",
            "101",
            "150.7",
            '" 400 "',
            "400",
            "400",
        ]
        return self.json_object(0.04, hits=[f"[{','.join(hits)}]"], totalHits=totals)

    def fetched_hits(self) -> list[dict]:
        rows = [
            {
                "batch_id": self.randrange(6),
                "query_text": self.choice(SEARCH_TEXTS),
                "tier": self.choice(TIERS),
                "search_url": self.choice(URLS[:-1]),
                "fetched_at": self.time(),
                "hit": self.sometimes_broken(
                    self.hit(items=200, Tier=["2"] * (index % 9 == 0))
                ),
            }
            for index in range(600)
        ]
        return self.landed(rows, "hit_id")

    def sale_documents(self) -> list[dict]:
        metadata_fields = {
            "search_url": to_json_strings(*URLS),
            "search_query": to_json_strings(*SEARCH_TEXTS),
            "Tier": to_json_strings(*TIERS),
            "Verified": MIXED_TYPE_VALUES,
            "date_normal": DATES,
        }
        return [
            {
                "document_id": document_id,
                "stored_at": self.time(),
                "doc": self.sometimes_broken(self.hit(items=200, **metadata_fields))
                or "",
            }
            for document_id in self.sample(range(1000), 120)
        ]

    def hit(self, items: int = 1500, **extra_fields: list[str]) -> str:
        number = self.randrange(items)
        return self.json_object(
            0.12,
            itemId=to_json_strings(f"i{number}") * 9
            + to_json_strings(f"I{number} ", str(number))
            + [str(number)],
            title=TEXTS,
            Title=TEXTS,
            cardId=to_json_strings(*CARDS, " "),
            universalGemRateId=to_json_strings(*CARDS, "unsold"),
            condition=CONDITIONS,
            date=DATES,
            **dict.fromkeys(["price", "listPrice", "bids", "hitScore"], NUMBERS),
            **dict.fromkeys(
                ["isEbayListing", "scrapeSuccess"],
                MIXED_TYPE_VALUES + to_json_strings("false", "0"),
            ),
            **{name: values for name, values in extra_fields.items() if values},
        )

    def population_responses(self) -> list[dict]:
        rows = [
            {"requested_id": self.choice([*CARDS[3:], "unsold"])}
            | self.response(self.lookup_body())
            for _ in range(70)
        ]
        return self.landed(rows, "response_id")

    def lookup_body(self) -> str:
        entries = [
            self.choice(MIXED_TYPE_VALUES) if self.random() < 0.1 else self.entry()
            for _ in range(self.randrange(5))
        ]
        return self.json_object(
            0.08,
            gemrate_id=to_json_strings(*CARDS, "elsewhere"),
            description=TEXTS,
            population_data=[f"[{','.join(entries)}]"],
        )

    def entry(self) -> str:
        counts = ["1", "2", "14", '"14"', "2147483647", "-2", *NUMBERS[:12]]
        keys = self.sample(GRADE_KEYS, self.randrange(12))
        return self.json_object(
            0.1,
            grader=to_json_strings(*GRADERS),
            grades=[self.json_object(0.1, **dict.fromkeys(keys, counts))],
            last_population_change=DATES,
            **dict.fromkeys(
                ["name", "card_number", "year", "set_name", "category"], TEXTS
            ),
            **dict.fromkeys(
                ["card_gem_rate", "card_gems", "card_total_grades"], NUMBERS
            ),
        )

    def stored_sales(self) -> list[dict]:
        ids = [f"i{number}" for number in range(0, 1500, 12)] + [
            f"é{n}" for n in range(250)
        ]
        return [self.sale(item_id) for item_id in [*ids, "7", "I12 ", "i12 "]]

    def sale(self, item_id: str) -> dict:
        sold_at = datetime(2024, 9, 25, 2, 30, 0, 1) + timedelta(
            days=self.randrange(0, 80, 2)
        )
        price = self.choice(
            ["0", "-5", "2", "10", "10", "10.01", "50", "999.99", "1000", "3e6"]
        )
        return {
            "item_id": item_id,
            "search_query": self.choice(SEARCH_KEYS),
            "search_url": self.choice(URLS),
            "tier": self.choice(TIERS),
            "sold_at": self.maybe(sold_at),
            "date_normal": self.maybe(sold_at.date()),
            "price": self.maybe(Decimal(price)),
            "condition_numeric": self.choice(
                [Decimal(10), Decimal("9.5"), Decimal("0.5"), None]
            ),
            "verified": self.random() < 0.7,
            "is_ebay_listing": False,
            "scrape_success": True,
            "card_id": self.choice(["card0", "card0", "null", " ", "", None]),
            "gem_rate_id": self.choice([None, None, "null", f"g{self.randrange(200)}"]),
            "universal_gem_rate_id": self.maybe(self.choice(CARDS)),
            "grading_company": self.choice(GRADERS),
            "slab_serial": self.choice(["1", "2", "2 ", "", None]),
            "title": self.choice(["Ünï 🔥 #7", " padded ", "!!", "", None]),
            "platform": self.choice(["Bay", "BAY", "Écho", "", None]),
            "seller": self.choice(["Ann", "ANN", "ann ", "", None, item_id]),
            "notes": self.choice(["long é " * 6000] + ["", None] * 20),
            "created_at": self.time(),
        }

    def stored_population(self) -> list[dict]:
        grades = [
            ("gem_mint", Decimal(10)),
            ("gem_mint", Decimal("9.5")),
            ("auth", None),
        ]
        grades += [
            ("numeric", Decimal("9.5")),
            ("numeric", Decimal(9)),
            ("unknown", None),
        ]
        return [
            {
                "gemrate_id": self.choice(CARDS[14:]),
                "grading_company": self.choice(["PSA", "BGS", "psa", ""]),
                "grade_count": self.choice([0, 1, 14, 2**31 - 1]),
                "category": self.choice(["hockey", "", None]),
                "card_year": self.choice(["1999", None]),
                "set_name": self.choice(["Set", "set", None]),
                "date_fetched": START.date(),
                "created_at": self.time(),
            }
            | dict(zip(["grade_type", "grade_value"], self.choice(grades), strict=True))
            for _ in range(150)
        ]

    def json_object(self, error_rate: float, **choices: list[str]) -> str:
        """Build a JSON object, omitting fields and randomizing their types, each at `error_rate`."""
        members = [
            f'"{name}": {self.choice(MIXED_TYPE_VALUES if self.random() < error_rate else values)}'
            for name, values in choices.items()
            if self.random() >= error_rate
        ]
        return "{" + ", ".join(members) + "}"

    def response(self, body: str) -> dict:
        return {
            "http_status": self.choice([200] * 17 + [429, 500, None]),
            "fetched_at": self.time(),
            "body": self.sometimes_broken(body),
        }

    def landed(self, rows: list[dict], id_column: str) -> list[dict]:
        """Assign IDs in random order and add duplicates to simulate at-least-once delivery."""
        self.shuffle(rows)
        rows = [row | {id_column: index} for index, row in enumerate(rows)]
        rows += self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def sometimes_broken(self, text: str) -> str | None:
        if self.random() < 0.08:
            return self.choice([*INVALID_JSON_OBJECTS, "{}", " { } "])
        return self.choice([text, text, f" {text}\n"])

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def time(self) -> datetime:
        return START + timedelta(
            minutes=5 * self.randrange(30), microseconds=-self.randrange(2)
        )
