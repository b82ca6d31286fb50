"""Small versions of the five tables in which nearly every value is an edge case.

All content, including the deliberately corrupted CSV text, is synthetic test data.
"""

import csv
import io
import random
from datetime import datetime, timedelta

TITLES = (
    None,
    "",
    " \t\u3000",
    "asin",
    "Plain mug",
    "mug MUG Mug - mug",
    '3" bolt, 0.5" nut',
    '"Quoted" from the start',
    "  padded\u00a0title\u2003",
    "two\nlines",
    "carriage\r\nreturn\r",
    "ends with a backslash, like this\\",
    "zero\u200bwidth\x1fjoined",
    "Café Cafe\u0301 ДОМ 收纳 Ｄ \U0001f381",
    "\U0001f381" * 70,
    " ".join(f"word{number}" for number in range(1200)),
)
CATEGORIES = (
    *["Kitchen"] * 6,
    None,
    "",
    " ",
    "kitchen",
    " Kitchen\u00a0",
    "Toys  &\u2003Games",
    "Toys & Games",
    "Shoes, Bags",
    "Tab\tbed",
    "Ｄecor",
    "\U0001f381 Gifts",
)
STARS = (None, -0.0, 0.0, 1.0, 3.9, 4.0, 4.4, 4.5, 5.0)
COUNTS = (None, -50, 0, 0, 1, 50, 50, 99, 100, 3_000_000_000)
PRICES = (
    *(
        None,
        -1.0,
        -0.004,
        -0.0,
        0.0,
        0.005,
        0.125,
        2.675,
        9.99,
        9.99,
        9.99,
        10.0,
        19.999,
        20.0,
    ),
    *(
        24.99,
        25.0,
        49.99,
        50.0,
        100.0,
        100.01,
        200.0,
        200.01,
        250.0,
        499.99,
        500.0,
        18999.0,
    ),
)
NUMBER_TEXTS = (
    *(
        None,
        "",
        "  ",
        "0",
        "0.0",
        "-0",
        "4.5",
        "4.5",
        "12",
        "+3",
        "20.",
        ".5",
        "1e3",
        "-1.9",
    ),
    *(
        " 150 ",
        "\u00a099.99\t",
        "1e19",
        "1e400",
        "inf",
        "+INF",
        " -Infinity ",
        "nan",
        "None",
    ),
    *("null", "N/A", "1.5d", "0x10", "1,299.00", "$5", ".", "-", "1e", "١٢", "true"),
)
FLAG_TEXTS = (
    None,
    "",
    "0",
    "0",
    "1",
    "1",
    " 1 ",
    "True",
    "FALSE",
    "yes",
    "1.0",
    "2",
    "3000000000",
)

_FIRST_SCRAPED_AT = datetime(2024, 2, 25, 23, 59, 59)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return rows by table name, skewed so one category or product has about a third of each table."""
    choice = random.Random(seed).choice
    scraped_asins = [
        *["HOT"] * 20,
        None,
        None,
        "",
        " P1",
        "p1",
        *[f"P{n}" for n in range(35)],
    ]

    def make_product(asin):
        return {
            "asin": asin,
            "title": choice(TITLES),
            "stars": choice(STARS),
            "reviews": choice(COUNTS),
            "price": choice(PRICES),
            "list_price": choice(PRICES),
            "category_name": choice(CATEGORIES),
            "is_best_seller": choice((None, 0, 0, 1)),
            "bought_in_last_month": choice(COUNTS),
        }

    def make_raw_product():
        return {
            "asin": choice(scraped_asins),
            "title": choice(TITLES),
            "img_url": choice((None, "https://img.example/a.jpg")),
            "product_url": choice(("", "https://shop.example/p?a=1,2")),
            **{
                name: choice(NUMBER_TEXTS)
                for name in ("stars", "reviews", "price", "list_price")
            },
            "category_name": choice(CATEGORIES),
            "is_best_seller": choice(FLAG_TEXTS),
            "bought_in_last_month": choice(NUMBER_TEXTS),
        }

    def make_update(update_id):
        scraped_at = _FIRST_SCRAPED_AT + timedelta(
            days=choice((0, 1, 7, 21)), seconds=choice((0, 1))
        )
        return {
            "update_id": update_id,
            "scraped_at": choice((None, *[scraped_at] * 9)),
            "received_at": scraped_at + timedelta(days=choice((0, 0, 12))),
            **make_product(choice(scraped_asins)),
        }

    products = [make_product(f"P{number}") for number in range(20, 260)]
    products += [{"asin": ""}, {"asin": "P0", "category_name": "Nothing known"}]

    raw_products = [make_raw_product() for _ in range(200)]
    raw_products += raw_products[:20]

    records = [as_csv(make_raw_product().values()) for _ in range(200)]
    records += [
        None,
        "",
        " \u00a0",
        "asin,title",
        "Error 503",
        "P1,short",
        "P2" + "," * 11,
    ]
    records += ['P3,"never closed,1,2', 'P4,5" nail,,,4,1,2,3,"",1,4', "," * 10]

    export_rows = [
        make_raw_product() | dict.fromkeys("abc", choice(NUMBER_TEXTS))
        for _ in range(200)
    ]
    texts = [
        as_csv(row[name] for name in row if not name.endswith("_url"))
        for row in export_rows
    ]
    lines = [line for text in texts for line in text.split("\n")]
    lines += [
        None,
        "",
        "\t",
        "asin,title",
        " asin ,x",
        "asinine,t,1,1,1,1,Kitchen,1,5,0,0,0",
    ]
    lines += [
        "P1,nine,1,1,1,1,Cut,1,7.9",
        "P2,long,1,1,1,1,Long,1,8,0,0,0,0",
        *lines[:10],
    ]

    updates = [make_update(update_id) for update_id in range(300, 0, -1)]
    return {
        "products": products,
        "raw_products": [
            {"row_id": -3 * n, **row} for n, row in enumerate(raw_products)
        ],
        "scrape_records": _assign_descending_ids(records, "record_id", "record_text"),
        "export_lines": _assign_descending_ids(lines, "line_id", "line_text"),
        "product_updates": updates + updates[:30] + [updates[40]] * 100,
    }


def as_csv(fields) -> str:
    """Serialize fields as a standard CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _assign_descending_ids(texts, id_column, text_column):
    """Build rows with descending IDs to catch queries that rely on physical row order."""
    return [
        {
            id_column: len(texts) - n,
            "file_name": f"part-{n // 90}.csv",
            text_column: text,
        }
        for n, text in enumerate(texts)
    ]
