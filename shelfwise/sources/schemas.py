"""Schemas of the tables and CSV files, as ordered mappings from column name to Spark type."""

import re
from collections.abc import Mapping

# Header lines of the scraper's CSV files and of cleaned-catalogue exports.
SCRAPE_HEADER = (
    "asin,title,imgUrl,productURL,stars,reviews,price,listPrice,categoryName,"
    "isBestSeller,boughtInLastMonth"
)
EXPORT_HEADER = (
    "asin,title,stars,reviews,price,listPrice,categoryName,"
    "isBestSeller,boughtInLastMonth,discount_percent,popularity_score,price_diff"
)
# Every header starts with this field, which distinguishes it from a data row.
HEADER_PREFIX = "asin"

# Matches the word boundaries in a header field that become underscores in its column name.
WORD_BOUNDARY_PATTERN = r"(?<=[a-z0-9])(?=[A-Z])|[\x00-/:-@\[-^`{-\x7f]+"


def to_column_name(header_field: str) -> str:
    """Convert a CSV header field to snake_case: ``listPrice`` becomes ``list_price``."""
    return re.sub(WORD_BOUNDARY_PATTERN, "_", header_field.strip()).lower()


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


SCRAPE_COLUMNS = tuple(to_column_name(field) for field in SCRAPE_HEADER.split(","))
EXPORT_COLUMNS = tuple(to_column_name(field) for field in EXPORT_HEADER.split(","))

PRODUCTS_SCHEMA = {
    "asin": "string",
    "title": "string",
    "stars": "double",
    "reviews": "bigint",
    "price": "double",
    "list_price": "double",
    "category_name": "string",
    "is_best_seller": "int",
    "bought_in_last_month": "bigint",
}
CLEANED_PRODUCTS_SCHEMA = {
    **PRODUCTS_SCHEMA,
    "discount_percent": "double",
    "popularity_score": "double",
    "price_diff": "double",
}
TABLE_SCHEMAS = {
    "products": PRODUCTS_SCHEMA,
    "raw_products": {"row_id": "bigint", **dict.fromkeys(SCRAPE_COLUMNS, "string")},
    "scrape_records": {
        "record_id": "bigint",
        "file_name": "string",
        "record_text": "string",
    },
    "export_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "product_updates": {
        "update_id": "bigint",
        "scraped_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **PRODUCTS_SCHEMA,
    },
}
