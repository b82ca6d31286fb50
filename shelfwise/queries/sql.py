"""DuckDB SQL fragments shared across the query modules."""

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

PRICE_SEGMENT = """CASE
    WHEN price < 10 THEN '<$10'
    WHEN price < 25 THEN '$10-25'
    WHEN price < 50 THEN '$25-50'
    WHEN price < 100 THEN '$50-100'
    WHEN price < 250 THEN '$100-250'
    WHEN price < 500 THEN '$250-500'
    ELSE '$500+' END"""

# The five model features, and a subquery returning each product's features and label.
FEATURES = """
    stars, reviews::DOUBLE AS reviews, price, bought_in_last_month::DOUBLE AS bought_in_last_month,
    if(list_price > 0, (list_price - price) / list_price * 100, 0) AS discount_percent"""
LABELLED_EXAMPLES = f"""(
    SELECT asin, is_best_seller, list_price, {FEATURES}, is_best_seller::DOUBLE AS label
    FROM products)"""

# The latest update for each product.
LATEST_UPDATES = """(
    SELECT * FROM product_updates WHERE asin IS NOT NULL AND scraped_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY scraped_at DESC, update_id DESC) = 1)"""


def with_null_row_if_empty(relation: str) -> str:
    """Add an all-null row if the relation is empty, so unpivoting still lists every column."""
    return f"(SELECT found.* FROM (SELECT 1) LEFT JOIN {relation} found ON true)"


def strip(expr: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def normalise_whitespace(expr: str) -> str:
    """Trim a string and collapse internal whitespace to single spaces."""
    return f"regexp_replace({strip(expr)}, '[{_WHITESPACE_CHARS}]+', ' ', 'g')"


def is_blank(expr: str) -> str:
    """Check whether a string is null, empty or whitespace-only."""
    return f"(coalesce({strip(expr)}, '') = '')"


def split_words(expr: str) -> str:
    """Split a string on whitespace into a list of lowercase words."""
    return f"regexp_extract_all(lower({expr}), '[^{_WHITESPACE_CHARS}]+')"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(isfinite({expr}), {expr}, NULL)"


def number(expr: str) -> str:
    """Parse a decimal string as a double; invalid or non-finite values become null."""
    parsed = f"TRY_CAST({strip(expr)} AS DOUBLE)"
    is_decimal = f"regexp_full_match({strip(expr)}, '{_DECIMAL_PATTERN}')"
    return f"if({is_decimal} AND isfinite({parsed}), {parsed}, NULL)"


def parse_truncated_number(expr: str) -> str:
    """Parse a numeric string as a bigint, truncating toward zero."""
    return f"TRY_CAST(trunc({number(expr)}) AS BIGINT)"


def parse_integer(expr: str, data_type: str) -> str:
    """Parse an optionally signed integer string as ``data_type``; invalid values become null."""
    return f"TRY_CAST(regexp_extract({strip(expr)}, '^[+-]?[0-9]+$') AS {data_type})"


def parse_flag(expr: str) -> str:
    """Parse a boolean string as 1 or 0; invalid values become null."""
    return f"""CASE lower({strip(expr)})
        WHEN 'true' THEN 1 WHEN '1' THEN 1 WHEN 'false' THEN 0 WHEN '0' THEN 0 END"""


def round_to_cents(amount: str) -> str:
    """Round an amount to the nearest cent based on its exact floating-point value."""
    return f"(printf('%.2f', {amount})::DOUBLE + 0)"


def split_csv_fields(record: str, trim: bool = False) -> str:
    """Split a CSV record into a list of fields; empty fields become null."""
    unquoted_field = "trim(f, ' ' || chr(9))" if trim else "f"
    quoted_field = (
        r"""replace(regexp_replace(f[2:], '^((?:[^"]|"")*)"$', '\1'), '""', '"')"""
    )
    return f"""list_transform(
        regexp_extract_all(',' || {record}, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1),
        lambda f: nullif(if(starts_with(f, '"'), {quoted_field}, {unquoted_field}), ''))"""


def clean_products(relation: str, order_by: str) -> str:
    """Build a query that cleans and deduplicates a relation of scraped string columns."""
    return f"""
    WITH typed AS (
        SELECT {order_by} AS position, asin, {strip("title")} AS title, {number("stars")} AS stars,
               {parse_truncated_number("reviews")} AS reviews, {number("price")} AS price,
               {number("list_price")} AS list_price, {normalise_whitespace("category_name")} AS category_name,
               {parse_flag("is_best_seller")} AS is_best_seller,
               {parse_truncated_number("bought_in_last_month")} AS bought_in_last_month
        FROM {relation}),
    filled AS (
        SELECT * EXCLUDE (position) REPLACE (
                   coalesce(stars, avg(stars) OVER ()) AS stars, coalesce(reviews, 0) AS reviews,
                   coalesce(nullif(list_price, 0), price) AS list_price)
        FROM typed QUALIFY row_number() OVER (PARTITION BY asin ORDER BY position) = 1)
    SELECT *, (list_price - price) / nullif(list_price, 0) * 100 AS discount_percent,
           reviews * stars AS popularity_score, list_price - price AS price_diff
    FROM filled"""


def selection_counts(relation: str) -> str:
    """Build a query that counts the products in each named selection of ``relation``."""
    return f"""
    SELECT count(*) AS product_count, count(*) FILTER (price > 100) AS premium_count,
           count(*) FILTER (stars >= 4.5 AND reviews >= 100) AS top_rated_count,
           count(*) FILTER (is_best_seller::BOOLEAN) AS bestseller_count,
           coalesce(sum(len({split_words("title")})), 0)::BIGINT AS word_count,
           count(DISTINCT [category_name]) AS category_count,
           count(*) FILTER (price < 20) AS budget_count,
           count(*) FILTER (price > 200) AS luxury_count, budget_count + luxury_count AS tier_count,
           count(*) FILTER (stars >= 4 AND price < 50) AS well_rated_under_50_count
    FROM {relation}"""
