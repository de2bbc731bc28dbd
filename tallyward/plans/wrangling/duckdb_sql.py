"""Independent DuckDB reference queries used to test the wrangling jobs at their default settings.

DuckDB converts case one code point at a time, so Unicode special casing is tested against Python instead.
"""

from tallyward.plans.loading.duckdb_sql import money, parse_timestamp_sql
from tallyward.plans.wrangling.profiling import DESCRIBED_COLUMNS, PROFILED_TABLES
from tallyward.schemas import SCHEMAS

_ASCII_SPACE = r"[\t-\r ]"
_SPACE = r"[\t-\r\x{85}\p{Z}]"


def _strip_sql(expr: str, whitespace: str = _SPACE) -> str:
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def _title_case_sql(expr: str) -> str:
    tokens = rf"regexp_extract_all({expr}, '\pL+|\PL+')"
    return rf"array_to_string([if(regexp_matches(r, '\pL'), upper(r[1]) || lower(r[2:]), r) FOR r IN {tokens}], '')"


def _extract_field_sql(key: str) -> str:
    remainder = f"regexp_extract(log_line, '(?s)(?:^|{_ASCII_SPACE}){key}=(.*)', 1)"
    value = rf"regexp_replace({remainder}, '(?s){_ASCII_SPACE}\w+=.*', '')"
    return f"nullif({_strip_sql(value, _ASCII_SPACE)}, '')"


PARSED_LOGS = f"""
SELECT log_id, user_name, action, {parse_timestamp_sql("full_time")} AS event_time, ip, {money("amount_text")} AS amount, item,
       action IS NOT DISTINCT FROM 'purchase' AS is_purchase,
       (time_text IS NOT NULL AND event_time IS NULL) OR (amount_text IS NOT NULL AND amount IS NULL) AS has_error
FROM (
    SELECT log_id, {_extract_field_sql("user")} AS user_name, {_extract_field_sql("action")} AS action, {_extract_field_sql("ip")} AS ip,
           {_extract_field_sql("item")} AS item, {_extract_field_sql("amount")} AS amount_text, {_extract_field_sql("timestamp")} AS time_text,
           if(length(time_text) = 10, time_text || ' 00:00:00', time_text) AS full_time
    FROM shop_logs
)
"""

LOG_SUMMARY = f"""WITH parsed AS ({PARSED_LOGS})
SELECT count(DISTINCT user_name) AS unique_users,
       coalesce(sum(amount) FILTER (is_purchase), 0)::DECIMAL(22, 2) AS total_revenue,
       (SELECT user_name FROM parsed WHERE is_purchase AND amount IS NOT NULL AND user_name IS NOT NULL
        GROUP BY user_name ORDER BY sum(amount) DESC, user_name LIMIT 1) AS top_user,
       (SELECT action FROM parsed WHERE action IS NOT NULL GROUP BY action ORDER BY count(*) DESC, action LIMIT 1)
           AS most_common_action,
       count(*) FILTER (has_error) AS error_count
FROM parsed
"""

LINKED_USERS = f"""WITH RECURSIVE seen AS (
    SELECT DISTINCT 'user ' || user_name AS person, 'ip ' || ip AS address
    FROM ({PARSED_LOGS}) WHERE user_name IS NOT NULL
), links AS (
    SELECT person AS source, address AS destination FROM seen WHERE address IS NOT NULL
    UNION ALL SELECT address, person FROM seen WHERE address IS NOT NULL
), lowest(vertex, label) USING KEY (vertex) AS (
    SELECT DISTINCT person, person FROM seen
    UNION ALL
    SELECT destination, min(news.label)
    FROM lowest AS news JOIN links ON source = news.vertex
    LEFT JOIN recurring.lowest AS known ON known.vertex = destination
    WHERE known.label IS NULL OR news.label < known.label
    GROUP BY destination
)
SELECT vertex[6:] AS user_name, label[6:] AS group_id, count(*) OVER (PARTITION BY label) AS group_size
FROM lowest
WHERE vertex LIKE 'user %'
"""

REVERSED_WORDS = f"""WITH split AS (
    SELECT doc_id, translate(lower(coalesce(text, '')), '!.', '') AS cleaned,
           [w FOR w IN regexp_split_to_array(cleaned, '{_SPACE}') IF w <> ''] AS words
    FROM documents
), reversed AS (
    SELECT doc_id, words,
           [array_to_string(list_reverse(regexp_extract_all(w, '(?s).')), '') FOR w IN words IF length(w) >= 4] AS long
    FROM split
)
SELECT doc_id, len(words) AS word_count, len(long) AS long_word_count, len(list_distinct(long)) AS unique_count,
       coalesce(array_to_string(list_sort(list_distinct(long)), ' '), '') AS reversed_words
FROM reversed
"""

CLEAN_PEOPLE = f"""WITH stripped AS (
    SELECT row_id, {_strip_sql("full_name")} AS name, {_strip_sql("age")} AS years, city AS place FROM shop_customers
)
SELECT row_id, if(name = '', '', {_title_case_sql("name")}) AS full_name,
       CASE WHEN regexp_full_match(years, '[+-]?[0-9]+([.][0-9]+)?') THEN years::DOUBLE END AS age,
       CASE WHEN place IS NULL THEN 'Unknown' WHEN place = '' THEN '' ELSE {_title_case_sql("place")} END AS city
FROM stripped
QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY row_id) = 1
"""

ITEM_TOTALS = f"""WITH notes AS (
    SELECT string_split(note, ':') AS sides FROM (SELECT unnest(basket) AS note FROM shop_orders)
), pairs AS (
    SELECT lower({_strip_sql("sides[1]")}) AS item_name, {_strip_sql("sides[2]")} AS amount FROM notes WHERE len(sides) = 2
)
SELECT item_name, sum(amount::BIGINT)::BIGINT AS total_count, count(*) AS occurrences
FROM pairs
WHERE item_name <> '' AND regexp_full_match(amount, '[+-]?[0-9]{{1,9}}')
GROUP BY item_name
"""

SALES_SUMMARY = """
SELECT sales_region, category, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_sales, avg(quantity) AS avg_quantity,
       count(*) AS transaction_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       total_sales::DOUBLE / nullif(total_quantity, 0) AS sales_per_unit
FROM shop_orders
GROUP BY sales_region, category
"""

CUSTOMERS_WITH_ORDERS = """
SELECT c.row_id AS customer_row_id, o.row_id AS order_row_id, customer_id, full_name, city, amount, order_month,
       coalesce(amount > 200, false) AS high_value
FROM shop_customers AS c LEFT JOIN shop_orders AS o USING (customer_id)
"""

CITY_ORDER_SUMMARY = f"""
SELECT city, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount, count(*) FILTER (high_value) AS high_value_count
FROM ({CUSTOMERS_WITH_ORDERS})
GROUP BY city
"""

CLERK_AVERAGES = """
SELECT clerk, count(*) AS score_count,
       (round_even(10 * sum(score) / count(*), 0)::BIGINT * 0.1)::DECIMAL(11, 1) AS avg_score,
       row_number() OVER (ORDER BY avg_score DESC, clerk) = 1 AS is_top
FROM shop_orders
WHERE clerk IS NOT NULL AND score IS NOT NULL
GROUP BY clerk
"""

CLERKS_BY_AVERAGE = f"""
SELECT avg_score, count(*) AS clerk_count, string_agg(clerk, '|' ORDER BY clerk) AS clerks
FROM ({CLERK_AVERAGES})
GROUP BY avg_score
"""

INVENTORY_VALUE = """
SELECT row_number() OVER (ORDER BY price * stock DESC NULLS LAST, p_partkey) AS row_no, *, price * stock AS total_value
FROM (SELECT p_partkey, p_name AS product, p_type AS category, if(isnan(p_retailprice), NULL, p_retailprice) AS price,
             p_size AS stock FROM part)
WHERE stock > 20
"""

COLUMN_PROFILES = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column.name}' AS column_name, {ordinal} AS column_no,"
    f" '{column.dataType.simpleString()}' AS data_type, count(*) AS row_count, count({column.name}) AS non_null_count"
    f" FROM {table}"
    for table in PROFILED_TABLES
    for ordinal, column in enumerate(SCHEMAS[table], start=1)
)


def _numeric_summary_sql(table: str, column: str) -> str:
    return f"""
SELECT '{column}' AS column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max_value
FROM (SELECT {column}::DOUBLE AS v FROM {table})
WHERE isfinite(v)
"""


NUMERIC_SUMMARIES = "UNION ALL".join(
    _numeric_summary_sql(*name.split(".")) for name in DESCRIBED_COLUMNS
)

INVENTORY_STATISTICS = "UNION ALL".join(
    _numeric_summary_sql(f"({INVENTORY_VALUE})", column)
    for column in ("price", "stock", "total_value")
)
