"""DuckDB SQL stating what the cleaning queries return; tests compare the Spark plans with it.

Tables are views under their own names (`txn_log`, `txn_resend`, `store_ref`).
"""

_WS = r"[\s\v\x{85}\p{Z}]"


def utrim(x: str) -> str:
    """SQL: trim Unicode white space."""
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def squish(x: str) -> str:
    return f"regexp_replace({utrim(x)}, '{_WS}+', ' ', 'g')"


def number(x: str) -> str:
    """SQL: NUMBER(x), a plain decimal number after trimming, else null."""
    t = utrim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST({t} AS DOUBLE) END)"


LAYOUTS = [
    ("mdy_hms", "%m/%d/%Y %H:%M:%S"),
    ("mdy_hm", "%m/%d/%Y %H:%M"),
    ("mdy", "%m/%d/%Y"),
    ("ymd_hms", "%Y-%m-%d %H:%M:%S"),
    ("ymd_hm", "%Y-%m-%d %H:%M"),
    ("ymd", "%Y-%m-%d"),
]


def purchase_time(x: str) -> str:
    return "coalesce(" + ", ".join(f"try_strptime({x}, '{f}')" for _, f in LAYOUTS) + ")"


def layout(x: str) -> str:
    return "(CASE " + " ".join(f"WHEN try_strptime({x}, '{f}') IS NOT NULL THEN '{n}'" for n, f in LAYOUTS) + " END)"


def gender(x: str) -> str:
    return (
        f"(CASE WHEN lower({x}) IN ('m', 'male') THEN 'Male' "
        f"WHEN lower({x}) IN ('f', 'female') THEN 'Female' ELSE 'Other/Unknown' END)"
    )


def promotion(x: str) -> str:
    t = utrim(x)
    return (
        f"(CASE WHEN {x} IS NULL OR {t} = '' OR lower({t}) = 'none' THEN 'None' "
        f"WHEN lower({t}) IN ('bogo', 'buy one get one') THEN 'BOGO' "
        f"WHEN lower({t}) IN ('percentage discount', 'percent discount', '% discount') THEN 'Percentage Discount' "
        f"ELSE {t} END)"
    )


def store(x: str) -> str:
    return f"nullif({squish(x)}, '')"


def cleaned_select(src: str, extra: bool = False) -> str:
    """The cleaned columns; with `extra`, also product category and loyalty level."""
    more = f",\n  {store('category')} AS category, {store('customer_loyalty_level')} AS loyalty_level" if extra else ""
    return f"""SELECT transaction_id, customer_id,
  {purchase_time('transaction_date')} AS transaction_ts,
  {number('quantity_sold')} AS quantity,
  {number('unit_price')} AS unit_price,
  {number('quantity_sold')} * {number('unit_price')} AS revenue,
  {store('store_location')} AS store_location,
  {number('customer_age')} AS customer_age,
  {number('customer_income')} AS customer_income,
  {gender('customer_gender')} AS gender,
  {promotion('promotion_type')} AS promotion_type,
  loaded_at{more}
FROM {src}"""


# CTE: the cleaned purchase table, one row per transaction_id.
PURCHASES_CTE = f"purchases AS ({cleaned_select('(SELECT DISTINCT * FROM txn_log)')})"

# CTE: the same table with the category and loyalty level columns.
PURCHASES_EXTRA_CTE = f"purchases AS ({cleaned_select('(SELECT DISTINCT * FROM txn_log)', extra=True)})"

CLEAN_PURCHASES_SQL = f"WITH {PURCHASES_CTE} SELECT * FROM purchases"

NORMALISE_GENDER_SQL = f"""SELECT transaction_id, customer_gender AS raw, {gender('customer_gender')} AS gender
FROM (SELECT DISTINCT transaction_id, customer_gender FROM txn_log)"""

NORMALISE_PROMOTION_TYPE_SQL = f"""SELECT transaction_id, promotion_type AS raw, {promotion('promotion_type')} AS promotion_type
FROM (SELECT DISTINCT transaction_id, promotion_type FROM txn_log)"""

NORMALISE_STORE_LOCATION_SQL = f"""SELECT transaction_id, store_location AS raw, {store('store_location')} AS store_location
FROM (SELECT DISTINCT transaction_id, store_location FROM txn_log)"""

PARSE_PURCHASE_TIME_SQL = f"""SELECT transaction_id, transaction_date AS raw,
  {purchase_time('transaction_date')} AS transaction_ts, {layout('transaction_date')} AS layout
FROM (SELECT DISTINCT transaction_id, transaction_date FROM txn_log)"""

PURCHASE_AMOUNTS_SQL = f"""SELECT transaction_id, {number('quantity_sold')} AS quantity, {number('unit_price')} AS unit_price,
  {number('quantity_sold')} * {number('unit_price')} AS revenue
FROM (SELECT DISTINCT transaction_id, quantity_sold, unit_price FROM txn_log)"""

QUARANTINED_PURCHASES_SQL = f"""SELECT transaction_id,
  CASE WHEN customer_id IS NULL THEN 'no_customer' ELSE 'bad_date' END AS reason,
  transaction_date AS raw_date
FROM (SELECT DISTINCT transaction_id, customer_id, transaction_date FROM txn_log)
WHERE customer_id IS NULL OR {purchase_time('transaction_date')} IS NULL"""


def _validation_branch(col: str, reader) -> str:
    missing = f"({col} IS NULL OR {utrim(col)} = '')"
    return (
        f"SELECT '{col}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {missing}) AS missing, "
        f"count(*) FILTER (WHERE NOT {missing} AND {reader(col)} IS NULL) AS unreadable FROM d"
    )


LOAD_VALIDATION_REPORT_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM txn_log) "
    + " UNION ALL ".join(
        [
            _validation_branch("transaction_date", purchase_time),
            _validation_branch("quantity_sold", number),
            _validation_branch("unit_price", number),
            _validation_branch("customer_age", number),
            _validation_branch("customer_income", number),
        ]
        + [
            "SELECT 'customer_id', count(*), count(*) FILTER (WHERE customer_id IS NULL), 0::BIGINT FROM d"
        ]
    )
)

LOAD_AUDIT_BY_FILE_SQL = f"""SELECT source_file, count(*) AS rows, count(DISTINCT transaction_id) AS distinct_transactions,
  count(*) - count(DISTINCT transaction_id) AS repeated_rows,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
  count(*) FILTER (WHERE {purchase_time('transaction_date')} < loaded_at - INTERVAL 48 HOUR) AS late_rows
FROM txn_log GROUP BY source_file"""
