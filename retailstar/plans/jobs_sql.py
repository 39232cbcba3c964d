"""Reference SQL (DuckDB dialect) for the jobs in `retailstar.plans.jobs`.

Each constant states, independently of the Spark code, what one job returns when
the folder's tables are registered as views `feed_lines` and `store_master`.
The tests run both and compare. Ratios are computed in integer cents with
explicit half-up rounding so the SQL is exact.
"""

from __future__ import annotations


def _num(c):
    """Text to double: a full-match number pattern, finite, else NULL."""
    pat = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    v = f"TRY_CAST(regexp_replace({c}, '\\s', '', 'g') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({c}, '{pat}') AND isfinite({v}) THEN {v} END"


def _int(c, t="INTEGER"):
    """Text to integer: optional white space and sign, digits only, in range."""
    return f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(regexp_replace({c}, '\\s', '', 'g') AS {t}) END"


def _date(c):
    """Seven layouts, first match that names a real day wins."""
    layouts = [
        ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%m-%d-%Y"),
        ("[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%m-%d-%Y"),
        ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
        ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
        ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
        ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
    ]
    parts = [f"CASE WHEN regexp_full_match({c}, '{r}') THEN try_strptime({c}, '{f}') END" for r, f in layouts]
    return "CAST(COALESCE(" + ", ".join(parts) + ") AS TIMESTAMP)"


def _dec(c, t):
    """Double to decimal, rounding half-up the shortest decimal form of the double."""
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL({t}))"


def rdiv(num, den, digits=2):
    """num / den rounded half away from zero to `digits`, exact for values with <= 2 decimals."""
    scale = 10 ** digits
    a = f"CAST(({num}) * 100 AS HUGEINT)"
    b = f"CAST(({den}) * 100 AS HUGEINT)"
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(sign({a}) * sign({b}) * ((2 * abs({a}) * {scale} + abs({b})) // (2 * abs({b}))) AS DOUBLE) / {scale}.0 END)"
    )


def rpct(num, den, digits=2):
    return rdiv(f"({num}) * 100", den, digits)


TYPED_SQL = f"""
typed AS (
  SELECT row_id, order_id, order_date AS order_date_text, ship_date AS ship_date_text, ship_mode,
         customer_id, customer_name, segment, country, city, state, region, product_id, category,
         sub_category, product_name,
         {_num('sales')} AS sales, {_num('quantity')} AS quantity, {_num('discount')} AS discount,
         {_num('profit')} AS profit, {_int('postal_code')} AS postal_code
  FROM feed_lines
)"""

CLEAN_CTE = TYPED_SQL + f""",
deduped AS (
  SELECT DISTINCT row_id, order_id, order_date_text, ship_date_text, ship_mode, customer_id, customer_name,
         segment, country, city, state, region, product_id, category, sub_category, product_name,
         sales, quantity, discount, profit, postal_code
  FROM typed
),
clean AS (
  SELECT row_id, order_id, {_date('order_date_text')} AS order_date, {_date('ship_date_text')} AS ship_date,
         COALESCE(ship_mode, 'Unknown') AS ship_mode, customer_id,
         COALESCE(customer_name, 'Unknown') AS customer_name, COALESCE(segment, 'Unknown') AS segment,
         COALESCE(country, 'Unknown') AS country, city, state, COALESCE(postal_code, 0) AS postal_code,
         COALESCE(region, 'Unknown') AS region, product_id, COALESCE(category, 'Unknown') AS category,
         COALESCE(sub_category, 'Unknown') AS sub_category, COALESCE(product_name, 'Unknown') AS product_name,
         COALESCE(sales, 0.0) AS sales, COALESCE(quantity, 0.0) AS quantity,
         COALESCE(discount, 0.0) AS discount, COALESCE(profit, 0.0) AS profit,
         {_int('row_id', 'BIGINT')} AS rid
  FROM deduped
),
clean_lines AS (
  SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
         city, state, postal_code, region, product_id, category, sub_category, product_name, sales,
         quantity, discount, profit,
         CASE WHEN rid IS NOT NULL THEN 'Store_' || CAST(((rid % 5) + 5) % 5 + 1 AS VARCHAR) END AS store_id,
         CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
         CAST(day(order_date) AS INTEGER) AS order_day, CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
         COALESCE(dayofweek(order_date) IN (0, 6), false) AS is_weekend, sales AS revenue, rid
  FROM clean
)"""

STAR_CTE = CLEAN_CTE + f""",
dim_product AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_id) AS BIGINT) AS product_key, product_id, category,
         sub_category, product_name
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id
                  ORDER BY rid IS NULL, rid, category, sub_category, product_name) AS rn
        FROM clean_lines WHERE product_id IS NOT NULL) WHERE rn = 1
),
dim_customer AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id,
         customer_name, segment
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                  ORDER BY rid IS NULL, rid, customer_name, segment) AS rn
        FROM clean_lines WHERE customer_id IS NOT NULL) WHERE rn = 1
),
dim_location AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY country, state, city, postal_code, region) AS BIGINT) AS location_key,
         country, state, city, postal_code, region
  FROM (SELECT DISTINCT country, state, city, CAST(postal_code AS VARCHAR) AS postal_code, region
        FROM clean_lines WHERE city IS NOT NULL AND state IS NOT NULL)
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         CAST(day(d) AS INTEGER) AS day_of_month, CAST(month(d) AS INTEGER) AS month,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
         CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name, monthname(d) AS month_name,
         dayofweek(d) IN (0, 6) AS is_weekend, false AS is_holiday
  FROM (SELECT unnest(generate_series(min(CAST(order_date AS DATE)), max(CAST(order_date AS DATE)), INTERVAL 1 DAY)) AS d
        FROM clean_lines)
),
dim_store AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY store_id) AS BIGINT) AS store_key, store_id, store_name, region
  FROM store_master
),
keyed AS (
  SELECT c.*, p.product_key, cu.customer_key, l.location_key, s.store_key,
         CASE WHEN c.order_date IS NOT NULL THEN CAST(year(c.order_date) * 10000 + month(c.order_date) * 100
              + day(c.order_date) AS INTEGER) END AS date_key
  FROM clean_lines c
  LEFT JOIN dim_product p ON c.product_id = p.product_id
  LEFT JOIN dim_customer cu ON c.customer_id = cu.customer_id
  LEFT JOIN dim_location l ON c.country = l.country AND c.state = l.state AND c.city = l.city
       AND CAST(c.postal_code AS VARCHAR) = l.postal_code AND c.region = l.region
  LEFT JOIN dim_store s ON c.store_id = s.store_id
),
conformed AS (
  SELECT order_id, order_date, ship_date, ship_mode, product_key, customer_key, location_key, date_key, store_key,
         {_dec('sales', '15,2')} AS sales, {_dec('quantity', '10,2')} AS quantity,
         {_dec('discount', '10,4')} AS discount, {_dec('profit', '15,2')} AS profit,
         {_dec('sales', '15,2')} AS revenue, order_year, order_month, order_day, day_of_week, is_weekend,
         rid, row_id
  FROM keyed
),
fact AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY date_key, rid NULLS FIRST, row_id NULLS FIRST, order_id, product_key,
              customer_key, location_key, store_key, order_date, ship_date NULLS FIRST, ship_mode, sales, quantity,
              discount, profit) AS BIGINT) AS sales_id,
         order_id, order_date, ship_date, ship_mode, product_key, customer_key, location_key, date_key, store_key,
         sales, quantity, discount, profit, revenue, order_year, order_month, order_day, day_of_week, is_weekend
  FROM conformed
  WHERE order_id IS NOT NULL AND product_key IS NOT NULL AND customer_key IS NOT NULL
        AND location_key IS NOT NULL AND date_key IS NOT NULL AND store_key IS NOT NULL
)"""


def with_clean(tail):
    return "WITH " + CLEAN_CTE + "\n" + tail


def with_star(tail):
    return "WITH " + STAR_CTE + "\n" + tail


CAST_NUMERIC_SQL = "WITH " + TYPED_SQL.replace("FROM feed_lines", ", sales AS s_t, quantity AS q_t, discount AS d_t, profit AS p_t, postal_code AS pc_t FROM feed_lines").replace(
    "AS postal_code\n", "AS postal_code\n") + """
SELECT s_t AS sales_text, q_t AS quantity_text, d_t AS discount_text, p_t AS profit_text,
       pc_t AS postal_code_text, sales, quantity, discount, profit, postal_code FROM typed"""

PARSE_DATES_SQL = f"""
SELECT order_date AS order_date_text, ship_date AS ship_date_text,
       {_date('order_date')} AS order_date, {_date('ship_date')} AS ship_date
FROM feed_lines"""

ASSIGN_STORE_SQL = f"""
SELECT row_id, CASE WHEN {_int('row_id', 'BIGINT')} IS NOT NULL
       THEN 'Store_' || CAST((({_int('row_id', 'BIGINT')} % 5) + 5) % 5 + 1 AS VARCHAR) END AS store_id
FROM feed_lines"""

_TYPED_ORDER = ("row_id, order_id, order_date_text AS order_date, ship_date_text AS ship_date, ship_mode, customer_id, "
                "customer_name, segment, country, city, state, region, product_id, category, sub_category, "
                "product_name, sales, quantity, discount, profit, postal_code")

DEDUPE_ROWS_SQL = "WITH " + TYPED_SQL + f"\nSELECT DISTINCT {_TYPED_ORDER} FROM typed"

FILL_DEFAULTS_SQL = "WITH " + TYPED_SQL + """
SELECT row_id, order_id, order_date_text AS order_date, ship_date_text AS ship_date,
       COALESCE(ship_mode, 'Unknown') AS ship_mode, customer_id, COALESCE(customer_name, 'Unknown') AS customer_name,
       COALESCE(segment, 'Unknown') AS segment, COALESCE(country, 'Unknown') AS country, city, state,
       COALESCE(region, 'Unknown') AS region, product_id, COALESCE(category, 'Unknown') AS category,
       COALESCE(sub_category, 'Unknown') AS sub_category, COALESCE(product_name, 'Unknown') AS product_name,
       COALESCE(sales, 0.0) AS sales, COALESCE(quantity, 0.0) AS quantity, COALESCE(discount, 0.0) AS discount,
       COALESCE(profit, 0.0) AS profit, COALESCE(postal_code, 0) AS postal_code
FROM typed"""

DERIVE_FIELDS_SQL = "WITH " + TYPED_SQL + f""",
d AS (SELECT {_date('order_date_text')} AS order_date, COALESCE(sales, 0.0) AS sales FROM typed)
SELECT order_date, sales, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(day(order_date) AS INTEGER) AS order_day, CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
       COALESCE(dayofweek(order_date) IN (0, 6), false) AS is_weekend, sales AS revenue
FROM d"""

CLEAN_SALES_SQL = with_clean("""
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city,
       state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount,
       profit, store_id, order_year, order_month, order_day, day_of_week, is_weekend, revenue
FROM clean_lines""")

BUILD_STAR_SQL = with_star("SELECT * FROM fact")
DIM_PRODUCT_SQL = with_star("SELECT * FROM dim_product")
DIM_CUSTOMER_SQL = with_star("SELECT * FROM dim_customer")
DIM_LOCATION_SQL = with_star("SELECT * FROM dim_location")
DIM_DATE_SQL = with_star("SELECT * FROM dim_date")
DIM_STORE_SQL = "WITH " + STAR_CTE + "\nSELECT * FROM dim_store"
RESOLVE_KEYS_SQL = with_star(
    "SELECT row_id, order_id, product_key, customer_key, location_key, store_key, date_key FROM keyed")
CONFORM_FACT_SQL = with_star("""
SELECT order_id, order_date, ship_date, ship_mode, product_key, customer_key, location_key, date_key, store_key,
       sales, quantity, discount, profit, revenue, order_year, order_month, order_day, day_of_week, is_weekend
FROM conformed""")
SPLIT_ORPHANS_SQL = with_star("""
SELECT row_id, order_id, order_date, customer_id, product_id, city, state, store_id,
       list_filter([CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN product_key IS NULL THEN 'product' END,
                    CASE WHEN customer_key IS NULL THEN 'customer' END, CASE WHEN location_key IS NULL THEN 'location' END,
                    CASE WHEN date_key IS NULL THEN 'date' END, CASE WHEN store_key IS NULL THEN 'store' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM keyed
WHERE order_id IS NULL OR product_key IS NULL OR customer_key IS NULL OR location_key IS NULL
      OR date_key IS NULL OR store_key IS NULL""")
SURROGATE_KEYS_SQL = """
SELECT customer_id, CAST(ROW_NUMBER() OVER (ORDER BY customer_id) AS BIGINT) AS key
FROM (SELECT DISTINCT customer_id FROM feed_lines WHERE customer_id IS NOT NULL)"""

# ---- revenue ----------------------------------------------------------------

_FD = "(SELECT f.*, d.year, d.month, d.month_name, d.quarter, d.full_date, d.day_name FROM fact f JOIN dim_date d USING (date_key))"

TOTAL_REVENUE_SQL = with_star(f"""
SELECT CAST(SUM(sales) AS DECIMAL(25,2)) AS total_revenue, COUNT(*) AS total_transactions,
       {rdiv('SUM(sales)', 'COUNT(*)')} AS avg_transaction_value
FROM fact""")

MONTHLY_REVENUE_SQL = with_star(f"""
SELECT year, month, month_name, CAST(SUM(sales) AS DECIMAL(25,2)) AS monthly_revenue, COUNT(*) AS transaction_count,
       {rdiv('SUM(sales)', 'COUNT(*)')} AS avg_transaction_value
FROM {_FD} GROUP BY year, month, month_name ORDER BY year, month""")

YEARLY_REVENUE_SQL = with_star(f"""
SELECT year, CAST(SUM(sales) AS DECIMAL(25,2)) AS yearly_revenue, COUNT(*) AS total_transactions,
       {rdiv('SUM(sales)', 'COUNT(*)')} AS avg_transaction_value, CAST(round(SUM(quantity), 0) AS BIGINT) AS total_units_sold
FROM {_FD} GROUP BY year ORDER BY year""")

MOM_GROWTH_SQL = with_star(f""", m AS (SELECT year, month, month_name, CAST(SUM(sales) AS DECIMAL(25,2)) AS revenue
           FROM {_FD} GROUP BY year, month, month_name),
g AS (SELECT *, LAG(revenue) OVER (ORDER BY year, month) AS prev_month_revenue FROM m)
SELECT year, month, month_name, revenue, prev_month_revenue,
       {rpct('revenue - prev_month_revenue', 'prev_month_revenue')} AS mom_growth_pct
FROM g ORDER BY year, month""")

WEEKEND_VS_WEEKDAY_SQL = with_star(f"""
SELECT day_type, total_revenue, transaction_count, {rdiv('total_revenue', 'transaction_count')} AS avg_transaction_value,
       total_units_sold, {rpct('total_revenue', 'SUM(total_revenue) OVER ()')} AS revenue_contribution_pct
FROM (SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type,
             CAST(SUM(sales) AS DECIMAL(25,2)) AS total_revenue, COUNT(*) AS transaction_count,
             CAST(round(SUM(quantity), 0) AS BIGINT) AS total_units_sold
      FROM fact GROUP BY 1)
ORDER BY total_revenue DESC""")

DAILY_REVENUE_SQL = with_star(f"""
SELECT full_date AS date_id, day_name, month_name, year, CAST(SUM(sales) AS DECIMAL(25,2)) AS daily_revenue,
       COUNT(*) AS transaction_count, {rdiv('SUM(sales)', 'COUNT(*)')} AS avg_transaction_value
FROM {_FD} GROUP BY full_date, day_name, month_name, year ORDER BY date_id""")

QUARTERLY_REVENUE_SQL = with_star(f"""
SELECT year, quarter, 'Q' || quarter || ' ' || year AS quarter_label, CAST(SUM(sales) AS DECIMAL(25,2)) AS quarterly_revenue,
       COUNT(*) AS transaction_count, {rdiv('SUM(sales)', 'COUNT(*)')} AS avg_transaction_value,
       CAST(round(SUM(quantity), 0) AS BIGINT) AS total_units_sold
FROM {_FD} GROUP BY year, quarter ORDER BY year, quarter""")

HOURLY_SALES_SQL = with_star(f"""
SELECT CAST(hour(order_date) AS INTEGER) AS hour_of_day, CAST(SUM(sales) AS DECIMAL(25,2)) AS hourly_revenue,
       COUNT(*) AS transaction_count, {rdiv('SUM(sales)', 'COUNT(*)')} AS avg_transaction_value,
       {rpct('SUM(sales)', '(SELECT SUM(sales) FROM fact)')} AS revenue_contribution_pct
FROM fact WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1""")

# ---- product ----------------------------------------------------------------

_PP = """(SELECT p.product_id, p.product_name, p.category, p.sub_category, p.product_key,
        CAST(SUM(f.sales) AS DECIMAL(25,2)) AS REV, CAST(SUM(f.profit) AS DECIMAL(25,2)) AS PROFIT,
        CAST(SUM(f.quantity) AS DECIMAL(20,2)) AS QTY, COUNT(*) AS N, COUNT(DISTINCT f.order_id) AS ORDERS,
        COUNT(DISTINCT f.customer_key) AS CUSTS
 FROM fact f JOIN dim_product p USING (product_key)
 GROUP BY p.product_id, p.product_name, p.category, p.sub_category, p.product_key)"""

TOP_PRODUCTS_BY_REVENUE_SQL = with_star(f"""
SELECT product_id, product_name, category, sub_category, REV AS total_revenue, QTY AS total_quantity_sold,
       CUSTS AS unique_customers, {rdiv('REV', 'QTY')} AS avg_unit_price, PROFIT AS total_profit,
       {rpct('PROFIT', 'REV')} AS avg_profit_margin_pct
FROM {_PP} ORDER BY REV DESC, product_id LIMIT 10""")

TOP_PRODUCTS_BY_QUANTITY_SQL = with_star(f"""
SELECT product_id, product_name, category, sub_category, QTY AS total_quantity_sold, REV AS total_revenue,
       ORDERS AS order_count, PROFIT AS total_profit, {rpct('PROFIT', 'REV')} AS avg_profit_margin_pct
FROM {_PP} ORDER BY QTY DESC, product_id LIMIT 10""")

CATEGORY_CONTRIBUTION_SQL = with_star(f"""
SELECT category, category_revenue, total_quantity, transaction_count, total_profit,
       {rpct('category_revenue', 'SUM(category_revenue) OVER ()')} AS revenue_contribution_pct,
       CAST(RANK() OVER (ORDER BY category_revenue DESC) AS INTEGER) AS revenue_rank
FROM (SELECT p.category, CAST(SUM(f.sales) AS DECIMAL(25,2)) AS category_revenue,
             CAST(SUM(f.quantity) AS DECIMAL(20,2)) AS total_quantity, COUNT(*) AS transaction_count,
             CAST(SUM(f.profit) AS DECIMAL(25,2)) AS total_profit
      FROM fact f JOIN dim_product p USING (product_key) GROUP BY p.category)
ORDER BY category_revenue DESC""")

WORST_PRODUCTS_SQL = with_star(f"""
SELECT product_id, product_name, category, sub_category, REV AS total_revenue, QTY AS total_quantity_sold,
       ORDERS AS order_count, PROFIT AS total_profit, {rpct('PROFIT', 'REV')} AS avg_profit_margin_pct,
       N AS transaction_count
FROM {_PP} WHERE REV > 0 ORDER BY REV, product_id LIMIT 10""")

SUBCATEGORY_PERFORMANCE_SQL = with_star(f"""
SELECT category, sub_category, total_revenue, total_quantity, transaction_count, total_profit,
       {rdiv('total_revenue', 'transaction_count')} AS avg_transaction_value,
       {rpct('total_profit', 'total_revenue')} AS profit_margin_pct, product_count
FROM (SELECT p.category, p.sub_category, CAST(SUM(f.sales) AS DECIMAL(25,2)) AS total_revenue,
             CAST(SUM(f.quantity) AS DECIMAL(20,2)) AS total_quantity, COUNT(*) AS transaction_count,
             CAST(SUM(f.profit) AS DECIMAL(25,2)) AS total_profit, COUNT(DISTINCT f.product_key) AS product_count
      FROM fact f JOIN dim_product p USING (product_key) GROUP BY p.category, p.sub_category)
ORDER BY category, total_revenue DESC""")

PRODUCT_PROFITABILITY_SQL = with_star(f"""
SELECT product_id, product_name, category, sub_category, REV AS total_revenue, PROFIT AS total_profit,
       QTY AS total_quantity, {rpct('PROFIT', 'REV')} AS profit_margin_pct,
       CASE WHEN PROFIT < 0 THEN 'Loss Maker' WHEN PROFIT = 0 THEN 'Break Even' ELSE 'Profitable' END
         AS profitability_status
FROM {_PP}""")

CATEGORY_TREND_SQL = with_star(f"""
SELECT year, month, month_name, p.category, CAST(SUM(sales) AS DECIMAL(25,2)) AS category_revenue,
       CAST(SUM(quantity) AS DECIMAL(20,2)) AS quantity_sold, CAST(SUM(profit) AS DECIMAL(25,2)) AS category_profit
FROM {_FD} f JOIN dim_product p USING (product_key)
GROUP BY year, month, month_name, p.category ORDER BY year, month, category_revenue DESC""")

PRODUCT_AFFINITY_SQL = with_star("""
, pairs AS (
  SELECT a.order_id, pa.product_name AS product_1, pb.product_name AS product_2, pa.category AS category_1,
         pb.category AS category_2, a.sales + b.sales AS pair_sales
  FROM fact a JOIN fact b ON a.order_id = b.order_id AND a.product_key < b.product_key
  JOIN dim_product pa ON pa.product_key = a.product_key
  JOIN dim_product pb ON pb.product_key = b.product_key
)
SELECT product_1, product_2, category_1, category_2, COUNT(DISTINCT order_id) AS times_bought_together,
       CAST(SUM(pair_sales) AS DECIMAL(25,2)) AS combined_revenue
FROM pairs GROUP BY product_1, product_2, category_1, category_2
HAVING COUNT(DISTINCT order_id) >= 2
ORDER BY times_bought_together DESC, product_1, product_2, category_1, category_2 LIMIT 20""")

# ---- customer ---------------------------------------------------------------

_PC = """(SELECT c.customer_id, c.customer_name, c.segment, c.customer_key,
        CAST(SUM(f.sales) AS DECIMAL(25,2)) AS REV, CAST(SUM(f.profit) AS DECIMAL(25,2)) AS PROFIT,
        CAST(SUM(f.quantity) AS DECIMAL(20,2)) AS QTY, COUNT(*) AS N, COUNT(DISTINCT f.order_id) AS ORDERS,
        COUNT(DISTINCT f.product_key) AS PRODUCTS, MIN(d.full_date) AS first_day, MAX(d.full_date) AS last_day
 FROM fact f JOIN dim_customer c USING (customer_key) JOIN dim_date d USING (date_key)
 GROUP BY c.customer_id, c.customer_name, c.segment, c.customer_key)"""

_CLV_TAIL = f"""
SELECT customer_id, customer_name, segment, ORDERS AS total_orders, QTY AS total_items_purchased,
       REV AS total_revenue, PROFIT AS total_profit_contribution, first_day AS first_purchase_date,
       last_day AS last_purchase_date, {rdiv('REV', 'N')} AS avg_order_value,
       CAST(last_day - first_day AS INTEGER) AS customer_tenure_days,
       CASE WHEN last_day - first_day > 0 THEN {rdiv('REV * 30', 'CAST(last_day - first_day AS BIGINT)')}
            ELSE CAST(REV AS DOUBLE) END AS monthly_clv_estimate,
       CASE WHEN ORDERS >= 5 AND REV >= 1000 THEN 'Platinum' WHEN ORDERS >= 3 AND REV >= 500 THEN 'Gold'
            WHEN ORDERS >= 2 AND REV >= 200 THEN 'Silver' ELSE 'Bronze' END AS customer_tier
FROM {_PC}"""
CUSTOMER_LIFETIME_VALUE_SQL = with_star(_CLV_TAIL + "\nORDER BY total_revenue DESC")

TOP_CUSTOMERS_SQL = with_star(f"""
SELECT customer_id, customer_name, segment, REV AS total_revenue, ORDERS AS total_orders, QTY AS total_items,
       {rdiv('REV', 'N')} AS avg_order_value, PROFIT AS profit_contribution, PRODUCTS AS unique_products_bought,
       {rpct('REV', '(SELECT SUM(sales) FROM fact)')} AS revenue_contribution_pct,
       first_day AS first_purchase, last_day AS last_purchase
FROM {_PC} ORDER BY REV DESC, customer_id LIMIT 10""")

NEW_VS_REPEAT_SQL = with_star("""
, lines AS (SELECT f.customer_key, d.full_date, d.year, d.month, d.month_name,
                   MIN(d.full_date) OVER (PARTITION BY f.customer_key) AS first_day
            FROM fact f JOIN dim_date d USING (date_key))
SELECT year, month, month_name, CASE WHEN full_date = first_day THEN 'New' ELSE 'Repeat' END AS customer_type,
       COUNT(DISTINCT customer_key) AS customer_count
FROM lines GROUP BY ALL ORDER BY year, month, customer_type""")

REVENUE_PER_CUSTOMER_SQL = with_star(f"""
, seg AS (SELECT c.segment, COUNT(DISTINCT f.customer_key) AS total_customers,
                 CAST(SUM(f.sales) AS DECIMAL(25,2)) AS total_revenue, COUNT(*) AS total_transactions
          FROM fact f JOIN dim_customer c USING (customer_key) GROUP BY c.segment
          UNION ALL
          SELECT 'Overall', COUNT(DISTINCT customer_key), CAST(SUM(sales) AS DECIMAL(25,2)), COUNT(*) FROM fact)
SELECT segment, total_customers, total_revenue, {rdiv('total_revenue', 'total_customers')} AS avg_revenue_per_customer,
       {rdiv('total_revenue', 'total_transactions')} AS avg_order_value, total_transactions
FROM seg ORDER BY avg_revenue_per_customer DESC""")

RFM_SEGMENTS_SQL = with_star(f"""
, base AS (SELECT customer_id, customer_name, segment, last_day AS last_purchase_date,
                  CAST(DATE '2024-01-01' - last_day AS INTEGER) AS recency_days, ORDERS AS frequency, REV AS monetary
           FROM {_PC}),
scored AS (SELECT *, CAST(NTILE(4) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
                  CAST(NTILE(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
                  CAST(NTILE(4) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score FROM base)
SELECT *, r_score + f_score + m_score AS rfm_total_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
       CASE WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 2 AND m_score >= 2 THEN 'Loyal Customers'
            WHEN r_score >= 3 AND f_score = 1 AND m_score = 1 THEN 'New Customers'
            WHEN r_score = 1 AND f_score >= 2 AND m_score >= 2 THEN 'At Risk'
            WHEN r_score = 1 AND f_score = 1 AND m_score = 1 THEN 'Lost'
            ELSE 'Regular' END AS customer_segment
FROM scored""")

COHORT_RETENTION_SQL = with_star("""
, lines AS (SELECT f.customer_key, f.sales, d.year, d.month,
                   MIN(d.full_date) OVER (PARTITION BY f.customer_key) AS first_day
            FROM fact f JOIN dim_date d USING (date_key)),
agg AS (SELECT strftime(first_day, '%Y-%m') AS cohort_month, year, month,
               COUNT(DISTINCT customer_key) AS active_customers, CAST(SUM(sales) AS DECIMAL(25,2)) AS cohort_revenue
        FROM lines GROUP BY ALL)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY cohort_month ORDER BY year, month) AS INTEGER) AS months_since_acquisition
FROM agg ORDER BY cohort_month, year, month""")

CHURN_INDICATORS_SQL = with_star(f"""
SELECT customer_id, customer_name, segment, last_day AS last_purchase_date,
       CAST(DATE '2024-01-01' - last_day AS INTEGER) AS days_since_last_purchase, ORDERS AS total_orders,
       REV AS total_spent, {rdiv('REV', 'N')} AS avg_order_value,
       CASE WHEN DATE '2024-01-01' - last_day > 90 THEN 'High Churn Risk'
            WHEN DATE '2024-01-01' - last_day > 60 THEN 'Medium Churn Risk' ELSE 'Low Churn Risk' END AS churn_risk,
       CASE WHEN DATE '2024-01-01' - last_day > 90 AND REV > 500 THEN 'High Value At Risk'
            WHEN DATE '2024-01-01' - last_day > 60 AND REV > 200 THEN 'Medium Value At Risk' ELSE 'Normal' END AS priority_level
FROM {_PC} WHERE DATE '2024-01-01' - last_day > 30""")

# ---- store ------------------------------------------------------------------

_PS = """(SELECT s.store_id, s.store_name, s.region, CAST(SUM(f.sales) AS DECIMAL(25,2)) AS REV,
        CAST(SUM(f.profit) AS DECIMAL(25,2)) AS PROFIT, CAST(SUM(f.quantity) AS DECIMAL(20,2)) AS QTY,
        COUNT(*) AS N, COUNT(DISTINCT f.order_id) AS ORDERS, COUNT(DISTINCT f.customer_key) AS CUSTS
 FROM fact f JOIN dim_store s USING (store_key) GROUP BY s.store_id, s.store_name, s.region)"""


def _margin(p, r):
    return rpct(p, r)


STORE_RANKING_SQL = with_star(f"""
, m AS (SELECT store_id, store_name, region, REV AS total_revenue, QTY AS total_units_sold, N AS transaction_count,
               ORDERS AS order_count, CUSTS AS unique_customers, PROFIT AS total_profit,
               {rdiv('REV', 'N')} AS avg_transaction_value, {_margin('PROFIT', 'REV')} AS profit_margin_pct
        FROM {_PS})
SELECT *, CAST(RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(RANK() OVER (ORDER BY total_profit DESC NULLS LAST) AS INTEGER) AS profit_rank,
       CAST(RANK() OVER (ORDER BY profit_margin_pct DESC NULLS LAST) AS INTEGER) AS margin_rank
FROM m ORDER BY total_revenue DESC""")

REGION_PERFORMANCE_SQL = with_star(f"""
, r AS (SELECT s.region, COUNT(DISTINCT f.store_key) AS store_count, CAST(SUM(f.sales) AS DECIMAL(25,2)) AS total_revenue,
               CAST(SUM(f.quantity) AS DECIMAL(20,2)) AS total_units_sold, COUNT(*) AS transaction_count,
               COUNT(DISTINCT f.customer_key) AS unique_customers, CAST(SUM(f.profit) AS DECIMAL(25,2)) AS total_profit
        FROM fact f JOIN dim_store s USING (store_key) GROUP BY s.region)
SELECT region, store_count, total_revenue, total_units_sold, transaction_count, unique_customers, total_profit,
       {rdiv('total_revenue', 'transaction_count')} AS avg_transaction_value,
       {_margin('total_profit', 'total_revenue')} AS profit_margin_pct,
       {rpct('total_revenue', 'SUM(total_revenue) OVER ()')} AS revenue_share_pct,
       {rdiv('total_revenue', 'store_count')} AS revenue_per_store,
       CAST(RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM r ORDER BY total_revenue DESC""")

# Exact means for store comparisons: DuckDB's AVG over DECIMAL is DOUBLE, so sums and counts are compared instead.
_MARGIN_DEC = "CASE WHEN REV = 0 THEN NULL ELSE CAST(round(CAST(PROFIT AS DECIMAL(38,10)) * 100 / REV, 2) AS DECIMAL(20,2)) END"

UNDERPERFORMING_STORES_SQL = with_star(f"""
, m AS (SELECT store_id, store_name, region, REV, PROFIT, N, CUSTS,
               CAST(({rpct('PROFIT', 'REV')}) AS DECIMAL(20,2)) AS mg FROM {_PS}),
s AS (SELECT *, SUM(REV) OVER () AS sr, COUNT(*) OVER () AS cr, SUM(mg) OVER () AS sm, COUNT(mg) OVER () AS cm,
             SUM(CUSTS) OVER () AS sc FROM m)
SELECT store_id, store_name, region, REV AS total_revenue, PROFIT AS total_profit, N AS transaction_count,
       {rdiv('REV', 'N')} AS avg_transaction_value, CAST(mg AS DOUBLE) AS profit_margin_pct, CUSTS AS customer_count,
       {rdiv('sr', 'cr')} AS avg_store_revenue, {rdiv('sm', 'cm')} AS avg_store_margin,
       {rdiv('REV * cr - sr', 'cr')} AS revenue_vs_avg, {rdiv('mg * cm - sm', 'cm')} AS margin_vs_avg,
       CASE WHEN REV * cr < 0.5 * sr AND mg * cm < sm THEN 'Critical'
            WHEN REV * cr < 0.7 * sr THEN 'Underperforming'
            WHEN mg < 0 OR mg * cm < 0.5 * sm THEN 'Low Margin'
            WHEN CUSTS * cr < 0.5 * sc THEN 'Low Traffic' ELSE 'Normal' END AS performance_flag,
       CASE WHEN REV * cr < sr THEN 'Below Avg Revenue' WHEN mg * cm < sm THEN 'Below Avg Margin'
            WHEN CUSTS * cr < sc THEN 'Below Avg Traffic' ELSE 'Other' END AS primary_issue
FROM s WHERE REV * cr < 0.8 * sr OR mg * cm < 0.8 * sm OR mg < 0
ORDER BY total_revenue""")

STORE_MARGINS_SQL = with_star(f"""
, m AS (SELECT store_id, store_name, region, REV, PROFIT, QTY, N,
               CAST(({rpct('PROFIT', 'REV')}) AS DECIMAL(20,2)) AS mg FROM {_PS} WHERE region IS NOT NULL),
s AS (SELECT *, SUM(mg) OVER (PARTITION BY region) AS sm, COUNT(mg) OVER (PARTITION BY region) AS cm FROM m)
SELECT store_id, store_name, region, REV AS total_revenue, PROFIT AS total_profit, QTY AS total_units,
       N AS transaction_count, CAST(mg AS DOUBLE) AS profit_margin_pct,
       {rdiv('PROFIT', 'N')} AS avg_profit_per_transaction, {rdiv('REV', 'QTY')} AS avg_unit_price,
       {rdiv('PROFIT', 'QTY')} AS avg_profit_per_unit, {rdiv('sm', 'cm')} AS region_avg_margin,
       {rdiv('mg * cm - sm', 'cm')} AS margin_vs_region,
       CASE WHEN mg * cm > sm + 5 * cm THEN 'Above Region' WHEN mg * cm > sm - 5 * cm THEN 'At Region Avg'
            ELSE 'Below Region' END AS margin_status,
       CASE WHEN PROFIT < 0 THEN 'Loss Making' WHEN mg < 10 THEN 'Low Margin' WHEN mg < 20 THEN 'Moderate Margin'
            ELSE 'Healthy Margin' END AS margin_category
FROM s ORDER BY profit_margin_pct DESC""")

STORE_MONTHLY_TREND_SQL = with_star(f"""
SELECT s.store_id, s.store_name, s.region, year, month, month_name, CAST(SUM(sales) AS DECIMAL(25,2)) AS monthly_revenue,
       CAST(SUM(quantity) AS DECIMAL(20,2)) AS units_sold, COUNT(*) AS transaction_count,
       CAST(SUM(profit) AS DECIMAL(25,2)) AS monthly_profit, {rpct('SUM(profit)', 'SUM(sales)')} AS profit_margin_pct
FROM {_FD} f JOIN dim_store s USING (store_key)
GROUP BY s.store_id, s.store_name, s.region, year, month, month_name ORDER BY s.store_id, year, month""")

STATE_PERFORMANCE_SQL = with_star(f"""
, g AS (SELECT l.state, l.country, COUNT(DISTINCT f.store_key) AS store_count, COUNT(DISTINCT f.customer_key) AS unique_customers,
               CAST(SUM(f.sales) AS DECIMAL(25,2)) AS total_revenue, CAST(SUM(f.quantity) AS DECIMAL(20,2)) AS total_units_sold,
               COUNT(*) AS transaction_count, CAST(SUM(f.profit) AS DECIMAL(25,2)) AS total_profit
        FROM fact f JOIN dim_location l USING (location_key) GROUP BY l.state, l.country)
SELECT state, country, store_count, unique_customers, total_revenue, total_units_sold, transaction_count, total_profit,
       {rdiv('total_revenue', 'transaction_count')} AS avg_transaction_value,
       {rpct('total_profit', 'total_revenue')} AS profit_margin_pct,
       {rdiv('total_revenue', 'store_count')} AS revenue_per_store,
       CAST(RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM g ORDER BY total_revenue DESC""")

CITY_PERFORMANCE_SQL = with_star(f"""
, g AS (SELECT l.city, l.state, l.country, COUNT(DISTINCT f.store_key) AS store_count,
               COUNT(DISTINCT f.customer_key) AS unique_customers, CAST(SUM(f.sales) AS DECIMAL(25,2)) AS total_revenue,
               CAST(SUM(f.quantity) AS DECIMAL(20,2)) AS total_units_sold, CAST(SUM(f.profit) AS DECIMAL(25,2)) AS total_profit,
               COUNT(*) AS n
        FROM fact f JOIN dim_location l USING (location_key) GROUP BY l.city, l.state, l.country)
SELECT city, state, country, store_count, unique_customers, total_revenue, total_units_sold, total_profit,
       {rdiv('total_revenue', 'n')} AS avg_transaction_value, {rpct('total_profit', 'total_revenue')} AS profit_margin_pct,
       {rdiv('total_revenue', 'unique_customers')} AS revenue_per_customer
FROM g ORDER BY total_revenue DESC, city, state, country LIMIT 50""")

STORE_CATEGORY_RANK_SQL = with_star(f"""
, g AS (SELECT s.store_key, s.store_name, s.region, p.category, CAST(SUM(f.sales) AS DECIMAL(25,2)) AS category_revenue,
               CAST(SUM(f.quantity) AS DECIMAL(20,2)) AS category_units, CAST(SUM(f.profit) AS DECIMAL(25,2)) AS category_profit,
               COUNT(*) AS transaction_count
        FROM fact f JOIN dim_store s USING (store_key) JOIN dim_product p USING (product_key)
        GROUP BY s.store_key, s.store_name, s.region, p.category)
SELECT store_name, region, category, category_revenue, category_units, category_profit, transaction_count,
       {rpct('category_profit', 'category_revenue')} AS category_margin_pct,
       CAST(RANK() OVER (PARTITION BY store_key ORDER BY category_revenue DESC) AS INTEGER) AS category_rank_in_store
FROM g ORDER BY store_name, category_revenue DESC""")

# ---- data quality ---------------------------------------------------------------

DATE_PARSE_REPORT_SQL = f"""
WITH c AS (SELECT COUNT(*) AS total_rows, COUNT({_date('order_date')}) AS o, COUNT({_date('ship_date')}) AS s FROM feed_lines),
r AS (SELECT 'order_date' AS column_name, total_rows, o AS parsed FROM c
      UNION ALL SELECT 'ship_date', total_rows, s FROM c)
SELECT column_name, total_rows, parsed, total_rows - parsed AS failed,
       {rpct('parsed', 'total_rows', 1)} AS parsed_pct, {rpct('total_rows - parsed', 'total_rows', 1)} AS failed_pct
FROM r"""

ORPHAN_KEY_REPORT_SQL = with_star("""
, k AS (SELECT COUNT(*) FILTER (WHERE order_id IS NULL) AS a, COUNT(*) FILTER (WHERE product_key IS NULL) AS b,
               COUNT(*) FILTER (WHERE customer_key IS NULL) AS c, COUNT(*) FILTER (WHERE location_key IS NULL) AS d,
               COUNT(*) FILTER (WHERE date_key IS NULL) AS e, COUNT(*) FILTER (WHERE store_key IS NULL) AS f,
               COUNT(*) FILTER (WHERE order_id IS NULL OR product_key IS NULL OR customer_key IS NULL
                                OR location_key IS NULL OR date_key IS NULL OR store_key IS NULL) AS g
        FROM keyed)
SELECT 'order_id' AS check_name, a AS null_count FROM k UNION ALL SELECT 'product_key', b FROM k
UNION ALL SELECT 'customer_key', c FROM k UNION ALL SELECT 'location_key', d FROM k
UNION ALL SELECT 'date_key', e FROM k UNION ALL SELECT 'store_key', f FROM k
UNION ALL SELECT 'rejected_lines', g FROM k""")

DUPLICATE_KEYS_SQL = with_clean("""
SELECT 'product' AS key_type, product_id AS business_key, COUNT(*) AS line_count,
       COUNT(DISTINCT [category, sub_category, product_name]) AS attribute_versions
FROM clean_lines WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'customer', customer_id, COUNT(*), COUNT(DISTINCT [customer_name, segment])
FROM clean_lines WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) >= 2""")

# ---- forecasting series (exact parts) ---------------------------------------------

_DAILY = "SELECT CAST(order_date AS DATE) AS full_date, CAST(SUM(sales) AS DOUBLE) AS total_sales FROM fact GROUP BY 1"

DAILY_SALES_SQL = with_star(_DAILY)

LAG_FEATURES_SQL = with_star(f"""
, s AS ({_DAILY})
SELECT full_date, total_sales, LAG(total_sales, 1) OVER (ORDER BY full_date) AS lag_1,
       LAG(total_sales, 7) OVER (ORDER BY full_date) AS lag_7
FROM s""")

CALENDAR_FEATURES_SQL = with_star(f"""
, s AS ({_DAILY})
SELECT full_date, CAST(month(full_date) AS INTEGER) AS month, CAST(isodow(full_date) - 1 AS INTEGER) AS day_of_week,
       CAST(isodow(full_date) IN (6, 7) AS INTEGER) AS is_weekend
FROM s""")

CHRONOLOGICAL_SPLIT_SQL = with_star(f"""
, s AS ({_DAILY}),
f AS (SELECT full_date, ROW_NUMBER() OVER (ORDER BY full_date) AS rn FROM s),
t AS (SELECT full_date, rn - 30 AS pos FROM f WHERE rn > 30)
SELECT full_date, CASE WHEN pos <= floor((SELECT COUNT(*) FROM t) * 0.8) THEN 'train' ELSE 'test' END AS split
FROM t""")

# ---- report datasets (exact parts) -------------------------------------------------

TIER_MIX_SQL = with_star(f"""
, clv AS ({_CLV_TAIL}),
t AS (SELECT customer_tier, COUNT(*) AS customers FROM clv GROUP BY customer_tier)
SELECT customer_tier, customers, {rpct('customers', 'SUM(customers) OVER ()', 1)} AS share_pct FROM t""")

_RANKED = STORE_RANKING_SQL[len("WITH " + STAR_CTE):]

REGION_MIX_SQL = with_star(_RANKED.replace("SELECT *, CAST(RANK()", "SELECT *, CAST(RANK()", 1).split("\nSELECT *, CAST(RANK()")[0] + f"""
, g AS (SELECT region, CAST(SUM(total_revenue) AS DECIMAL(25,2)) AS total_revenue FROM m GROUP BY region)
SELECT region, total_revenue, {rpct('total_revenue', 'SUM(total_revenue) OVER ()', 1)} AS share_pct FROM g""")

STORE_LEADERBOARD_SQL = with_star(_RANKED.split("\nSELECT *, CAST(RANK()")[0] + """
, top AS (SELECT store_id, store_name, total_revenue FROM m ORDER BY total_revenue DESC, store_id LIMIT 15)
SELECT store_id, store_name, total_revenue,
       CASE WHEN MAX(total_revenue) OVER () = MIN(total_revenue) OVER () THEN 0.0
            ELSE CAST(total_revenue - MIN(total_revenue) OVER () AS DOUBLE)
                 / CAST(MAX(total_revenue) OVER () - MIN(total_revenue) OVER () AS DOUBLE) END AS revenue_scaled
FROM top""")

_REGIONS = REGION_PERFORMANCE_SQL[len("WITH " + STAR_CTE):]

REGION_HEALTH_SQL = with_star(_REGIONS.split("\nSELECT region, store_count")[0] + f"""
SELECT region, total_profit, {rpct('total_profit', 'total_revenue')} AS profit_margin_pct,
       CASE WHEN total_profit >= 0 THEN 'gain' ELSE 'loss' END AS profit_band,
       CASE WHEN {rpct('total_profit', 'total_revenue')} >= 20 THEN 'high'
            WHEN {rpct('total_profit', 'total_revenue')} >= 10 THEN 'medium' ELSE 'low' END AS margin_band
FROM r""")
