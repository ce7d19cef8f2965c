"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

The reference SQL favors clarity and simplicity, and is run only by the tests.
"""


def rounded(numerator: str, divisor: str, scale: int = 2, precision: int = 18) -> str:
    """Build SQL for ``numerator / divisor``, rounded half away from zero.

    Uses integer arithmetic because DuckDB divides in double precision.
    """
    n = f"(({numerator})::DECIMAL(30, 4) * 10000)::HUGEINT"
    d = f"nullif((({divisor})::DECIMAL(30, 4) * 10000)::HUGEINT, 0)"
    units = f"sign({n}) * sign({d}) * ((2 * abs({n}) * {10**scale} + abs({d})) // (2 * abs({d})))"
    unit = f"{10**-scale:.{scale}f}"
    return f"(({units})::DECIMAL(30, 0) * {unit})::DECIMAL({precision}, {scale})"


def rounded_mean(value: str, scale: int = 2, precision: int = 18) -> str:
    """Build a SQL aggregate for the `rounded` mean of the non-null values."""
    return rounded(f"sum({value})", f"count({value})", scale, precision)


def tenure(timestamp: str) -> str:
    """Build a SQL aggregate for 1 plus the full months between the min and max timestamps."""
    first = f"min({timestamp})::TIMESTAMP"
    last = f"max({timestamp})::TIMESTAMP"
    is_partial_month = f"(day({last}), {last}::TIME) < (day({first}), {first}::TIME)"
    return f"(1 + date_diff('month', {first}, {last}) - ({is_partial_month})::INT)"


def normalize_name(name: str) -> str:
    """Build SQL that strips accents from a name, lowercases it and trims surrounding spaces."""
    return f"trim(lower(strip_accents({name})), ' ')"


FULL_NAME = "first_name || ' ' || last_name"

GENRE_LINES = """(
    SELECT invoice_line_id, invoice_id, customer_id, invoice_date, billing_country, track_id,
           track.name AS track_name, album_id, genre_id, genre.name AS genre_name,
           (quantity * unit_price::DECIMAL(24, 2))::DECIMAL(38, 2) AS revenue
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN track USING (track_id)
    JOIN genre USING (genre_id)
)"""

CATALOGUED_LINES = f"""(
    SELECT lines.*, title, artist_id, artist.name AS artist_name
    FROM {GENRE_LINES} AS lines JOIN album USING (album_id) JOIN artist USING (artist_id)
)"""

PRICED_LINES = """(
    SELECT *, (quantity * unit_price::DECIMAL(24, 2))::DECIMAL(38, 2) AS revenue FROM invoice_line
)"""

ARTIST_BASKETS = f"(SELECT DISTINCT invoice_id, artist_id FROM {CATALOGUED_LINES})"

# Ordered artist pairs, with their co-occurrence count and each artist's basket count.
ARTIST_LINKS = f"""(
    WITH baskets AS (SELECT *, count(*) OVER (PARTITION BY artist_id) AS n FROM {ARTIST_BASKETS})
    SELECT a.artist_id, b.artist_id AS artist_id2, count(*) AS pairs_count, a.n, b.n AS n2
    FROM baskets AS a JOIN baskets AS b
      ON a.invoice_id = b.invoice_id AND a.artist_id <> b.artist_id
    GROUP BY ALL
)"""

PURCHASES = (
    "(SELECT * FROM invoice WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL)"
)

LATEST_DATE = "(SELECT max(invoice_date)::DATE FROM invoice)"

TIMELINE = f"""(
    SELECT invoice_id, customer_id, billing_country, invoice_date::DATE AS purchase_date,
           lead(invoice_date::DATE) OVER history AS next_purchase_date,
           (invoice_date::DATE + INTERVAL 12 MONTH)::DATE AS churn_threshold,
           min(invoice_date::DATE) OVER history AS first_date,
           {LATEST_DATE} AS table_last_purchase
    FROM {PURCHASES}
    WINDOW history AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_id)
)"""

FIRST_LAPSE = (
    "min(churn_threshold)"
    " FILTER (churn_threshold < coalesce(next_purchase_date, table_last_purchase))"
)

LIFETIMES = f"""(
    SELECT customer_id, first_date, {FIRST_LAPSE} AS first_churn_date
    FROM {TIMELINE} GROUP BY customer_id, first_date
)"""

BASKETS = """(
    SELECT invoice.*, count(*) AS total_track
    FROM invoice JOIN invoice_line USING (invoice_id) GROUP BY ALL
)"""

BUYERS = f"""(
    WITH habits AS (
        SELECT customer_id, {tenure("invoice_date")}::INT AS tenure,
               {rounded("count(*)", tenure("invoice_date"), 4)} AS frequency,
               {rounded_mean("total_track")} AS avg_basket_size,
               {rounded_mean("total")} AS avg_amount, sum(total) AS clv
        FROM {BASKETS} GROUP BY customer_id
    )
    SELECT habits.*,
           CASE WHEN frequency::DECIMAL(24, 4) * count(frequency) OVER () >= sum(frequency) OVER ()
                THEN 'High Frequency' ELSE 'Low Frequency' END AS freq_segment,
           CASE WHEN avg_amount::DECIMAL(24, 2) * count(avg_amount) OVER ()
                     >= sum(avg_amount) OVER ()
                THEN 'High Value' ELSE 'Low Value' END AS value_segment,
           (first_churn_date IS NOT NULL)::INT AS churned
    FROM habits LEFT JOIN {LIFETIMES} USING (customer_id)
)"""

MEAN_BEHAVIOR_METRICS = f"""
    {rounded_mean("frequency", 4)} AS frequency,
    {rounded_mean("avg_basket_size")} AS avg_basket_size,
    {rounded_mean("avg_amount")} AS avg_amount"""

VALIDATED_CHANGES = """(
    SELECT *, CASE
        WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op'
        WHEN invoice_id IS NULL THEN 'no_invoice_id'
        WHEN changed_at IS NULL THEN 'no_changed_at'
        WHEN op = 'D' THEN 'ok'
        WHEN invoice_date LIKE '0000%' OR invoice_date IS DISTINCT FROM
             strftime(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
             THEN 'bad_date'
        WHEN NOT regexp_full_match(total, '-?[0-9]{1,10}([.][0-9]{1,2})?') THEN 'bad_total'
        ELSE 'ok' END AS status
    FROM (SELECT *, count(*) AS deliveries FROM invoice_change GROUP BY ALL)
)"""

CORRECTED_INVOICES = f"""(
    WITH winners AS (
        SELECT * FROM {VALIDATED_CHANGES} WHERE status = 'ok'
        QUALIFY 1 = row_number() OVER (
            PARTITION BY invoice_id ORDER BY changed_at DESC, change_id DESC)
    )
    SELECT * FROM invoice ANTI JOIN winners USING (invoice_id)
    UNION ALL
    SELECT invoice_id, customer_id, invoice_date::TIMESTAMP, billing_country, billing_state,
           billing_city, total::DECIMAL(12, 2)
    FROM winners WHERE op <> 'D'
)"""


def monthly_sales_sql(invoices: str) -> str:
    """Build the monthly sales query over the given invoices."""
    return f"""
    SELECT year(invoice_date)::INT AS purchase_year, month(invoice_date)::INT AS purchase_month,
           count(DISTINCT invoice_id) AS sales_count, sum(revenue) AS revenue_gen,
           count(*) AS tracks_bought
    FROM {invoices} JOIN {PRICED_LINES} USING (invoice_id) GROUP BY ALL"""


def location_revenue_sql(invoices: str) -> str:
    """Build a query for billed revenue per location over the given invoices."""
    return f"""
    SELECT billing_country, billing_state, billing_city, sum(total) AS total_revenue,
           count(*) AS number_of_invoices
    FROM {invoices} GROUP BY ALL"""


def connected_components_sql(nodes: str, edges: str) -> str:
    """Build SQL that labels each ``node`` with its component's lowest node id and size.

    ``edges`` must list each edge in both directions.
    """
    return f"""(
    WITH RECURSIVE links(a, b) AS MATERIALIZED ({edges}), nodes(node) AS ({nodes}),
    reach(node, other) AS (
        SELECT node, node FROM nodes UNION SELECT node, b FROM reach JOIN links ON other = a
    )
    SELECT node, min(other) AS root, count(*) AS size FROM reach GROUP BY node
)"""
