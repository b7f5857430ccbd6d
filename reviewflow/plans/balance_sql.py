"""DuckDB reference queries for the ``balance`` jobs that do not use random sampling."""

from reviewflow.plans.shared_sql import RATED

CLASS_BALANCE = f"""
    WITH {RATED}, sizes AS (SELECT rating, count(*) AS n_rows FROM rated GROUP BY rating)
    SELECT rating, n_rows, n_rows / sum(n_rows) OVER () AS row_share,
           min(n_rows) OVER () / n_rows AS keep_fraction,
           max(n_rows) OVER () / min(n_rows) OVER () AS imbalance_ratio,
           imbalance_ratio >= 20 AS needs_balancing
    FROM sizes"""

PRODUCT_CLASS_BALANCE = f"""
    WITH {RATED},
    products AS (
        SELECT product_id, count(*) AS n_rows, histogram(rating) AS counts FROM rated
        WHERE product_id IS NOT NULL GROUP BY product_id)
    SELECT product_id, n_rows,
           [coalesce(counts[r], 0)::BIGINT FOR r IN [1, 2, 3, 4, 5]] AS rating_counts,
           list_position(rating_counts, list_max(rating_counts)) AS top_rating,
           list_max(map_values(counts)) / list_min(map_values(counts)) AS imbalance_ratio
    FROM products"""
