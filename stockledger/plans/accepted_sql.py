"""Reference SQL (DuckDB dialect) for the accepted rows of each load.

These statements say in plain SQL what each load accepts, over raw tables
registered as views under their own names.  They are an independent second
statement of the rules, used by the tests to check the Spark jobs; nothing in
the jobs runs them.  ``with_accepted`` prefixes a query with the CTEs it needs,
named ``acc_<table>``, in dependency order.
"""

from __future__ import annotations

# Each entry: (tables it depends on, CTE body).
ACCEPTED_CTES: dict[str, tuple[tuple[str, ...], str]] = {
    "stock_rows": (
        (),
        """
SELECT warehouse_id, product_id, quantity, last_updated FROM (
  SELECT *, count(*) OVER (PARTITION BY warehouse_id) AS n_key
  FROM (SELECT DISTINCT * FROM stock_rows) d) x
WHERE n_key = 1 AND warehouse_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
""",
    ),
    "production_batches": (
        (),
        """
SELECT * EXCLUDE (n_key) FROM (
  SELECT *, count(*) OVER (PARTITION BY batch_id) AS n_key
  FROM (SELECT DISTINCT * FROM production_batches) d) x
WHERE n_key = 1 AND batch_id IS NOT NULL AND product_id IS NOT NULL AND batch_number IS NOT NULL
  AND production_date IS NOT NULL AND quantity_produced IS NOT NULL
  AND length(rtrim(batch_number, ' ')) <= 50
  AND (status IS NULL OR status IN ('В процессе', 'Завершено', 'Забраковано'))
""",
    ),
    "movement_rows_ok": (
        ("production_batches",),
        """
SELECT * FROM warehouse_movements
WHERE batch_id IS NOT NULL AND quantity IS NOT NULL AND movement_type IS NOT NULL
  AND movement_type IN ('Поступление', 'Списание', 'Корректировка')
  AND (reason IS NULL OR length(rtrim(reason, ' ')) <= 255)
  AND batch_id IN (SELECT batch_id FROM acc_production_batches)
""",
    ),
    "movements_known": (
        ("movement_rows_ok",),
        """
SELECT k.* FROM (SELECT DISTINCT * FROM acc_movement_rows_ok WHERE movement_id IS NOT NULL) k
WHERE k.movement_id IN (
  SELECT movement_id FROM (SELECT DISTINCT * FROM warehouse_movements WHERE movement_id IS NOT NULL) d
  GROUP BY movement_id HAVING count(*) = 1)
""",
    ),
    "movements_new": (
        ("movement_rows_ok",),
        """
SELECT CAST((SELECT coalesce(max(movement_id), 0) FROM warehouse_movements)
         + row_number() OVER (ORDER BY movement_date NULLS FIRST, batch_id NULLS FIRST,
             quantity NULLS FIRST, movement_type NULLS FIRST, reason NULLS FIRST,
             employee_id NULLS FIRST) AS BIGINT) AS movement_id,
       batch_id, movement_date, quantity, movement_type, reason, employee_id
FROM acc_movement_rows_ok WHERE movement_id IS NULL
""",
    ),
    "warehouse_movements": (
        ("movements_known", "movements_new"),
        """
SELECT * FROM acc_movements_known UNION ALL SELECT * FROM acc_movements_new
""",
    ),
    "invoices": (
        (),
        """
SELECT * EXCLUDE (n_key) FROM (
  SELECT *, count(*) OVER (PARTITION BY sale_id) AS n_key
  FROM (SELECT DISTINCT * FROM invoices) d) x
WHERE n_key = 1 AND sale_id IS NOT NULL
  AND (invoice_number IS NULL OR length(rtrim(invoice_number, ' ')) <= 50)
  AND (status IS NULL OR status IN ('Оформлен', 'Оплачен', 'Отгружен', 'Отменен'))
""",
    ),
    "invoice_lines": (
        ("invoices", "production_batches"),
        """
SELECT * EXCLUDE (n_key) FROM (
  SELECT *, count(*) OVER (PARTITION BY sale_item_id) AS n_key
  FROM (SELECT DISTINCT * FROM invoice_lines) d) x
WHERE n_key = 1 AND sale_item_id IS NOT NULL AND sale_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity IS NOT NULL AND unit_price IS NOT NULL AND total_price IS NOT NULL
  AND sale_id IN (SELECT sale_id FROM acc_invoices)
  AND (batch_id IS NULL OR batch_id IN (SELECT batch_id FROM acc_production_batches))
""",
    ),
    "category_candidates": (
        (),
        """
SELECT * EXCLUDE (n_key, n_code) FROM (
  SELECT *, count(*) OVER (PARTITION BY category_id) AS n_key,
         count(*) OVER (PARTITION BY category_code) AS n_code
  FROM (SELECT DISTINCT * FROM categories) d) x
WHERE n_key = 1 AND category_id IS NOT NULL AND category_name IS NOT NULL AND category_code IS NOT NULL
  AND n_code = 1
  AND length(rtrim(category_name, ' ')) <= 100 AND length(rtrim(category_code, ' ')) <= 10
  AND (description IS NULL OR length(rtrim(description, ' ')) <= 500)
""",
    ),
    "category_subtree_rejects": (
        ("category_candidates",),
        """
SELECT category_id FROM acc_category_candidates
WHERE parent_category_id IS NOT NULL
  AND parent_category_id NOT IN (SELECT category_id FROM acc_category_candidates)
UNION
SELECT c.category_id FROM acc_category_candidates c
JOIN acc_category_subtree_rejects r ON c.parent_category_id = r.category_id
""",
    ),
    "categories": (
        ("category_subtree_rejects",),
        """
SELECT * FROM acc_category_candidates
WHERE category_id NOT IN (SELECT category_id FROM acc_category_subtree_rejects)
""",
    ),
    "current_articles": (
        (),
        """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY modified_at DESC NULLS LAST,
      article_number ASC NULLS LAST, product_name ASC NULLS LAST,
      product_category_id NULLS FIRST, technical_parameters NULLS FIRST, production_norm NULLS FIRST,
      measurement_unit_id NULLS FIRST, warranty_months NULLS FIRST, is_active NULLS FIRST,
      created_at NULLS FIRST) AS rn
  FROM (SELECT DISTINCT * FROM articles) d) x
WHERE rn = 1
""",
    ),
    "articles": (
        ("current_articles", "categories"),
        """
SELECT * EXCLUDE (n_number) FROM (
  SELECT *, count(*) OVER (PARTITION BY article_number) AS n_number FROM acc_current_articles) x
WHERE article_number IS NOT NULL AND product_name IS NOT NULL AND product_category_id IS NOT NULL
  AND technical_parameters IS NOT NULL AND measurement_unit_id IS NOT NULL
  AND warranty_months IS NOT NULL AND is_active IS NOT NULL AND created_at IS NOT NULL
  AND length(rtrim(article_number, ' ')) <= 20 AND length(rtrim(product_name, ' ')) <= 100
  AND regexp_full_match(article_number, 'EM-[0-9]{4}-[A-Z]{2}')
  AND warranty_months BETWEEN 12 AND 120
  AND n_number = 1
  AND product_category_id IN (SELECT category_id FROM acc_categories)
""",
    ),
    "lots": (
        ("articles",),
        """
SELECT * EXCLUDE (n_key, n_number) FROM (
  SELECT *, count(*) OVER (PARTITION BY lower(batch_id)) AS n_key,
         count(*) OVER (PARTITION BY batch_number) AS n_number
  FROM (SELECT DISTINCT * FROM lots) d) x
WHERE n_key = 1 AND batch_id IS NOT NULL AND product_id IS NOT NULL AND batch_number IS NOT NULL
  AND quantity IS NOT NULL AND creation_date IS NOT NULL AND status_id IS NOT NULL
  AND length(batch_number) = 14 AND substr(batch_number, 5, 1) = '-'
  AND substr(batch_number, 8, 1) = '-' AND substr(batch_number, 11, 1) = '-'
  AND quantity > 0 AND status_id BETWEEN 1 AND 5 AND n_number = 1
  AND product_id IN (SELECT product_id FROM acc_articles)
""",
    ),
    "sites": (
        (),
        """
SELECT * EXCLUDE (n_key, n_code) FROM (
  SELECT *, count(*) OVER (PARTITION BY warehouse_id) AS n_key,
         count(*) OVER (PARTITION BY code) AS n_code
  FROM (SELECT DISTINCT * FROM sites) d) x
WHERE n_key = 1 AND warehouse_id IS NOT NULL AND code IS NOT NULL AND name IS NOT NULL
  AND warehouse_type_id IS NOT NULL AND capacity IS NOT NULL AND current_occupancy IS NOT NULL
  AND is_active IS NOT NULL AND n_code = 1
  AND length(rtrim(code, ' ')) <= 10 AND length(rtrim(name, ' ')) <= 50
  AND (location IS NULL OR length(rtrim(location, ' ')) <= 255)
  AND (temperature_zone IS NULL OR (length(rtrim(temperature_zone, ' ')) <= 20
       AND temperature_zone IN ('Ambient', 'Cool', 'Frozen')))
  AND current_occupancy <= capacity
""",
    ),
    "storage_cells": (
        ("sites",),
        """
SELECT * EXCLUDE (n_key, n_pair) FROM (
  SELECT *, count(*) OVER (PARTITION BY cell_id) AS n_key,
         count(*) OVER (PARTITION BY warehouse_id, cell_code) AS n_pair
  FROM (SELECT DISTINCT * FROM storage_cells) d) x
WHERE n_key = 1 AND cell_id IS NOT NULL AND warehouse_id IS NOT NULL AND cell_code IS NOT NULL
  AND n_pair = 1
  AND length(rtrim(cell_code, ' ')) <= 20
  AND (zone IS NULL OR (length(rtrim(zone, ' ')) <= 1 AND zone IN ('A', 'B', 'C')))
  AND (dimensions IS NULL OR length(rtrim(dimensions, ' ')) <= 50)
  AND warehouse_id IN (SELECT warehouse_id FROM acc_sites)
""",
    ),
    "product_transactions": (
        ("lots", "storage_cells"),
        """
SELECT * EXCLUDE (n_key) REPLACE (lower(batch_id) AS batch_id) FROM (
  SELECT *, count(*) OVER (PARTITION BY transaction_id) AS n_key
  FROM (SELECT DISTINCT * FROM product_transactions) d) x
WHERE n_key = 1 AND transaction_id IS NOT NULL AND transaction_type IS NOT NULL
  AND batch_id IS NOT NULL AND quantity IS NOT NULL AND transaction_date IS NOT NULL
  AND employee_id IS NOT NULL
  AND transaction_type IN ('Поступление', 'Перемещение', 'Отгрузка', 'Списание')
  AND (document_number IS NULL OR length(rtrim(document_number, ' ')) <= 50)
  AND (reason IS NULL OR length(rtrim(reason, ' ')) <= 255)
  AND lower(batch_id) IN (SELECT lower(batch_id) FROM acc_lots)
  AND (from_cell_id IS NULL OR from_cell_id IN (SELECT cell_id FROM acc_storage_cells))
  AND (to_cell_id IS NULL OR to_cell_id IN (SELECT cell_id FROM acc_storage_cells))
""",
    ),
    "shipments": (
        ("lots", "sites"),
        """
SELECT * EXCLUDE (n_key) REPLACE (lower(batch_id) AS batch_id) FROM (
  SELECT *, count(*) OVER (PARTITION BY lower(shipment_id)) AS n_key
  FROM (SELECT DISTINCT * FROM shipments) d) x
WHERE n_key = 1 AND shipment_id IS NOT NULL AND batch_id IS NOT NULL
  AND from_warehouse_id IS NOT NULL AND shipment_date IS NOT NULL AND status IS NOT NULL
  AND status IN ('Preparing', 'In Transit', 'Delivered', 'Cancelled')
  AND length(rtrim(status, ' ')) <= 20
  AND (transport_details IS NULL OR length(rtrim(transport_details, ' ')) <= 200)
  AND (invoice_number IS NULL OR length(rtrim(invoice_number, ' ')) <= 50)
  AND lower(batch_id) IN (SELECT lower(batch_id) FROM acc_lots)
  AND from_warehouse_id IN (SELECT warehouse_id FROM acc_sites)
  AND coalesce(expected_delivery_date > shipment_date
       AND (actual_delivery_date IS NULL OR actual_delivery_date >= shipment_date), TRUE)
""",
    ),
}


def _order(names: tuple[str, ...]) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        if n in seen:
            return
        for dep in ACCEPTED_CTES[n][0]:
            visit(dep)
        seen.append(n)

    for n in names:
        visit(n)
    return seen


def with_accepted(*tables: str, extra: dict[str, str] | None = None) -> str:
    """``WITH RECURSIVE acc_<t> AS (...), ...`` for the tables and their parents.

    ``extra`` adds further named CTEs after them, in the given order.
    """
    parts = [f"acc_{n} AS ({ACCEPTED_CTES[n][1].strip()})" for n in _order(tables)]
    parts += [f"{name} AS ({body.strip()})" for name, body in (extra or {}).items()]
    if not parts:
        return ""
    return "WITH RECURSIVE " + ",\n".join(parts) + "\n"


def accepted_rows_sql(table: str) -> str:
    """The accepted rows of one load."""
    return with_accepted(table) + f"SELECT * FROM acc_{table}"
