-- Each item's stock step by step: step 0 of a year is its opening, steps 1 to 12 are its months.
-- last_pure and last_charge are the costs of the year's latest month that had stock or movement.
WITH RECURSIVE item_years AS (
    SELECT item, unnest((SELECT list(year) FROM costed_years)) AS year
    FROM (SELECT item FROM item_master UNION SELECT item FROM erp_cost_history
          UNION SELECT item FROM monthly_stock_movements)
    WHERE item <> 'SPESEDITRASPORTO'
), counted AS (
    SELECT *, (SELECT coalesce(sum(opening_qty), 0) FROM item_bins b
               WHERE b.item = y.item AND b.fiscal_year = y.year) AS in_bins
    FROM item_years y
), openings AS (
    SELECT y.item, y.year, struct_pack(i.qty, i.pure_cost, i.charge_cost) AS manual,
           in_bins + (SELECT coalesce(sum(opening_qty), 0) FROM item_balances b
                      WHERE b.item = y.item AND b.fiscal_year = y.year
                        AND (y.in_bins <= 0 OR b.depot IS DISTINCT FROM 'ATRI')) AS qty,
           (SELECT coalesce(arg_max(cost, h.year * 12 + h.month), 0)::DOUBLE FROM erp_cost_history h
            WHERE h.item = y.item AND h.year < y.year AND h.cost > 0) AS cost
    FROM counted y LEFT JOIN item_master_overrides i USING (item, year)
), steps AS (
    SELECT item, 2024 AS year, 12 AS step, false AS active, 0::DECIMAL(18, 4) AS opening_qty,
           0::DOUBLE AS opening_value, 0::DECIMAL(18, 4) AS qty, 0::DOUBLE AS pure_cost, 0::DOUBLE AS charge_cost,
           0::DOUBLE AS last_pure, 0::DOUBLE AS last_charge
    FROM openings WHERE year = 2025
    UNION ALL
    SELECT item, year, step, active, opening_qty, opening_value, qty, pure, charge,
           CASE WHEN step = 0 THEN 0 WHEN active THEN pure ELSE last_pure END,
           CASE WHEN step = 0 THEN 0 WHEN active THEN charge ELSE last_charge END
    FROM (
        SELECT s.item, o.year, (s.step + 1) % 13 AS step, s.last_pure, s.last_charge, s.qty AS opening_qty,
               s.qty * s.pure_cost + s.qty * s.charge_cost AS opening_value,
               s.step < 12 AND coalesce(s.qty <> 0 OR bought_qty <> 0 OR sold_qty <> 0 OR returned_qty <> 0
                                        OR adjusted_qty <> 0 OR transfer_qty <> 0, false) AS active,
               s.qty + coalesce(bought_qty, 0) AS divisor, s.last_pure + s.last_charge AS last_cost,
               CASE WHEN s.step = 12 THEN coalesce(manual.qty, o.qty)
                    ELSE s.qty + coalesce(bought_qty - sold_qty + returned_qty + adjusted_qty + transfer_qty, 0)
               END AS qty,
               CASE WHEN s.step < 12 AND divisor = 0 THEN 0
                    WHEN s.step < 12 THEN (s.qty * s.pure_cost + coalesce(pure_value, 0)) / divisor
                    WHEN manual.pure_cost IS NOT NULL THEN manual.pure_cost
                    WHEN last_cost > 0 THEN o.cost * s.last_pure / last_cost ELSE o.cost END AS pure,
               CASE WHEN s.step < 12 AND divisor = 0 THEN 0
                    WHEN s.step < 12 THEN (s.qty * s.charge_cost + coalesce(charge_value, 0)) / divisor
                    WHEN manual.pure_cost IS NOT NULL THEN coalesce(manual.charge_cost, 0)
                    WHEN last_cost > 0 THEN o.cost * s.last_charge / last_cost ELSE 0 END AS charge
        FROM steps s
        JOIN openings o ON o.item = s.item AND o.year = s.year + s.step // 12
        LEFT JOIN monthly_stock_movements m ON m.item = s.item AND m.year = s.year AND m.month = s.step + 1)
)
SELECT * FROM steps WHERE year > 2024
