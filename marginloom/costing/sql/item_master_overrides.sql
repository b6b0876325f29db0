SELECT item, 2026 AS year, opening_override.qty, opening_override.pure_cost, opening_override.charge_cost
FROM item_master WHERE opening_override IS NOT NULL
