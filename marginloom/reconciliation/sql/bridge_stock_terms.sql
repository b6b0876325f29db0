WITH stock AS (
    SELECT *, item IN (SELECT item FROM packaging_items) AS is_packaging FROM wap_rollforward
)
SELECT t.year, t.month, book_opening - our_opening AS rim_iniz, our_closing - book_closing AS rim_fin,
       -returned AS resi, -transferred AS fba, (charges - our_charges)::DOUBLE AS ricnf_oneri, down AS rettneg,
       -up AS rettpos,
       consumption
           - (SELECT coalesce(sum(opening_value), 0) FROM stock x
              WHERE is_packaging AND x.year = t.year AND x.month = 1)
           + (SELECT coalesce(sum(closing_value), 0) FROM stock x
              WHERE is_packaging AND x.year = t.year AND x.month = t.month) AS bilancio
FROM material_tie_out t,
LATERAL (
    SELECT coalesce(sum(returned_qty * unit_cost), 0) AS returned,
           coalesce(sum(transfer_qty * unit_cost), 0) AS transferred, coalesce(sum(charge_value), 0) AS our_charges
    FROM stock x WHERE NOT is_packaging AND x.year = t.year AND x.month <= t.month),
LATERAL (
    SELECT coalesce(sum(value) FILTER (flow = 'ADJUSTED_DOWN'), 0) AS down,
           coalesce(sum(value) FILTER (flow = 'ADJUSTED_UP'), 0) AS up
    FROM stock_flow_values x WHERE x.year = t.year AND x.month <= t.month)
