SELECT item, year, qty, pure_cost, charge_cost FROM stock_steps WHERE step = 0
