SELECT DISTINCT year FROM costed_months
