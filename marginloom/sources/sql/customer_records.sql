-- The parties that are customers.
SELECT party AS customer, party_name, category, category_notes, invoicing_customer, agent, agent_name
FROM parties
WHERE party_type = 3211264
