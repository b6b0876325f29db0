SELECT l.year, l.month, grouping(g.channel) = 1 AS is_total, coalesce(g.channel, '') AS channel,
       sum(revenue)::DECIMAL(18, 2) AS revenue, coalesce(sum(c.amount), 0)::DECIMAL(18, 2) AS commission,
       coalesce(sum(p.amount), 0)::DECIMAL(18, 2) AS platform, coalesce(sum(a.amount), 0)::DECIMAL(18, 2) AS agent,
       sum(coalesce(c.amount, 0) + coalesce(p.amount, 0) + coalesce(a.amount, 0))::DECIMAL(18, 2) AS commercial,
       coalesce(sum(sign * legacy.commission), 0)::DECIMAL(18, 2) AS legacy_commission,
       coalesce(sum(sign * legacy.platform), 0)::DECIMAL(18, 2) AS legacy_platform,
       coalesce(sum(sign * legacy.agent), 0)::DECIMAL(18, 2) AS legacy_agent
FROM sales_in_context l
JOIN document_weight_geography g USING (sale_doc_id)
LEFT JOIN commission_component c USING (sale_doc_id, line_no)
LEFT JOIN platform_fee_component p USING (sale_doc_id, line_no)
LEFT JOIN agent_commission_component a USING (sale_doc_id, line_no)
GROUP BY l.year, l.month, ROLLUP (g.channel)
