SELECT c.*, l.item
FROM cogs_component c JOIN load_sales_lines l USING (sale_doc_id, line_no) ANTI JOIN packaging_items USING (item)
